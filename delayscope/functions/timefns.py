"""Time conversions, all in UTC and independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch-second bounds of a plausible event time: 2000-01-01 inclusive to
# 2100-01-01 exclusive.  Values outside are treated as corrupt.
MIN_EPOCH_SECONDS = 946684800
MAX_EPOCH_SECONDS = 4102444800

# Window-bound text as accepted on the minute-delay topic:
# 'YYYY-MM-DD HH:MM:SS' or with a 'T', optional fraction, optional 'Z'.
UTC_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"

# How window bounds are written on the minute-delay topic.
UTC_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def epoch_to_event_time(epoch: Column, unit: str = "s") -> Column:
    """Event time from an epoch number, NULL outside the plausible range.

    ``unit`` is ``"s"`` (seconds, the producer's unit) or ``"ms"``.
    """
    if unit == "s":
        ok = (epoch >= F.lit(MIN_EPOCH_SECONDS)) & (epoch < F.lit(MAX_EPOCH_SECONDS))
        return F.when(ok, F.timestamp_seconds(epoch))
    if unit == "ms":
        ok = (epoch >= F.lit(MIN_EPOCH_SECONDS * 1000)) & (epoch < F.lit(MAX_EPOCH_SECONDS * 1000))
        return F.when(ok, F.timestamp_millis(epoch))
    raise ValueError(f"unit must be 's' or 'ms', not {unit!r}")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The UTC hour of day (0-23) of a timestamp."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


def parse_utc_text(text: Column) -> Column:
    """A UTC instant from window-bound text; any other shape gives NULL.

    Fractions finer than a microsecond are truncated to microseconds.
    """
    trimmed = F.regexp_replace(F.regexp_replace(text, "Z$", ""), r"(\.\d{6})\d+$", "$1")
    normalized = F.concat(trimmed, F.lit("Z"))
    return F.when(text.rlike(UTC_TEXT_PATTERN), F.try_to_timestamp(normalized))


def as_date(value: str | dt.date) -> dt.date:
    """Accept a date or an ISO date string."""
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def default_day_range(today: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """The nightly build's default: yesterday (inclusive) to today (exclusive), UTC."""
    today = today or dt.datetime.now(dt.timezone.utc).date()
    return today - dt.timedelta(days=1), today


def look_back_start(as_of: str | dt.date, days: int) -> dt.date:
    """The first date kept by an inclusive look-back of ``days`` days."""
    return as_date(as_of) - dt.timedelta(days=days)
