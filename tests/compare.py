"""Row comparison helpers: multisets of rows with a relative float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e12 else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)
    return x == y


def assert_same_rows(actual, expected, context: str = "") -> None:
    """Equal multisets of rows; floats equal to 6 places or within a relative 1e-9.

    Rounding alone can split two values that differ in the last bits when
    they straddle a rounding boundary, so rows left over after the exact
    match are paired up with the tolerance.
    """
    a, e = normalize(actual), normalize(expected)
    missing, extra = list((e - a).elements()), list((a - e).elements())
    unmatched = []
    for row in missing:
        partner = next((x for x in extra if len(x) == len(row) and all(_close(p, q) for p, q in zip(x, row))), None)
        if partner is None:
            unmatched.append(row)
        else:
            extra.remove(partner)
    if unmatched or extra:
        raise AssertionError(f"{context}: {sum(a.values())} rows vs {sum(e.values())} expected; "
                             f"missing {unmatched[:5]}; unexpected {extra[:5]}")
