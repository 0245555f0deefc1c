"""JSON helpers for the message topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayscope.functions.timefns import UTC_TEXT_FORMAT

# Writer options: NULLs are explicit `null` (never omitted) and timestamps are
# rendered as UTC text whatever the session zone.
JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": UTC_TEXT_FORMAT,
    "timeZone": "UTC",
}


def encode_json(*cols: Column | str) -> Column:
    """One JSON object per row from the given columns, NULLs written as null."""
    return F.to_json(F.struct(*cols), JSON_WRITE_OPTIONS)

# Single-quoted objects and the text "NaN" for a number are not JSON.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _stands_alone(value: Column) -> Column:
    """True when nothing follows the JSON value: an item set behind it in an array is then the second one."""
    items = F.from_json(F.concat(F.lit("["), value, F.lit(',"end"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(items) == 2) & (F.get(items, F.lit(1)) == "end"), F.lit(False))


def is_json_object(value: Column) -> Column:
    """True when the text is exactly one JSON object (surrounding blanks allowed)."""
    return F.json_object_keys(value).isNotNull() & _stands_alone(value)


def parse_objects(records: DataFrame, schema: T.StructType, *keep: str) -> DataFrame:
    """The columns ``keep`` and the fields of the JSON object in ``value``.

    All fields are NULL unless the text is exactly one object.  A field of
    another JSON type than its column is NULL.  Spark's reader ignores what
    follows an object and turns numbers into text, so the few records that may
    have either are found by a pattern and looked at more closely.

    Each text is parsed once, whatever is done with the fields: the optimizer copies a column's
    expression into every filter that uses it, but not the output of a generator.
    """
    value = F.col("value")
    texts = [f.name for f in schema if isinstance(f.dataType, T.StringType)]
    odd = value.rlike(r"\}[ \t\r\n]*[^ \t\r\n]|\"(%s)\"\s*:\s*[^\"n\s]" % "|".join(texts))
    kinds = F.from_json(value, T.StructType([T.StructField(t, T.VariantType()) for t in texts]), STRICT_JSON)
    is_text = F.struct(*[(F.schema_of_variant(kinds.getField(t)) == "STRING").alias(t) for t in texts])
    parsed = records.select(
        *keep, F.from_json(value, schema, STRICT_JSON).alias("_fields"), F.coalesce(odd, F.lit(False)).alias("_odd"),
        F.when(odd, F.when(_stands_alone(value), is_text)).alias("_is_text"))

    def field(name: str) -> Column:
        fits = F.col(f"_is_text.{name}") if name in texts else F.col("_is_text").isNotNull()
        return F.when(~F.col("_odd") | fits, F.col(f"_fields.{name}")).alias(name)

    return parsed.select(*keep, F.inline(F.array(F.struct(*[field(f.name) for f in schema]))))
