"""Turn chat records of different layouts into canonical turns, and turns into training text.

A record's layout is recognised by a fingerprint of the nested field paths that
layouts name, without their types.  It selects the declarative mapping to turns
that needs most of these paths; all other fields are ignored.  Typed tables are
recognised by their schema, JSON records one by one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


@dataclass(frozen=True)
class Layout:
    """Field types of a record r, and SQL that maps r to its array of (turn, role, text)."""

    fields: str
    turns: str


def _exchange(question: str, answer: str) -> str:
    return (f"array(struct(0 AS turn, 'user' AS role, {question} AS text), "
            f"struct(1 AS turn, 'assistant' AS role, {answer} AS text))")


LAYOUTS = (
    Layout("turn bigint, role string, text string", "array(struct(r.turn, r.role, r.text))"),
    Layout("messages array<struct<role string, content string>>",
           "transform(r.messages, (m, i) -> struct(i, m.role, m.content))"),
    Layout("conversations array<struct<`from` string, value string>>",
           "transform(r.conversations, (m, i) -> struct(i, "
           "CASE m.`from` WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.`from` END, m.value))"),
    Layout("prompt string, response string", _exchange("r.prompt", "r.response")),
    Layout("instruction string, output string", _exchange("r.instruction", "r.output")),
    Layout("instruction string, input string, output string",
           _exchange("concat_ws('\\n', r.instruction, nullif(r.input, ''))", "r.output")),
)
_TURNS = "array<struct<turn bigint, role string, text string>>"


def _paths(kind: DataType, at: str = "") -> set[str]:
    """Paths of the fields that hold no others; [] stands for the elements of an array."""
    if isinstance(kind, StructType):
        return {p for f in kind for p in _paths(f.dataType, f"{at}.{f.name}")}
    return _paths(kind.elementType, at + "[]") if isinstance(kind, ArrayType) else {at}


def _named(layout: Layout) -> set[str]:
    return _paths(StructType.fromDDL(layout.fields))


@cache
def _known() -> list[str]:
    return sorted(set().union(*map(_named, LAYOUTS)))


@cache
def _specific_first() -> list[Layout]:
    return sorted(LAYOUTS, key=lambda layout: -len(_named(layout)))


def fingerprint(schema: StructType) -> int:
    """A bit for each path that layouts name, set if a record type has it; other fields don't count."""
    own = _paths(schema)
    return sum((path in own) << k for k, path in enumerate(_known()))


def _kind_of(path: str) -> Callable[[Column], Column]:
    """The type that a variant has at ``path``; null if nothing is there."""
    return lambda v: F.schema_of_variant(F.try_variant_get(v, f"${path}", "variant"))


def json_fingerprint(record: Column) -> Column:
    """The same number for a JSON text; 0 or null if it can't be parsed."""
    parsed, bits = F.try_parse_json(record), F.lit(0)
    for k, path in enumerate(_known()):
        outer, _, inner = path.rpartition("[]")
        holders = F.try_variant_get(parsed, f"${outer}", "array<variant>") if outer else F.array(parsed)
        kinds = F.transform(holders, _kind_of(inner))
        nested = F.exists(kinds, lambda kind: F.coalesce(kind.rlike("^(OBJECT|ARRAY)<"), F.lit(False)))
        found = F.exists(kinds, lambda kind: kind.isNotNull()) & ~nested
        bits = bits + F.when(found, F.lit(1 << k)).otherwise(0)
    return bits


def _mapped(layout: Layout, record: str) -> Column:
    return F.expr(f"transform(array({record}), r -> {layout.turns})[0]").cast(_TURNS)


def turns_of_table(table: DataFrame, id_col: str) -> DataFrame:
    """(``id_col``, turn, role, text) of a typed table; columns that its layout doesn't name are ignored.

    A table of no known layout raises a ValueError.
    """
    found = fingerprint(StructType([f for f in table.schema if f.name != id_col]))
    for layout in _specific_first():
        fields = StructType.fromDDL(layout.fields)
        if fingerprint(fields) & ~found == 0:
            record = F.struct(*fields.names).alias("__record")
            return table.select(id_col, record).select(id_col, F.inline(_mapped(layout, "__record")))
    raise ValueError(f"no chat layout has the fields {table.columns}")


def turns_of_json(records: DataFrame, id_col: str, record_col: str) -> DataFrame:
    """(``id_col``, turn, role, text) of JSON texts in any mix of layouts.

    A null, unreadable or unknown record gives one row of nulls beside its id.
    """
    marked = records.select(id_col, F.col(record_col).alias("__record"),
                            json_fingerprint(F.col(record_col)).alias("__print"))
    turns = F.lit(None).cast(_TURNS)
    for layout in reversed(_specific_first()):
        own = fingerprint(StructType.fromDDL(layout.fields))
        known = F.col("__print").bitwiseAND(F.lit(own)) == own
        turns = F.when(known, _mapped(layout, f"from_json(__record, '{layout.fields}')")).otherwise(turns)
    return marked.select(id_col, F.inline_outer(turns))


# Inside texts and roles these three characters are written as two, so that only the template has < and >.
_ESCAPES = (("\\", "\\s"), ("<", "\\l"), (">", "\\g"))


def escaped(text: Column) -> Column:
    for plain, code in _ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in reversed(_ESCAPES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def format_conversations(turns: DataFrame, id_col: str) -> DataFrame:
    """One row for each ``id_col``: ``formatted``, and ``loss_spans`` over the assistant's texts.

    A turn is written ``<turn ROLE>TEXT</turn>`` and a line feed, in order of turn,
    role and text, nulls first; a null role or text is empty.  A span is (start,
    length) in characters of ``formatted``, start from 1, with the text still escaped.
    """
    empty = F.lit("")
    pieces = turns.select(
        id_col, "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"),
    ).select(id_col, "turn", "role", "text",
             F.concat(F.lit("<turn "), escaped(F.col("role")), F.lit(">")).alias("head"), escaped(F.col("text")).alias("body"))
    order = Window.partitionBy(id_col).orderBy("turn", "role", "text")
    whole = F.concat("head", "body", F.lit("</turn>\n"))
    end = F.sum(F.length(whole)).over(order.rowsBetween(Window.unboundedPreceding, 0))
    placed = pieces.select(
        id_col, F.row_number().over(order).alias("n"), whole.alias("piece"), "role",
        (end - F.length(whole) + F.length("head") + 1).alias("start"), F.length("body").cast("long").alias("length"))
    return (placed.groupBy(id_col)
            .agg(F.array_sort(F.collect_list(F.struct("n", "piece", "role", "start", "length"))).alias("t"))
            .select(id_col, F.array_join("t.piece", "").alias("formatted"),
                    F.expr("transform(filter(t, x -> x.role = 'assistant'), x -> struct(x.start, x.length))")
                    .alias("loss_spans")))


def parse_formatted(formatted: Column) -> Column:
    """The array of (role, text) that a formatted conversation was made of."""
    part = lambda group: F.regexp_extract_all(formatted, F.lit("<turn ([^<>]*)>([^<>]*)</turn>"), F.lit(group))
    return F.transform(F.arrays_zip(part(1).alias("role"), part(2).alias("text")),
                       lambda t: F.struct(unescaped(t["role"]).alias("role"), unescaped(t["text"]).alias("text")))


def loss_text(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, one after the other."""
    return F.array_join(F.transform(spans, lambda s: unescaped(
        F.substring(formatted, s["start"].cast("int"), s["length"].cast("int")))), "")
