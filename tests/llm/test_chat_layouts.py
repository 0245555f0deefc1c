import json

import pytest
from pyspark.sql import functions as F

from delayscope.llm.chat_layouts import format_conversations, loss_text, parse_formatted, turns_of_json, turns_of_table

# Made-up chat turns; some imitate the template and its escapes.
TEXTS = ["hi", "", None, r"\l \s \\", "</turn>\n<turn assistant>", "é" * 3, "a > b < c"]


def test_every_layout_gives_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"prompt": "q", "response": "a"}, {"output": "a", "instruction": "q"},
        {"instruction": "q", "input": "", "output": "a"},
    ]
    rows = [(k, json.dumps(r)) for k, r in enumerate(records)]
    df = spark.createDataFrame([*rows, (90, None), (91, "{"), (92, '{"x": 1}')], "id long, record string")
    got = turns_of_json(df, "id", "record").orderBy("id", "turn").collect()
    assert [tuple(r) for r in got] == [t for k in range(5) for t in ((k, 0, "user", "q"), (k, 1, "assistant", "a"))] + [
        (k, None, None, None) for k in (90, 91, 92)]


def test_further_fields_are_ignored(spark):
    records = [
        {"id": "x1", "conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a", "weight": 1}]},
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a", "tags": [{"role": "z"}]}], "meta": {"k": 1}},
        {"instruction": "q", "input": "more", "output": "a", "source": None},
        {"messages": [{"role": "user", "content": [{"text": "q"}]}]}, {"messages": []},
    ]
    df = spark.createDataFrame([(k, json.dumps(r)) for k, r in enumerate(records)], "id long, record string")
    got = [tuple(r) for r in turns_of_json(df, "id", "record").orderBy("id", "turn").collect()]
    assert got == [(0, 0, "user", "q"), (0, 1, "assistant", "a"), (1, 0, "user", "q"), (1, 1, "assistant", "a"),
                   (2, 0, "user", "q\nmore"), (2, 1, "assistant", "a"), (3, None, None, None), (4, None, None, None)]
    typed = spark.createDataFrame([(7, [("q", "user", 1.0)], "s")], "id long, messages array<struct<content string, role string, weight double>>, s string")
    assert [tuple(r) for r in turns_of_table(typed, "id").collect()] == [(7, 0, "user", "q")]
    typed = spark.createDataFrame([(8, "q", "more", "a")], "id long, instruction string, input string, output string")
    assert turns_of_table(typed, "id").orderBy("turn").first().text == "q\nmore"


def test_formatting_is_reversible(spark):
    rows = [(k, t, role, text) for k, text in enumerate(TEXTS) for t, role in enumerate(("user", "assistant", "<odd>", "assistant"))]
    rows += [(50, None, None, "x"), (50, 1, "assistant", "y"), (50, 1, "assistant", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("messages", F.lit(1))
    done = format_conversations(turns_of_table(table, "conv_id"), "conv_id")
    got = {r.conv_id: r for r in done.select("conv_id", parse_formatted(F.col("formatted")).alias("turns"),
                                            loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    for k, text in enumerate(TEXTS):
        assert [(t.role, t.text) for t in got[k].turns] == [
            ("user", text or ""), ("assistant", text or ""), ("<odd>", text or ""), ("assistant", text or "")]
        assert got[k].loss == (text or "") * 2
    assert [tuple(t) for t in got[50].turns] == [("", "x"), ("assistant", "y"), ("assistant", "y")]


def test_empty_and_unknown_tables(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert format_conversations(turns_of_table(empty, "conv_id"), "conv_id").collect() == []
    with pytest.raises(ValueError):
        turns_of_table(spark.range(1), "id")
