import random
from collections import Counter

from pyspark.sql import functions as F

from delayscope.llm import mixture
from delayscope.llm.mixture import cycled_weights, mix_documents, mix_sources


def filled(sizes, weights, repeats=3):
    """Targets by sharing what is left among sources below their cap until none is above."""
    total, targets, open_ = sum(sizes.values()), {}, set(sizes)
    while open_:
        left = total - sum(targets.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        over = {s for s in open_ if share[s] > repeats * sizes[s]}
        if not over:
            return targets | share
        targets |= {s: float(repeats * sizes[s]) for s in over}
        open_ -= over
    return targets


def test_sources_meet_their_targets(spark):
    rng = random.Random(1)
    rows = [(k, rng.choice(["a", "b", "b", "b", "b", None, "z", "é"]), "w " * rng.choice((0, 5, 40, 300))) for k in range(900)]
    rows += [(k, "tiny", "w w") for k in range(2000, 2004)] + [(5000, "a", None), (5001, "none", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("target", F.lit("x"))
    weights = cycled_weights(docs, (5, 2, 1))
    got = mix_sources(docs, weights).collect()
    again = {r.doc_id: r.taken for r in mix_sources(docs.repartition(5), weights).collect()}
    assert {r.doc_id: r.taken for r in got} == again and len(got) == len(rows)

    source = {k: s for k, s, _ in rows}
    order = sorted((s for s in set(source.values()) if s is not None)) + [None]
    sizes = {s: sum(len((t or "").split()) for _, o, t in rows if o == s) for s in order}
    expected = filled(sizes, {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)})
    for s in order:
        own = [r for r in got if source[r.doc_id] == s]
        assert all(r.source_size == sizes[s] and abs(r.target - expected[s]) < 1e-6 and r.taken <= 3 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - expected[s]) <= max(8, 0.01 * expected[s])


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mix_sources(docs, cycled_weights(docs, (5, 2, 1))).collect() == []
    blank = spark.createDataFrame([(1, "a", None)], "doc_id long, source string, text string")
    assert mix_sources(blank, cycled_weights(blank, (1,))).first().taken == 0


def test_a_small_source_meets_its_target_beside_a_huge_one(spark, monkeypatch):
    monkeypatch.setattr(mixture, "_SLOTS", 1000)  # as if the corpus were a thousand times as large
    rows = [(k, "small", "w " * 10) for k in range(50)] + [(k, "huge", "w " * 20_000) for k in range(50, 150)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = [r for r in mix_sources(docs, cycled_weights(docs, (1,))).collect() if r.doc_id < 50]
    assert abs(sum(r.taken for r in got) - 1500) <= 15 and all(r.slots for r in got)


def test_documents_come_in_the_order_of_the_schedule(spark):
    rows = [(k % 700, "abc"[k % 10 // 4], "w " * (1 + k % 7)) for k in range(3000)] + [(None, "a", "w w"), (1, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("kept"))
    got = mix_documents(docs, cycled_weights(docs, (5, 2, 1))).collect()
    assert set(got[0].asDict()) == {"doc_id", "source", "text", "size"}
    taken = Counter((r.doc_id, r.source, r.text) for r in got)
    there = Counter(rows)
    assert all(n <= 3 * there[row] for row, n in taken.items()) and (1, None, None) not in taken
    # Every tenth of the mix has about the same share of each source's words.
    words = lambda part: {s: sum(len(r.text.split()) for r in part if r.source == s) for s in "abc"}
    whole, tenth = words(got), len(got) // 10
    for k in range(10):
        part = words(got[k * tenth : (k + 1) * tenth])
        assert all(abs(part[s] / sum(part.values()) - whole[s] / sum(whole.values())) < 0.05 for s in "abc")
