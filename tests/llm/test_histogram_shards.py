import random
from collections import Counter, defaultdict

from delayscope.llm.histogram_shards import shard_by_bytes


def test_shards_are_even_and_keep_equal_texts(spark):
    rng = random.Random(2)
    rows = [(k, "é" * rng.randrange(0, 900)) for k in range(4000)] + [(k, "copy " * 60) for k in range(5000, 5900)]
    rows += [(9000, None), (9001, ""), (9002, None)]
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, shard int")
    got = shard_by_bytes(docs).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    size, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        assert r["size"] == len((r.text or "").encode()) + 1
        size[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[r.text].add(r.shard)
    assert sorted(size) == list(range(8)) and max(size.values()) < 1.02 * sum(size.values()) / 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_a_group_larger_than_a_shard_is_spread(spark):
    docs = spark.createDataFrame([(k, "same text") for k in range(3000)] + [(k, f"t{k}") for k in range(4000, 6000)],
                                 "doc_id long, text string")
    size = Counter()
    for r in shard_by_bytes(docs).collect():
        size[r.shard] += r["size"]
    assert max(size.values()) < 1.02 * sum(size.values()) / 8


def test_empty_table(spark):
    assert shard_by_bytes(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert shard_by_bytes(spark.createDataFrame([(1, None)], "doc_id long, text string")).first().slot == 0
