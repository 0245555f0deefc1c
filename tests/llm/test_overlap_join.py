import random
import re
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa

from delayscope.llm.overlap_join import _sets, link_near_copies

FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force(rows, width, percent):
    """Components by comparing every pair of distinct ids."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
        n = min(width, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def corpus():
    """Made-up texts: copies with few to many edits, a line that all share, short and odd ones."""
    rng = random.Random(3)
    vocabulary = [f"w{k}" for k in range(300)] + ["É", "Ünder", " "]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One two"), (5, "one  TWO"), (6, "one two three"), (7, "x" * 5000)]
    line = words(12)
    for base in range(5):
        source = words(rng.choice((30, 60, 120)))
        for _ in range(25):
            text = list(source)
            for _ in range(rng.randrange(0, 8)):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            if rng.random() < 0.2:
                text = text[: int(len(text) * 0.9)]
            rows.append((len(rows) + 10, rng.choice((" ", "\n")).join(text)))
    rows += [(len(rows) + 500 + k, " ".join(line + words(rng.randrange(0, 40)))) for k in range(60)]
    return rows


def test_components_equal_brute_force(spark):
    rows = corpus()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    for width, percent in ((4, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_copies(df, width, percent).collect()}
        assert got == brute_force(rows, width, percent)


def test_empty_table_repeats_nulls_and_extra_columns(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert link_near_copies(empty).collect() == []
    rows = [(5, "a b c d e f g", 1), (5, "a b c d e f g", 1), (None, "a b c d e f g", 2), (9, "a b c d e f g", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, size int").withColumnRenamed("size", "digest")
    got = sorted((r.doc_id or 0, r.component_id) for r in link_near_copies(df).collect())
    assert got == [(0, None), (5, 5), (5, 5), (9, 5)]


def test_long_batches_are_hashed_in_small_slices():
    docs = SimpleNamespace(select=lambda *names: docs, mapInArrow=lambda run, schema: run)
    batch = pa.record_batch({"text": [" " * (1 << 20)] * 150, "id": range(150)})
    tracemalloc.start()
    try:
        rows = sum(out.num_rows for out in _sets(docs, 5, 80, whole=False)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 150 and peak < 140 << 20
