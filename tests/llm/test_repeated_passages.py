import random
import re
from collections import Counter

from delayscope.llm.repeated_passages import drop_repeated_passages


def brute_force(texts, window):
    """Kept words of each text, by counting every window of all texts."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    starts = lambda w: range(len(w) - window + 1)
    count = Counter(tuple(w[i : i + window]) for w in words for i in starts(w))
    out = []
    for w in words:
        gone = {k for i in starts(w) if count[tuple(w[i : i + window])] > 1 for k in range(i, i + window)}
        out.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


def corpus():
    """Made-up texts that share passages of all lengths at all offsets, and odd ones."""
    rng = random.Random(5)
    words = lambda n: [rng.choice("abcdefghijklmnopqrstuvwxyzÄé") + str(rng.randrange(9)) for _ in range(n)]
    passages = [words(n) for n in (5, 8, 9, 10, 14, 30, 60)]
    texts = [None, "", " \n", "one", "x " * 40, "Case " * 3, "z" * 3000]
    for _ in range(150):
        text = words(rng.randrange(0, 30))
        for _ in range(rng.randrange(0, 3)):
            text += rng.choice(passages)[rng.randrange(0, 3):] + words(rng.randrange(0, 12))
        texts.append(rng.choice((" ", "\t", " \n ")).join(text))
    return texts + texts[20:30] + [texts[40].upper()]


def test_kept_words_equal_brute_force(spark):
    texts = corpus()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    for window in (8, 9):
        got = {r.doc_id: r for r in drop_repeated_passages(df, window).collect()}
        assert [(got[i].n_words, got[i].n_removed, got[i].kept_text) for i in range(len(texts))] == brute_force(texts, window)
        assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in got.values())


def test_many_sheets_and_ranges_give_the_same(spark, monkeypatch):
    texts = corpus()
    monkeypatch.setattr("delayscope.llm.repeated_passages.SHEET_BYTES", 900)
    monkeypatch.setattr("delayscope.llm.repeated_passages.RANGE_BYTES", 2000)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in drop_repeated_passages(df, 8).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, 8)


def test_empty_table_null_ids_repeated_rows_and_clashing_columns(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    rows = [(None, "a b c d e", 1), (3, "q r s t u", 2), (3, "q r s t u", 2), (4, "a b c d", 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, sheet int")
    got = sorted((r.doc_id or 0, r.n_removed, r.kept_text) for r in drop_repeated_passages(df, 4).collect())
    assert got == [(0, 4, "e"), (3, 5, ""), (3, 5, ""), (4, 4, "")]
