import random

from delayscope.llm.edit_embedding import add_fingerprints, fingerprints, likeness, linked_by_bands


def random_text(rng, n):
    return "".join(rng.choice("abcdefghij klmnop") for _ in range(n))


def test_few_edits_stay_close_and_other_texts_do_not():
    rng = random.Random(1)
    for n in (40, 400, 9000):
        texts = [random_text(rng, n) for _ in range(60)]
        edited = [t[: n // 2] + "x" + t[n // 2 :] for t in texts]
        prints = fingerprints(texts + edited)
        near = [likeness(a, b) for a, b in zip(prints, prints[60:])]
        far = [likeness(a, b) for a, b in zip(prints, prints[1:60])]
        assert sum(near) / 60 > 0.75 and max(far) < 0.5


def test_a_text_has_one_fingerprint_in_any_company():
    rng = random.Random(2)
    texts = ["", "a", "\0", "é🙂" * 9, random_text(rng, 3000), "a" * 7000]
    alone = [fingerprints([t])[0] for t in texts]
    assert fingerprints(texts) == alone and fingerprints(texts[::-1]) == alone[::-1]
    assert likeness("0.", "0.") == 1 and likeness("0.", alone[1]) == 0


def test_tables_and_bands(spark):
    rng = random.Random(3)
    base = random_text(rng, 600)
    rows = [(k, base[:k] + "#" + base[k:], "y") for k in range(0, 600, 30)] + [(1000, None, ""), (1001, random_text(rng, 600), "y")]
    table = add_fingerprints(spark.createDataFrame(rows, "id long, text string, print string"), {"text": "print"})
    assert table.columns == ["id", "print"] and table.count() == len(rows)
    linked = {r.id: r.other for r in linked_by_bands(table, "id", "print", least=0.6).collect()}
    assert len(linked) > 15 and 1001 not in linked
    empty = spark.createDataFrame([], "id long, text string")
    assert add_fingerprints(empty, {"text": "print"}).collect() == []
