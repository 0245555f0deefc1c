import random

from delayscope.llm.toxicity import Restorer, fit_toxicity, letter_model, restore_word, score_toxicity

# Made-up documents; the insults are there to be found.
INSULTS = ["idiot", "moron", "stupid"]


def corpus(rng):
    words = ["the", "river", "stone", "walks", "near", "tall", "green", "house", "and", "morning"]
    rows, labels = [], []
    for k in range(900):
        text, toxic = [rng.choice(words) for _ in range(rng.randrange(5, 60))], k % 6 == 0
        if toxic:
            text.insert(rng.randrange(len(text)), rng.choice(INSULTS))
        rows.append((k, " ".join(text)))
        labels.append((k, int(toxic)))
    return rows, labels


def test_disguised_words_are_found(spark):
    rows, labels = corpus(random.Random(8))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int").where("doc_id < 700"))
    odd = [(1, "you 1d10t and"), (2, "such a m0r0n"), (3, "how stuuuupid"), (4, "an i d i o t walks"), (5, "near the river"), (6, None), (7, "")]
    more = spark.createDataFrame([*odd, *((k + 100, t) for k, t in rows[700:])], "doc_id long, text string")
    got = {r.doc_id: r.toxicity >= 0.5 for r in score_toxicity(more, model).collect()}
    assert [got[k] for k in range(1, 8)] == [True] * 4 + [False] * 3
    assert sum(got[k + 100] == bool(y) for k, y in labels[700:]) > 195


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= score_toxicity(docs, model).first().toxicity <= 1
    assert score_toxicity(docs.limit(0), model).collect() == []
    assert restore_word("0", letter_model(docs)) == "o"


def test_spelled_and_stretched_words_are_found(spark):
    rows, labels = corpus(random.Random(9))
    # Made-up texts: a one-letter word, and a German insult.
    rows = [(k, t.replace("near", "a").replace("moron", "scheiße")) for k, t in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    odd = ["a i d i o t", "1 d 1 0 t", "s c h e i ß e", "st" + "u" * 60 + "pid", "i.d.i.o.t", "sche1ße", "r i v e r", "1 3 5 7 0", "a r i v e r"]
    got = score_toxicity(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), model).orderBy("doc_id").collect()
    assert [r.toxicity >= 0.5 for r in got] == [True] * 6 + [False] * 3


def test_lookalikes_at_the_end_of_a_word_are_read(spark):
    # Made-up documents with mild insults in disguise.
    rng = random.Random(5)
    plain = ["the", "river", "stone", "glass", "idiot", "ass", "asshole", "shit", "near", "tall"]
    docs = spark.createDataFrame([(k, " ".join(rng.choices(plain, k=30))) for k in range(300)], "doc_id long, text string")
    restorer = Restorer(letter_model(docs))
    for disguised, word in {"idio7": "idiot", "a$$": "ass", "a55": "ass", "asshol3": "asshole", "shi7": "shit", "idio7!": "idiot"}.items():
        assert word in restorer.words(f"the {disguised} near")
