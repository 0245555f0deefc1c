import random
import re
from collections import Counter

import numpy as np

from delayscope.llm import quality
from delayscope.llm.quality import ByteModel, count_triples, fit_quality, judge_quality, quality_limits, score_quality


def test_probabilities_sum_to_one(spark):
    table = count_triples(spark.createDataFrame([("the cat sat on the mat",), (None,), ("",)], "text string")).toArrow()
    model = ByteModel(table["triple"].to_numpy().astype(np.int64), table["n"].to_numpy())
    assert np.allclose(np.exp(model.log_p.astype(float)).reshape(model.size, model.size, -1).sum(axis=2), 1, atol=1e-5)


def test_junk_goes_and_clean_text_stays(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice(["ta", "ri", "no", "el", "us"]) for _ in range(rng.randrange(1, 4)))
    clean = [(k, " ".join(word() for _ in range(rng.randrange(3, 80))), rng.choice(["a", None])) for k in range(600)]
    junk = [(k, " ".join(word().upper() + "$#" for _ in range(60)), "a") for k in range(1000, 1040)]
    docs = spark.createDataFrame([*clean, *junk, (2000, None, "a"), (2001, "", "z")], "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 400").select("doc_id")
    scored = score_quality(docs, fit_quality(docs, trusted))
    kept = {r.doc_id for r in judge_quality(scored, quality_limits(scored, trusted)).where("keep").collect()}
    assert len([k for k, *_ in clean if k in kept]) > 585 and not kept & {k for k, *_ in junk} and 2001 in kept
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), trusted)).collect() == []


def test_ordinary_words_in_senseless_order_are_less_likely(spark):
    rng = random.Random(7)
    # Made-up sentences in which each word allows few others to follow.
    names = [a + b for a in ("ta", "ri", "no", "el", "us", "mo") for b in ("ka", "li", "do", "ser", "un")]
    follow = {w: rng.sample(names, 3) for w in names}

    def sentence():
        out = [rng.choice(names)]
        while len(out) < 80:
            out.append(rng.choice(follow[out[-1]]))
        return out

    clean = [sentence() for _ in range(400)]
    mixed = [rng.sample(s, len(s)) for s in clean[300:]]
    docs = spark.createDataFrame([(k, " ".join(s), "a") for k, s in enumerate(clean + mixed)], "doc_id long, text string, lang string")
    trusted = docs.where("doc_id < 300").select("doc_id")
    scored = score_quality(docs, fit_quality(docs, trusted))
    kept = {r.doc_id for r in judge_quality(scored, quality_limits(scored, trusted)).where("keep").collect()}
    assert len([k for k in range(400) if k in kept]) > 390 and not [k for k in range(400, 500) if k in kept]


def discounts(counts):
    n1, n2, n3, n4 = (max(1, sum(c == k for c in counts)) for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    values = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [0, *(min(max(v, 0.1), k + 1) for k, v in enumerate(values))]


def test_perplexities_equal_a_plain_kneser_ney_model(spark):
    rng = random.Random(8)
    word = lambda: rng.choice(["ka", "li", "do", "serä", "un", "mo", "ta"]) * rng.randrange(1, 4)
    texts = {k: " ".join(word() for _ in range(rng.randrange(1, 40))) for k in range(90)} | {100: "", 101: "zzz new, words! "}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    trusted = set(range(60))
    model = fit_quality(docs, docs.where("doc_id < 60").select("doc_id"))
    got = {r.doc_id: r.perplexity for r in score_quality(docs, model).collect()}

    def pairs(text):
        """Words with the marks before them, each after the one before; the text's edge comes first."""
        words = ["\n\n", *re.findall(r"\W*\w+|\W+$", text)]
        return list(zip(words, words[1:]))

    all_pairs = Counter(p for k in trusted for p in pairs(texts[k]))
    first, second = discounts(all_pairs.values()), discounts(Counter(w for _, w in all_pairs).values())
    followers = Counter(w for _, w in all_pairs)
    left = sum(second[min(n, 3)] for n in followers.values()) / len(all_pairs)
    log_p = {}
    for k, text in texts.items():
        own = Counter(pairs(text)) if k in trusted else Counter()
        rest = {p: n - own[p] for p, n in all_pairs.items() if n > own[p]}
        spelled, at, total = model.spelling.spelled(np.frombuffer(b"\n\n" + text.encode(), np.uint8)), 2, 0.0
        for before, w in pairs(text):
            p_spelled = np.exp(spelled[at + len(w.encode())] - spelled[at])
            at += len(w.encode())
            follows = sum(b == w for _, b in rest)
            alone = (follows - second[min(follows, 3)]) / len(all_pairs) + left * p_spelled
            after = [n for (a, _), n in rest.items() if a == before]
            n = rest.get((before, w), 0)
            spare = sum(first[min(c, 3)] for c in after) / sum(after) if after else 1
            total += np.log((n - first[min(n, 3)]) / max(1, sum(after)) + spare * alone)
        log_p[k] = total
    size = {k: len(t.encode()) for k, t in texts.items()}
    prior = 60 * sum(log_p[k] for k in trusted) / sum(size[k] for k in trusted)
    for k in texts:
        assert np.isclose(got[k], np.exp(-(log_p[k] + prior) / (size[k] + 60)), rtol=1e-6), (k, texts[k])


def test_pairs_are_packed_and_groups_change_nothing(spark, monkeypatch):
    rng = random.Random(9)
    names = [a + b + c for a in ("ta", "ri", "no", "el") for b in ("ka", "li", "do", "ser") for c in ("", "n", "s")]
    docs = spark.createDataFrame([(k, " ".join(rng.choice(names) for _ in range(50))) for k in range(120)], "doc_id long, text string")
    trusted = docs.where("doc_id < 80").select("doc_id")
    scores = lambda model: {r.doc_id: r.perplexity for r in score_quality(docs, model).collect()}
    whole = scores(fit_quality(docs, trusted))
    monkeypatch.setattr(quality, "_GROUP_BYTES", 6000)
    monkeypatch.setattr(quality, "_PART_BYTES", 9000)
    model = fit_quality(docs, trusted)
    got = scores(model)
    assert got.keys() == whole.keys() and all(np.isclose(got[k], whole[k], rtol=1e-9) for k in whole)
    # Over a thousand different pairs take a few rows beside those of the words.
    assert model.pairs > 1000 and model.facts.count() < 2 * len(names)
