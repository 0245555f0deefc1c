"""Order-dependent scans agree with a brute-force pass, including heavily skewed keys."""

import random

from delayscope.operators.ordered import prior_max, previous_row


def test_prior_max_matches_brute_force_with_a_hot_key(spark):
    rng = random.Random(7)
    # Made-up rows: a third of them share one order timestamp (a hot second).
    rows = [(0 if i % 3 == 0 else rng.randint(1, 50), i, rng.randint(0, 1000)) for i in range(600)]
    df = spark.createDataFrame(rows, "ts int, seq int, v int")
    got = {r.seq: r.prior_max for r in prior_max(df, "v", ["ts", "seq"], buckets=7).collect()}
    best, expected = None, {}
    for ts, seq, v in sorted(rows):
        expected[seq] = best
        best = v if best is None else max(best, v)
    assert got == expected


def test_previous_row_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab"), rng.randint(0, 30), i, rng.randint(0, 3)) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, t int, id int, x int")
    got = {r.id: (r.prev_id, r.prev_x) for r in previous_row(df, ["g"], ["t", "id"], ["id", "x"], buckets=5).collect()}
    expected = {}
    for g in "ab":
        prev = (None, None)
        for _, t, i, x in sorted(r for r in rows if r[0] == g):
            expected[i] = prev
            prev = (i, x)
    assert got == expected
