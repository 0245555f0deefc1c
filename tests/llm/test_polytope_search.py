import numpy as np

from delayscope.llm.polytope_search import nearest_vectors


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 24))
    x[2000:2100] = x[7]
    rows = [(k, v) for k, v in enumerate((x / np.linalg.norm(x, axis=1, keepdims=True)).tolist())]
    odd = [(5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24), (5300, [None] + [1.0] * 23), (5400, [float("inf")] * 24)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table.where("vec_id % 100 = 0")).collect()
    v = np.array([r[1] for r in rows])
    found = total = 0
    for q in range(0, 3000, 100):
        distance = np.sqrt(((v - v[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        best = np.lexsort((np.arange(3000), distance))[:10]
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 11)) and all(r.score == distance[r.vec_id] for r in own)
        found, total = found + len({r.vec_id for r in own} & set(best.tolist())), total + 10
        if q == 2000:
            assert [r.vec_id for r in own] == best.tolist()
    assert len(got) == total and found >= 0.9 * total


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(100, [1.0, 0.0]), (3, [1.0, 0.1])], "vec_id long, embedding array<double>")
    assert [tuple(r)[:3] for r in nearest_vectors(table, table.where("vec_id = 100")).collect()] == [(100, 1, 3)]
    assert nearest_vectors(table.limit(0), table.limit(0)).collect() == []


def test_short_tables_give_all_candidates(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(30, 64)).tolist()
    table = spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<double>")
    ten = table.where("vec_id < 10")
    got = nearest_vectors(ten, ten, k=10).collect()
    assert sorted((r.query_id, r.vec_id) for r in got) == [(a, b) for a in range(10) for b in range(10) if a != b]
    assert all(r.score == np.sqrt(((np.array(x[r.query_id]) - x[r.vec_id]) ** 2).sum()) for r in got)
    monkeypatch.setattr("delayscope.llm.polytope_search._CHUNK", 7)
    got = nearest_vectors(table, table, k=20, tables=1, probes=2).collect()
    assert sorted((r.query_id, r.rank) for r in got) == [(q, k) for q in range(30) for k in range(1, 21)]
