import numpy as np
import pytest

from delayscope.llm.spectral_split import polar_factor, principal_directions
from delayscope.llm.whitening import fit_whitening, whiten


@pytest.mark.parametrize("spectrum", [
    [5, 4, 3, 2, 1, 0.5, 0.1], [1, 1, 1, 1], [3, 3, 3, 1e-9, 1e-9, 0], [1e6, 1, 1, 1e-6, 0, 0], [2, 2 - 1e-13, 1], [7],
    list(np.linspace(0, 1, 64)), list(np.geomspace(1e-12, 1e3, 40))])
def test_directions_are_eigenvectors(spectrum):
    q, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(spectrum),) * 2))
    a = q * np.array(spectrum) @ q.T
    a = (a + a.T) / 2
    values, vectors = principal_directions(a)
    size = np.linalg.norm(a)
    assert np.allclose(values, sorted(spectrum, reverse=True), atol=1e-13 * size * len(a), rtol=0)
    assert np.abs(vectors.T @ vectors - np.eye(len(a))).max() < 1e-13 * len(a)
    assert np.linalg.norm(a @ vectors - vectors * values) < 1e-13 * size * len(a)


def test_polar_factor_of_a_nearly_singular_matrix():
    u, _, v = np.linalg.svd(np.random.default_rng(2).standard_normal((9, 9)))
    a = u * np.geomspace(1, 1e-12, 9) @ v
    assert np.allclose(polar_factor(a), u @ v, atol=1e-3)
    assert np.allclose(polar_factor(a).T @ polar_factor(a), np.eye(9), atol=1e-12)


def expected(rows, scale=256):
    """Main directions by numpy's own eigensolver, from exact sums of the distinct rounded vectors."""
    steps = {i: [int(np.floor(float(c) * scale)) for c in v] for i, v in rows}
    fit = sorted(set(map(tuple, steps.values())))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    x = np.array(fit, float) - np.array(sums) / n
    values, vectors = np.linalg.eigh(x.T @ x / n)
    deviation = {i: sum((n * c - s) ** 2 for c, s in zip(v, sums)) for i, v in steps.items()}
    white = {i: (np.array(v) - np.array(sums) / n) @ vectors[:, ::-1] / np.sqrt(np.abs(values[::-1])) for i, v in steps.items()}
    return n, deviation, white, values[::-1] / values.sum()


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(3)
    points = rng.standard_normal((400, 6)) * [9, 5, 3, 1, 0.5, 0.1] @ rng.standard_normal((6, 6)) + 50
    rows = [(k, [float(c) for c in p]) for k, p in enumerate(points)]
    rows += [(1000 + k, rows[0][1]) for k in range(200)]
    odd = [(-1, None), (-2, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (-3, [float("nan")] * 6), (-4, [float("inf")] * 6),
           (-5, [1.0]), (-6, []), (-7, [1e300] * 6)]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, steps int").repartition(7)
    model = fit_whitening(df, components=4)
    n, deviation, white, explained = expected(rows)
    assert model.vectors == n and model.identity_error < 1e-9
    assert np.allclose(model.explained, explained[:4], rtol=1e-9)
    got = {r.vec_id: r for r in whiten(df, model).collect()}
    assert {i: r.deviation for i, r in got.items()} == deviation
    for k in range(4):
        ours, theirs = (np.array([side[i][k] for i in sorted(white)]) for side in ({i: r.whitened for i, r in got.items()}, white))
        assert np.allclose(ours, theirs, atol=1e-8) or np.allclose(ours, -theirs, atol=1e-8)


def test_few_and_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert fit_whitening(spark.createDataFrame([], schema), 4) is None
    assert fit_whitening(spark.createDataFrame([(1, [None])], schema), 4) is None
    same = spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [0.5, 1.0])], schema)
    model = fit_whitening(same, 4)
    assert model.vectors == 1 and len(model.variances) == 0
    assert [(r.deviation, r.whitened) for r in whiten(same, model).collect()] == [(0, [])] * 3
    line = spark.createDataFrame([(1, [0.0, 0.0]), (2, [1.0, 1.0])], schema)
    assert len(fit_whitening(line, 4).variances) == 1


def test_deviation_beyond_a_long_is_null(spark):
    rows = [(k, [float(k * 4000), 0.0]) for k in range(2000)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    _, deviation, _, _ = expected(rows)
    got = {r.vec_id: r.deviation for r in whiten(df, fit_whitening(df, 1)).collect()}
    assert got == {i: d if d < 2**63 else None for i, d in deviation.items()}
    assert None in got.values() and any(got.values())
