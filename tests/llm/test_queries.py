"""Named corpus queries over landed tables, against plain Python on the same rows."""

from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq

from delayscope.llm import queries
from tests.conftest import data_dir
from tests.llm import test_repeated_passages, test_whitening


def rows_of(folder, name, *columns):
    table = pq.read_table(folder / f"{name}.parquet", columns=list(columns))
    return list(zip(*(table[c].to_pylist() for c in columns)))


def test_texts_without_repeats(spark):
    for folder in (data_dir() / "sf0.01", data_dir() / "odd"):
        docs = rows_of(folder, "documents", "doc_id", "text")
        cut = test_repeated_passages.brute_force([t for _, t in docs], 35)
        expected = sorted((i, n, gone, sha256(kept.encode()).hexdigest()) for (i, _), (n, gone, kept) in zip(docs, cut))
        assert sorted(map(tuple, queries.texts_without_repeats(spark, str(folder)).collect())) == expected


def test_whitened_embeddings(spark):
    for folder in (data_dir() / "sf0.01", data_dir() / "odd"):
        usable = [(i, v) for i, v in rows_of(folder, "embeddings", "vec_id", "embedding")
                  if v is not None and all(c is not None and np.isfinite(c) for c in v)]
        n, deviation, white, explained = test_whitening.expected(usable)
        got = queries.whitened_embeddings(spark, str(folder)).collect()
        assert len(got) == 4 * len(usable) and {r.n for r in got} == {n}
        assert max(r.identity_error for r in got) < 1e-9
        for k in range(4):
            part = [r for r in got if r.component == k + 1]
            assert all(r.deviation == deviation[r.vec_id] for r in part)
            assert np.allclose([r.explained for r in part], explained[k], rtol=1e-9)
            ours, theirs = np.array([r.whitened for r in part]), np.array([white[r.vec_id][k] for r in part])
            assert np.allclose(ours, theirs, atol=1e-8) or np.allclose(ours, -theirs, atol=1e-8)
