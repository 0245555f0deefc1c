"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-random rotation (random signs and a fast Hadamard transform, three
times) turns each unit vector; its hash is the signed axis it comes closest to.
A query looks into the buckets of its closest axes in several tables.  All that
it finds there is ranked by exact distance inside the task that holds the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayscope.llm.staging import settled

_CHUNK = 20_000  # vectors of a bucket that one task compares at once


def rotated(x: np.ndarray, table: int) -> np.ndarray:
    """Rows after the table's pseudo-random rotation, padded to a power of two; lengths are scaled alike."""
    size = 1 << max(0, x.shape[1] - 1).bit_length()
    y = np.pad(x, ((0, 0), (0, size - x.shape[1])))
    signs = np.random.default_rng([23, table]).choice([-1.0, 1.0], (3, size))
    for sign in signs:
        y = y * sign
        half = 1
        while half < size:
            pairs = y.reshape(len(y), -1, 2, half)
            y = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(y), size)
            half *= 2
        y /= np.sqrt(size)
    return y


def _nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple]:
    """(query, id, distance) of the k nearest other vectors of each query, ties to the smaller id."""
    norms = (vectors**2).sum(axis=1)
    for q, query_id in zip(queries, query_ids.tolist()):
        rough = norms - 2 * (vectors @ q)
        rough[ids == query_id] = np.inf
        found = np.flatnonzero(np.isfinite(rough))
        if len(found) > k:
            limit = np.partition(rough, k - 1)[k - 1]
            found = np.flatnonzero(rough <= limit + 1e-9 * (1 + abs(limit)))
        exact = np.sqrt(((vectors[found] - q) ** 2).sum(axis=1))
        best = np.lexsort((ids[found], exact))[:k]
        yield np.full(len(best), query_id), ids[found][best], exact[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = 8, probes: int = 16,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``id_col`` and ``score`` (Euclidean distance) of the ``k`` nearest found.

    ``queries`` are rows of the same kind; a query doesn't find its own id.  A
    vector that is null, zero or holds a null, infinite or NaN takes no part.
    All vectors must have one length.  There are fewer than ``k`` rows only if there are fewer
    other vectors.  More tables or probes find more of the
    true neighbours and compare more pairs.
    """
    usable = F.expr(f"{vector_col} IS NOT NULL AND exists({vector_col}, x -> x != 0) "
                    f"AND forall({vector_col}, x -> x IS NOT NULL AND abs(x) < double('infinity'))")

    def clean(table: DataFrame) -> DataFrame:
        return table.where(usable).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))

    # Of equal vectors, no query can need more than the k + 1 smallest ids.
    copies = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    base = settled(clean(vectors).withColumn("copy", copies).where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    count = base.count()
    rows = (base.withColumn("query", F.lit(False)).unionByName(clean(queries).withColumn("query", F.lit(True))))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                x = np.stack(batch.column(1).to_numpy(zero_copy_only=False))
                query = batch.column(2).to_numpy(zero_copy_only=False)
                chunks = 1 + count // (2 * x.shape[1] * _CHUNK)
                for table in range(tables):
                    y = rotated(x, table)
                    near = np.argsort(-np.concatenate([y, -y], axis=1), axis=1, kind="stable")[:, :probes]
                    # A vector has one bucket and lies in one chunk of it; a query goes to all chunks of several.
                    row, bucket = np.nonzero(~query)[0], near[~query, 0]
                    chunk = batch.column(0).to_numpy()[row] // 7 % chunks
                    asked = np.repeat(np.nonzero(query)[0], near.shape[1] * chunks)
                    row = np.concatenate([row, asked])
                    bucket = np.concatenate([bucket, np.repeat(near[query].ravel(), chunks)])
                    chunk = np.concatenate([chunk, np.tile(np.arange(chunks), int(query.sum()) * near.shape[1])])
                    key = (bucket * chunks + chunk) * tables + table
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key.astype(np.int64)), *(c.take(pa.array(row)) for c in batch.columns)], ["key", "id", "v", "query"])

    def search(bucket: pa.Table) -> pa.Table:
        query = bucket["query"].to_numpy()
        ids = bucket["id"].to_numpy()
        found = []
        if query.any() and not query.all():
            x = np.stack(bucket["v"].to_numpy())
            found = list(_nearest(x[query], ids[query], x[~query], ids[~query], k))
        columns = [np.concatenate(c) for c in zip(*found)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    def nearest(keyed: DataFrame) -> DataFrame:
        found = keyed.groupBy("key").applyInArrow(search, "query_id long, id long, score double")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
        return (found.groupBy("query_id", "id").agg(F.min("score").alias("score")).withColumn("rank", rank)
                .where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score"))

    near = settled(nearest(rows.mapInArrow(hashed, "key long, id long, v array<double>, query boolean")), "neighbours")

    # Queries whose buckets held too few vectors meet all of them, a block at a time.
    full = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = clean(queries).join(full, "id", "left_anti")
    if short.isEmpty():
        return near
    blocks = 1 + count // _CHUNK
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    rest = nearest(base.select(block.cast("long").alias("key"), "id", "v", F.lit(False).alias("query")).unionByName(
        short.select(everywhere.alias("key"), "id", "v", F.lit(True).alias("query"))))
    return near.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").unionByName(rest)
