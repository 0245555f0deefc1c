"""Whiten vectors: project them on the main directions of their covariance, each with variance 1.

Entries are first rounded down to steps of ``1 / scale``, which makes sums exact and
results repeatable.  The mean and covariance count each distinct rounded vector once, so that
copies don't bend the directions.  Tasks send sums of products for each pair of
dimensions; only the covariance, whose size depends on the dimensions alone, reaches
the driver, and only the directions are sent back to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm.spectral_split import principal_directions
from delayscope.llm.staging import settled

_LIMIT = float(1 << 31)  # rounded entries fit into four bytes


@dataclass(frozen=True)
class Whitening:
    """What is needed to whiten a vector, and how well it worked on the vectors it was fitted to."""

    scale: int
    vectors: int  # distinct ones
    sums: tuple[int, ...]  # of their rounded entries, by dimension
    directions: np.ndarray  # one column for each component
    variances: np.ndarray  # along the components
    explained: np.ndarray  # their shares of all variance
    identity_error: float  # greatest difference between the covariance of the whitened vectors and the identity

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """Rounded vectors less the mean; whole numbers are subtracted first, to keep small differences."""
        middle, rest = _split_mean(self.sums, self.vectors)
        return (steps - middle).astype(float) - rest

    def apply(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) @ self.directions / np.sqrt(self.variances)


def _split_mean(sums: tuple[int, ...], count: int) -> tuple[np.ndarray, np.ndarray]:
    middle = [(2 * s + count) // (2 * count) for s in sums]
    rest = [(s - m * count) / count for s, m in zip(sums, middle)]
    return np.array(middle, np.int64), np.array(rest)


def _rounded(vectors: DataFrame, id_col: str, vector_col: str, scale: int, width: int) -> DataFrame:
    """``id`` and ``steps``, the rounded entries as four-byte integers, of all usable vectors of ``width`` entries."""
    entry = lambda c: F.floor(c.cast("double") * scale)
    usable = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double") * scale) < _LIMIT, F.lit(False)))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype("<i4").reshape(-1, width)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in values], pa.binary())],
                                             ["id", "steps"])

    rows = vectors.where((F.size(vector_col) == width) & usable)
    kind = vectors.schema[id_col].dataType.simpleString()
    return rows.select(F.col(id_col).alias("id"), F.transform(vector_col, entry).alias("steps")).mapInArrow(
        packed, f"id {kind}, steps binary")


def _unpacked(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, width).astype(np.int64)


def _width(vectors: DataFrame, vector_col: str) -> int:
    """The most frequent length of a vector, the greater one if tied; 0 without vectors."""
    sizes = vectors.where(F.size(vector_col) > 0).groupBy(F.size(vector_col).alias("width")).count()
    row = sizes.orderBy(F.desc("count"), F.desc("width")).first()
    return row.width if row else 0


def _products(steps: DataFrame, width: int, centre, size: int) -> np.ndarray:
    """Sum over all rows of the products of each pair of the ``size`` values that ``centre`` gives."""
    i, j = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            values = centre(_unpacked(batch.column(0), width))
            total += values.T @ values
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])],
                                         ["i", "j", "total"])

    out = np.zeros((size, size))
    for row in (steps.mapInArrow(products, "i int, j int, total double")
                .groupBy("i", "j").agg(F.sum("total").alias("total")).toLocalIterator()):
        out[row.i, row.j] = out[row.j, row.i] = row.total
    return out


def fit_whitening(vectors: DataFrame, components: int, scale: int = 256, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> Whitening | None:
    """The first ``components`` main directions of the vectors; ``None`` without usable vectors.

    Vectors that are null, hold a null, non-finite or huge entry (2**31 / scale and beyond), or have
    another length than most take no part.  There are fewer components if the vectors
    vary in fewer directions.
    """
    width = _width(vectors, vector_col)
    if not width:
        return None
    steps = settled(_rounded(vectors, id_col, vector_col, scale, width).select("steps").distinct(), "distinct-vectors")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _unpacked(batch.column(0), width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(width), pa.int32()), pa.array(np.full(width, len(values)), pa.int64()),
                 pa.array(values.sum(axis=0), pa.int64())], ["i", "rows", "total"])

    rows = (steps.mapInArrow(sums, "i int, rows long, total long").groupBy("i")
            .agg(F.sum("rows").alias("rows"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
            .orderBy("i").collect())
    if not rows:
        return None
    count, totals = rows[0].rows, tuple(int(r.total) for r in rows)
    middle, rest = _split_mean(totals, count)
    covariance = _products(steps, width, lambda x: (x - middle).astype(float), width) / count - np.outer(rest, rest)
    values, directions = principal_directions(covariance)
    kept = min(components, int((values > values[0] * width * np.finfo(float).eps).sum()) if values[0] > 0 else 0)
    parts = dict(scale=scale, vectors=count, sums=totals, directions=directions[:, :kept], variances=values[:kept],
                 explained=values[:kept] / np.trace(covariance) if kept else values[:0])
    error = 0.0
    if kept:
        check = _products(steps, width, Whitening(**parts, identity_error=0.0).apply, kept) / count
        error = float(np.abs(check - np.eye(kept)).max())
    return Whitening(**parts, identity_error=error)


def whiten(vectors: DataFrame, model: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id_col``, ``deviation`` and ``whitened`` of every usable vector, repeated rows included.

    ``whitened`` has one entry for each component.  ``deviation`` is the exact squared distance of
    the rounded vector times the number of fitted vectors from their sum; null if it exceeds a long.
    """
    width = len(model.sums)
    wrapped = np.array([s & 0xFFFFFFFFFFFFFFFF for s in model.sums], np.uint64)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = _unpacked(batch.column(1), width)
            # Arithmetic modulo 2**64 is exact wherever the result itself fits.
            apart = steps.astype(np.uint64) * np.uint64(model.vectors) - wrapped
            exact = (apart * apart).sum(axis=1, dtype=np.uint64).view(np.int64)
            about = (model.centred(steps) ** 2).sum(axis=1) * float(model.vectors) ** 2
            white = model.apply(steps)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(exact, mask=about >= 2.0**63),
                 pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], white.ravel())],
                ["id", "deviation", "whitened"])

    kind = vectors.schema[id_col].dataType.simpleString()
    return _rounded(vectors, id_col, vector_col, model.scale, width).mapInArrow(
        apply, f"id {kind}, deviation long, whitened array<double>").withColumnRenamed("id", id_col)
