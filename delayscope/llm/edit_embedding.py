"""Fingerprints of texts under which a small edit distance is a small Hamming distance.

A walk reads a text from its first character.  At step j it writes down the
character it stands on, then stays or moves on by a random bit that depends only
on j and that character.  Two walks over equal stretches soon fall into step
again after an insertion or deletion, so what they write differs little.

Fingerprints keep a hash digit of the steps in a random sample.  Samples for long
texts are subsets of those for short texts, so any two can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from delayscope.llm.pieces import text_slices

_SAMPLES = 256  # steps kept of a text, half to all of this number
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
_CHUNK = 1 << 16


@lru_cache(512)
def _random(chunk: int) -> tuple[np.ndarray, np.ndarray]:
    """For a run of steps, the odd factors that decide the moves, and how sparse a sample still holds each step."""
    rng = np.random.default_rng([17, chunk])
    factors = rng.integers(0, 1 << 31, _CHUNK, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return factors, np.minimum(rng.geometric(0.5, _CHUNK) - 1, 40).astype(np.int64)


def _sparsity(length: int) -> int:
    """Texts of this many characters keep one step in 2**sparsity; a walk takes about two steps a character."""
    return max(0, (2 * length - 1).bit_length() - _SAMPLES.bit_length() + 1)


def fingerprints(texts: list[str]) -> list[str]:
    """Sparsity of the sample, a point, and a hexadecimal digit for each sampled step up to the text's end.

    All texts walk together, one vector operation for each step.
    """
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))
    lengths = np.array([len(texts[k]) for k in order], np.int64)
    # A zero ends each text: the walk never leaves it, so characters count from 1.
    points = np.frombuffer("\0".join([texts[k] for k in order] + [""]).encode("utf-32-le", "surrogatepass"), np.uint32) + np.uint32(1)
    place = np.concatenate(([0], np.cumsum(lengths + 1)))[:-1]
    points = np.append(points, np.uint32(0))
    points[place + lengths] = 0
    sparsity = np.array([_sparsity(n) for n in lengths.tolist()], np.int64)
    # Texts stand in falling order of length and so of sparsity: a step is kept for all from `first[level]` on.
    first = np.searchsorted(-sparsity, -np.arange(42), "left")
    kept: list[tuple[int, np.ndarray]] = []
    active, step = len(order), 0
    while active:
        factors, levels = _random(step // _CHUNK)
        for factor, start in zip(factors, first[levels].tolist()):
            here = points[place[:active]]
            if start < active:
                kept.append((start, here[start:]))
            place[:active] += (here * factor) >> np.uint32(31)
            step += 1
            if step % 64 == 0:
                walking = np.flatnonzero(points[place[:active]])
                active = int(walking[-1]) + 1 if len(walking) else 0
                if not active:
                    break
    if not kept:
        return ["0." for _ in texts]
    # The kept characters by text, in order of steps.
    text = np.concatenate([np.arange(s, s + len(c)) for s, c in kept])
    chars = np.concatenate([c for _, c in kept])
    by_text = np.argsort(text, kind="stable")
    text, chars = text[by_text], chars[by_text]
    text, chars = text[chars > 0], chars[chars > 0]
    digits = _DIGITS[(chars * np.uint32(0x9E3779B1)) >> np.uint32(28)].tobytes().decode()
    ends = np.searchsorted(text, np.arange(len(order)), "right").tolist()
    out = [""] * len(texts)
    for k, a, b, t in zip(order, [0, *ends], ends, sparsity.tolist()):
        out[k] = f"{t}.{digits[a:b]}"
    return out


@lru_cache(64)
def _levels_of(sparsity: int) -> np.ndarray:
    """Levels of the steps in a sample, for as many as a fingerprint can hold."""
    found, size, chunk = [], 0, 0
    while size < 8 * _SAMPLES:
        levels = _random(chunk)[1]
        found.append(levels[levels >= sparsity])
        size, chunk = size + len(found[-1]), chunk + 1
    return np.concatenate(found)


def likeness(one: str, other: str) -> float:
    """Share of equal digits at the steps that both samples hold; 1 for two empty texts."""
    (s, a), (t, b) = one.split("."), other.split(".")
    a, b, s, t = np.frombuffer(a.encode(), np.uint8), np.frombuffer(b.encode(), np.uint8), int(s), int(t)
    if s < t:
        a = a[_levels_of(s)[: len(a)] >= t]
    elif t < s:
        b = b[_levels_of(t)[: len(b)] >= s]
    longest, both = max(len(a), len(b)), min(len(a), len(b))
    return float((a[:both] == b[:both]).sum() / longest) if longest else float(one == other)


def add_fingerprints(table: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each text column named in ``columns`` by its fingerprint under the name given there.

    A null text is empty.  Equal texts have equal fingerprints.  Other columns are kept.
    """
    texts, names = list(columns), list(columns.values())
    kept = [c for c in table.columns if c not in texts and c not in names]
    schema = table.select(*kept, *(F.lit("").alias(n) for n in names)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 16 << 20):
            prints = fingerprints([t or "" for k in range(len(texts)) for t in batch.column(k).to_pylist()])
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[len(texts):], *(pa.array(prints[k * n : (k + 1) * n]) for k in range(len(texts)))], schema.names)

    return table.select(*texts, *kept).mapInArrow(run, schema)


@F.pandas_udf(DoubleType())
def fingerprint_likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """``likeness`` of two fingerprint columns."""
    return pd.Series([likeness(a, b) for a, b in zip(one, other)], dtype="float64")


def linked_by_bands(table: DataFrame, id_col: str, fingerprint: str, bands: int = 24, width: int = 6,
                    least: float = 0.8) -> DataFrame:
    """(``id_col``, other, likeness): texts linked with the smallest id that shares a band of sampled digits.

    A band is a random choice of ``width`` digits.  Each text is verified against
    one other for each band, so a large group costs its size; components of the
    links are the groups of near copies.
    """
    rng = np.random.default_rng(5)
    picks = [sorted(rng.choice(_SAMPLES // 2, width, replace=False).tolist()) for _ in range(bands)]
    digits = F.substring_index(fingerprint, ".", -1)
    keys = [F.concat(F.lit(f"{k}:"), *(F.substring(digits, p + 1, 1) for p in pick)) for k, pick in enumerate(picks)]
    banded = table.select(id_col, fingerprint, F.explode(F.array(*keys)).alias("band"))
    heads = banded.groupBy("band").agg(F.min(F.struct(id_col, fingerprint)).alias("head"))
    pairs = (banded.join(heads, "band").where(F.col(id_col) > F.col(f"head.{id_col}"))
             .select(id_col, fingerprint, "head").distinct())
    alike: Column = fingerprint_likeness(F.col(fingerprint), F.col(f"head.{fingerprint}"))
    return (pairs.select(id_col, F.col(f"head.{id_col}").alias("other"), alike.alias("likeness"))
            .where(F.col("likeness") >= least))
