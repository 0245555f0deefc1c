"""Split texts so that a tokenizer sees each distinct piece of text once, not once for each occurrence."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# The pattern that byte-level BPE vocabularies of this family split text by before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPACES = regex.compile(r" \s")


def free_unused_memory() -> None:
    """Give freed memory back to the system, which a Python worker would otherwise hold between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def text_slices(batches: Iterable[pa.RecordBatch], limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of their first column have about ``limit`` bytes at most.

    Memory that the slices no longer need is given back after the last one.
    """
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = int(size[start - 1]) if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + limit, "right")))
            yield batch.slice(start, end - start)
            start = end
    free_unused_memory()


class Memo(dict):
    """Results of a batch function by key, so that only new keys are computed.

    Beyond ``limit`` entries, those that the current batch doesn't need are forgotten.
    """

    def __init__(self, compute: Callable[[list], list], limit: int):
        self._compute, self._limit = compute, limit

    def learn(self, keys: set) -> None:
        new = list(keys.difference(self))
        if len(self) + len(new) > self._limit:
            for key in [k for k in self if k not in keys]:
                del self[key]
        self.update(zip(new, self._compute(new)))


class PieceCache:
    """Token ids of whole texts as bytes, from an encoder of short pieces.

    A space that no white space follows always starts a new token, so the parts
    between spaces can be encoded alone; texts with other runs of white space
    are encoded whole.  ``encode`` maps a list of texts to their ids as bytes.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = 400_000):
        self._known = Memo(encode, limit)

    def __call__(self, texts: list[str]) -> list[bytes]:
        parts = [[t] if _SPACES.search(t) else self._parts(t) for t in texts]
        self._known.learn(set(chain.from_iterable(parts)))
        get = self._known.__getitem__
        out = [b"".join(map(get, p)) for p in parts]
        for part in {p[0] for p in parts if len(p) == 1 and len(p[0]) > 1000}:
            del self._known[part]
        return out

    @staticmethod
    def _parts(text: str) -> list[str]:
        first, *rest = text.split(" ")
        return [first, *map(" ".__add__, rest)]
