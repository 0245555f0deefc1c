"""Word shingles of whole texts as 64-bit hashes, computed in numpy one batch at a time.

Words are runs of bytes other than space and the ASCII controls 9 to 13;
A to Z are lowered first.  Two different shingles share a hash with a chance of
2**-64, which is the only approximation in the set operations built on them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SEPARATORS = b"\x09\x0a\x0b\x0c\x0d\x20"
_SPACED = bytes(32 if b in SEPARATORS else b for b in range(256))
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b for b in _SPACED)
_CHUNK = 1 << 18  # bytes of text hashed at once, which bounds the temporary arrays
_BASE = 0x9E3779B97F4A7C15
_WEIGHTS = np.random.default_rng(7).integers(1, 1 << 63, 1024, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses."""
    inverse = pow(_BASE, -1, 1 << 64)
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes], fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words start and end.

    Without ``fold`` the case of letters counts.
    """
    buffer = np.frombuffer(b" ".join([b"", *texts, b""]).translate(_FOLD if fold else _SPACED), np.uint8)
    up, down = _powers(max(_CHUNK * 2, 1 << int(len(buffer)).bit_length()))
    inside = np.concatenate(([0], (buffer != 32).astype(np.int8), [0]))
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum(_WEIGHTS[buffer] * up[: len(buffer)], out=sums[1:])
    first = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return _mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, first)


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` words from each word on, as far as there are so many."""
    up, down = _powers(max(_CHUNK, 1 << len(words).bit_length()))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[: len(words)], out=sums[1:])
    count = max(0, len(words) - width + 1)
    return _mix((sums[width : width + count] - sums[:count]) * down[:count])


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a text shorter than a shingle is one shingle."""
    words, bounds = word_hashes(texts)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs += words[k : k + len(runs)] * _WEIGHTS[256 + k]
    runs = _mix(runs)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            out.append(np.unique(runs[a : b - width + 1]))
        else:
            short = words[a:b] * _WEIGHTS[256 : 256 + b - a]
            out.append(_mix(short.sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)) if b > a else short)
    return out


def chunks(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about a quarter of a megabyte; a null text is empty."""
    part, size = [], 0
    for text in texts:
        part.append(text or b"")
        size += len(part[-1])
        if size >= _CHUNK:
            yield part
            part, size = [], 0
    if part:
        yield part


def set_digest(values: np.ndarray) -> int:
    """A signed 64-bit digest that equal sets share."""
    return int.from_bytes(hashlib.blake2b(values.tobytes(), digest_size=8).digest(), "little", signed=True)


def long_lists(arrays: list[np.ndarray]) -> pa.Array:
    """Hash arrays as one Arrow column of lists of signed 64-bit integers."""
    offsets = np.concatenate(([0], np.cumsum([len(a) for a in arrays]))).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))
