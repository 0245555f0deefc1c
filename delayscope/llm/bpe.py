"""Byte-level BPE as relational queries: DuckDB merges token rows inside each Spark task.

A word is a set of rows (word, position, token), each with its follower's place and
token.  A recursive query joins neighbouring tokens with the merge table and
contracts each word's leftmost pair of least rank until no word has a pair to merge.  Decoding joins ids with their
bytes and concatenates them in order.

A very long word is merged in overlapping chunks.  Ids are the word's own if every two neighbours among
them are what merging yields for the two alone, so chunks can be joined at any token that both have.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from delayscope.llm.pieces import SPLIT_PATTERN, Memo, text_slices

_STEPS = 48  # merges of a word in one query; longer words go on in the next, which bounds the rows kept
_QUERY_BYTES = 200_000  # of words in one query
_LONG = 2_000  # bytes of a word that is merged in chunks
_OVERLAP = 128
_STRIDES = (256, 360, 1001)  # between chunks; a repeated pattern may be out of step with one, hardly with all
_MERGE = f"""
WITH RECURSIVE merged(word, pos, next, token, follower, step) AS (
    SELECT word, pos, pos + 1, token, follower, 0 FROM tokens
    UNION ALL
    (WITH best AS (
        SELECT word, min((rank::BIGINT << 32) + pos) AS pair, arg_min(next, (rank::BIGINT << 32) + pos) AS gone
        FROM merged JOIN merges ON token = a AND follower = b
        GROUP BY word
    ), contracted AS (
        SELECT best.word, (pair >> 32)::INT AS made, (pair & 4294967295)::INT AS place, gone,
               next AS next_of_gone, follower AS follower_of_gone
        FROM best JOIN merged ON pos = gone
    )
    SELECT word, pos, CASE WHEN pos = place THEN next_of_gone ELSE next END,
           CASE WHEN pos = place THEN made ELSE token END,
           CASE WHEN pos = place THEN follower_of_gone WHEN next = place THEN made ELSE follower END, step + 1
    FROM merged JOIN contracted USING (word)
    WHERE pos <> gone AND step < {_STEPS})
)
SELECT word, pos, token, step FROM merged
"""


class RelationalBpe:
    """Encoder and decoder for a rank file (base64 token and rank on each line)."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        splits = [(self.ranks[t[:k]], self.ranks[t[k:]], r) for t, r in self.ranks.items() for k in range(1, len(t))
                  if t[:k] in self.ranks and t[k:] in self.ranks]
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        a, b, rank = (pa.array(c, pa.int32()) for c in zip(*splits))
        self._load("merges", pa.table({"a": a, "b": b, "rank": rank}))
        # Bytes are held as the characters of the same number, since the pieces of a character aren't text.
        self._load("vocabulary", pa.table({"id": pa.array(self.ranks.values(), pa.int32()),
                                           "piece": pa.array([t.decode("latin-1") for t in self.ranks])}))
        self._lengths = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self._lengths[list(self.ranks.values())] = [len(t) for t in self.ranks]
        self._bytes = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self._split = regex.compile(SPLIT_PATTERN)
        self._words = Memo(self._encode_words, 300_000)

    def _load(self, name: str, table: pa.Table) -> None:
        self._db.register("incoming", table)
        self._db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM incoming")
        self._db.unregister("incoming")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        split = [self._split.findall(t) for t in texts]
        self._words.learn(set(chain.from_iterable(split)))
        get = self._words.__getitem__
        return [b"".join(map(get, words)) for words in split]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        coded = [w.encode() for w in words]
        out = self._merge_all([w if len(w) <= _LONG else b"" for w in coded])
        return [self._encode_long(w) if len(w) > _LONG else ids for w, ids in zip(coded, out)]

    def _encode_long(self, word: bytes) -> bytes:
        for stride in _STRIDES:
            chunks = [word[k : k + stride + _OVERLAP] for k in range(0, len(word) - _OVERLAP, stride)]
            joined = self._join(self._merge_all(chunks), stride)
            if joined is not None:
                return joined
        return self._merge([word])[0]

    def _join(self, chunks: list[bytes], stride: int) -> bytes | None:
        """Ids of a word from those of its chunks; None if two neighbours have no token in common."""
        out, last, last_ends, start = [], np.zeros(0, "<u4"), np.zeros(0, np.int64), 0
        for k, chunk in enumerate(chunks):
            ids = np.frombuffer(chunk, "<u4")
            ends = (np.cumsum(self._lengths[ids]) + k * stride) << 32 | ids
            if k:
                _, left, right = np.intersect1d(last_ends, ends, assume_unique=True, return_indices=True)
                if not len(left):
                    return None
                middle = len(left) // 2
                out.append(last[start : left[middle] + 1])
                start = right[middle] + 1
            last, last_ends = ids, ends
        return b"".join(part.tobytes() for part in [*out, last[start:]])

    def _merge_all(self, words: list[bytes]) -> list[bytes]:
        query = np.cumsum([len(w) for w in words]) // _QUERY_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(query)) + 1).tolist(), len(words)]
        return [ids for a, b in zip(cuts, cuts[1:]) for ids in self._merge(words[a:b])]

    def _merge(self, words: list[bytes]) -> list[bytes]:
        out: list[bytes] = [b""] * len(words)
        sizes = np.array([len(w) for w in words], np.int64)
        word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)
        token = self._bytes[np.frombuffer(b"".join(words), np.uint8)]
        while len(word):
            pos = np.arange(len(word), dtype=np.int32)
            follower = np.where(np.append(np.diff(word), 1) == 0, np.append(token[1:], 0), -1).astype(np.int32)
            self._load("tokens", pa.table({"word": word, "pos": pos, "token": token, "follower": follower}))
            got = self._db.execute(_MERGE).fetchnumpy()
            steps = np.zeros(len(words), np.int32)
            np.maximum.at(steps, got["word"], got["step"])
            last = np.flatnonzero(got["step"] == steps[got["word"]])  # each word as its last merge left it
            last = last[np.lexsort((got["pos"][last], got["word"][last]))]
            word, token, step = got["word"][last], got["token"][last].astype("<u4"), got["step"][last]
            done = np.flatnonzero(step < _STEPS)
            ends = np.flatnonzero(np.diff(word[done], append=-1)) + 1
            data, start = token[done].tobytes(), 0
            for w, end in zip(word[done][ends - 1].tolist(), (ends * 4).tolist()):
                out[w] = data[start:end]
                start = end
            word, token = word[step == _STEPS], token[step == _STEPS].astype(np.int32)
        return out

    def decode(self, texts: list[bytes]) -> list[bytes]:
        """The bytes that the ids of each text stand for."""
        text = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) // 4 for t in texts])
        ids = np.frombuffer(b"".join(texts), "<u4").astype(np.int32)
        self._db.register("incoming", pa.table({"text": text, "pos": np.arange(len(ids)), "id": ids}))
        rows = self._db.execute("SELECT text, string_agg(piece, '' ORDER BY pos) FROM incoming JOIN vocabulary USING (id) "
                                "GROUP BY text").fetchall()
        self._db.unregister("incoming")
        out = [b""] * len(texts)
        for k, chars in rows:
            out[k] = chars.encode("latin-1")
        return out


_LOADED: dict[int, RelationalBpe] = {}


def load_bpe(ranks: Broadcast[bytes]) -> RelationalBpe:
    """The encoder of a rank file, kept for the life of a Python worker."""
    key = zlib.crc32(ranks.value)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = RelationalBpe(ranks.value)
    return _LOADED[key]


def encode_documents(docs: DataFrame, ranks_path: str, text_col: str = "text", decode: bool = False) -> DataFrame:
    """The rows of ``docs`` with ``token_ids`` (array of int) in place of the text, or beside it ``decoded`` bytes.

    Special tokens in a text are ordinary text; a null text is empty.  A column
    that has a result's name is replaced.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = [c for c in docs.columns if c not in (text_col, "token_ids", "decoded")]
    schema = docs.select(*kept).schema.add("token_ids", ArrayType(IntegerType()))
    if decode:
        schema = schema.add("decoded", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(ranks)
        for batch in text_slices(batches, 1 << 20):
            ids = bpe.encode([t or "" for t in batch.column(0).to_pylist()])
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
            tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            columns = [*batch.columns[1:], tokens]
            if decode:
                columns.append(pa.array(bpe.decode(ids), pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return docs.select(docs[text_col].cast("string").alias("text"), *kept).mapInArrow(run, schema)
