"""Token ids of a corpus in compressed shards that can be read from any position.

Texts are encoded in id order and their ids laid end to end.  Each shard is
compressed by a Re-Pair grammar: the most frequent pairs of neighbouring ids are
replaced by new symbols, again and again, and the rules are stored with the
number of ids that each symbol expands to.  A position is found by summing these
lengths, so only the symbols around it are expanded.

A shard is one row of a Parquet table, which Spark writes and reads on any store.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayscope.llm.pieces import Memo, PieceCache, text_slices

END = 0  # follows each document
_LEAST = 12  # a rule must save more than it costs
SHARD = ("part int, ids_before long, doc_ids binary, doc_tokens binary, first_symbol int, "
         "rules binary, lengths binary, symbols binary, n_ids long")


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


def compress(ids: np.ndarray, first_symbol: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of a sequence and the rules, each a pair of earlier symbols; symbols count up from ``first_symbol``."""
    x, rules = ids.astype(np.int64), []
    while True:  # until no pair is frequent
        pairs = (x[:-1] << 32) | x[1:]
        ordered = np.sort(pairs)
        starts = np.flatnonzero(np.diff(ordered, prepend=-1))
        counts = np.diff(np.append(starts, len(ordered)))
        chosen = ordered[starts[counts >= _LEAST]]
        if not len(chosen):
            break
        # Most pairs are ruled out by a hash, so that few are searched for.
        seen = np.zeros(1 << 20, bool)
        seen[_slot(chosen)] = True
        hit = np.flatnonzero(seen[_slot(pairs)])
        at = np.minimum(np.searchsorted(chosen, pairs[hit]), len(chosen) - 1)
        found = chosen[at] == pairs[hit]
        hit, at = hit[found], at[found]
        # Of overlapping pairs, the first, third and so on of each run are replaced.
        run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
        offset = np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))
        hit, at = hit[offset % 2 == 0], at[offset % 2 == 0]
        used = np.bincount(at, minlength=len(chosen)) > 0
        x[hit] = first_symbol + sum(map(len, rules)) + np.cumsum(used)[at] - 1
        x = np.delete(x, hit + 1)
        rules.append(chosen[used])
    pairs = np.concatenate(rules) if rules else np.zeros(0, np.int64)
    return x.astype(np.uint32), np.stack([pairs >> 32, pairs & 0xFFFFFFFF], 1).astype(np.uint32)


def expansion_lengths(rules: np.ndarray, first_symbol: int) -> np.ndarray:
    """How many ids each symbol stands for; 1 for the ids themselves."""
    lengths = np.ones(first_symbol + len(rules), np.int64)
    for k, (a, b) in enumerate(rules.tolist(), first_symbol):
        lengths[k] = lengths[a] + lengths[b]
    return lengths


def read_ids(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_symbol: int,
             start: int, count: int) -> np.ndarray:
    """``count`` ids from position ``start`` of a shard; ``lengths`` are those of its symbols' expansions."""
    ends = np.cumsum(lengths[symbols])
    a, b = np.searchsorted(ends, [start, start + count - 1], "right") if count else (0, -1)
    x = symbols[a : b + 1]
    skip = start - (int(ends[a - 1]) if a else 0)
    while len(x) and x.max() >= first_symbol:
        large = x >= first_symbol
        place = np.cumsum(large + 1) - large - 1
        out = np.empty(len(x) + int(large.sum()), np.uint32)
        out[place] = np.where(large, rules[np.where(large, x - first_symbol, 0), 0] if len(rules) else x, x)
        out[place[large] + 1] = rules[x[large] - first_symbol, 1]
        x = out
    return x[skip : skip + count]


def _tokenizer(spec: Broadcast[str]) -> tuple[PieceCache, int]:
    """Encoder of a byte-level tokenizer, and its vocabulary's size.  Special tokens in a text are ordinary text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(spec.value)
    model, split = tokenizer.model, tokenizer.pre_tokenizer.pre_tokenize_str
    space = split(" ")[0][0]
    words = Memo(lambda new: [array("I", [t.id for t in model.tokenize(w)]).tobytes() for w in new], 300_000)

    def encode(pieces: list[str]) -> list[bytes]:
        # A space and plain letters are one word; all else is split by the tokenizer.
        parts = [(space + p[1:],) if p[:1] == " " and p.isascii() and p[1:].isalpha() else [w for w, _ in split(p)]
                 for p in pieces]
        words.learn(set(chain.from_iterable(parts)))
        return [words[p[0]] if len(p) == 1 else b"".join([words[w] for w in p]) for p in parts]

    return PieceCache(encode, 300_000), tokenizer.get_vocab_size()


_LOADED: dict[int, tuple] = {}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write them as shards in ascending order of ``id_col``, each text followed by id 0.

    ``path`` must not exist.  A null text has only its end id.  A row without an id has no place in
    the order and is left out.  Other columns are not stored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = zlib.crc32(spec.value.encode())
        if key not in _LOADED:
            _LOADED[key] = _tokenizer(spec)
        encode, first_symbol = _LOADED[key]
        before = 0
        for batch in text_slices(batches):
            end = np.array([END], "<u4").tobytes()
            ids = [i + end for i in encode([t or "" for t in batch.column(0).to_pylist()])]
            symbols, rules = compress(np.frombuffer(b"".join(ids), "<u4"), first_symbol)
            lengths = expansion_lengths(rules, first_symbol)[first_symbol:]
            counts = np.array([len(i) // 4 for i in ids], np.int64)
            row = [batch.column(2)[0].as_py(), before, batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64).tobytes(),
                   counts.tobytes(), first_symbol, rules.tobytes(), lengths.tobytes(), symbols.tobytes(), int(counts.sum())]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row))], schema)
            before += int(counts.sum())

    names = [f.split()[0] for f in SHARD.split(", ")]
    schema = pa.schema([(n, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[f.split()[1]])
                        for n, f in zip(names, SHARD.split(", "))])
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    (docs.where(F.col(id_col).isNotNull())
     .select(F.col(text_col).cast("string").alias("text"), F.col(id_col).cast("long").alias("id"))
     .repartitionByRange(int(parts), "id").sortWithinPartitions("id").select("text", "id", F.spark_partition_id())
     .mapInArrow(run, SHARD).write.option("compression", "zstd").parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` (little-endian 32-bit) of each document."""
    shards = spark.read.schema(SHARD).parquet(path)
    # One row for each part, of which there are as many as the writer had partitions; shards know their place inside.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (shards.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
              .select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("part_start")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = row["first_symbol"]
                rules = np.frombuffer(row["rules"], np.uint32).reshape(-1, 2)
                lengths = np.concatenate([np.ones(first, np.int64), np.frombuffer(row["lengths"], np.int64)])
                ids = read_ids(np.frombuffer(row["symbols"], np.uint32), rules, lengths, first, 0, row["n_ids"])
                ends = np.cumsum(np.frombuffer(row["doc_tokens"], np.int64))
                data, at = ids.astype("<u4").tobytes(), [0, *(ends * 4).tolist()]
                for k in range(0, len(ends), 1000):
                    upto = at[k : k + 1001]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.frombuffer(row["doc_ids"], np.int64)[k : k + 1000]),
                         pa.array(np.array(upto[:-1]) // 4 + row["part_start"] + row["ids_before"]),
                         pa.array([data[a:b] for a, b in zip(upto, upto[1:])], pa.binary())], ["doc_id", "start", "ids"])

    return (shards.join(F.broadcast(starts), "part")
            .mapInArrow(run, "doc_id long, start long, ids binary"))
