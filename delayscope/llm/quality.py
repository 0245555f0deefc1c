"""Keep texts that a language model of trusted text finds likely, by the standard of their language.

An interpolated modified Kneser-Ney model predicts each word from the one before it, then from
the number of different words that it follows, and spells words that trusted text lacks by
the same kind of model of byte triples.  It holds all pairs of words in trusted text, so it grows
with that text.

Counts lie in parts by the hash of a word or pair, and no task needs them all.
Documents are dealt into groups: each group asks every part once for what it has, and its
probabilities are added up where its texts are.  Groups are judged in a few rounds, so that only some
of the texts and counts are on their way at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayscope.llm.pieces import free_unused_memory, text_slices
from delayscope.llm.staging import Workspace, settled

_PRIOR = 60  # bytes of average text that each document is taken to start with, so that short ones aren't judged by chance
_PART_BYTES = 8 << 20  # of judged text for each part of the counts
_GROUP_BYTES = 4 << 20  # of text that is judged at once
_ROUNDS = 4  # of judging
_UNUSED_BITS = 16  # of 64-bit hashes; the rest tells words and pairs apart, and travels
_SLICE_BYTES = 1 << 20  # of text that is split at once, which bounds the temporary arrays
_IN_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])
_FACTOR = 0x9E3779B97F4A7C15


def _triples(text: np.ndarray) -> np.ndarray:
    x = text.astype(np.int32)
    return (x[:-2] << 16) | (x[1:-1] << 8) | x[2:]


def _texts(column: pa.Array) -> list[bytes]:
    """Texts as bytes, each with the edges that its first triple needs."""
    return [b"\n\n" + (t or b"") for t in column.cast(pa.binary()).to_pylist()]


def count_triples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(triple, n) over all texts; a triple is three bytes as one number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2 << 20):
            found, n = np.unique(_triples(np.frombuffer(b"".join(_texts(batch.column(0))), np.uint8)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["triple", "n"])

    return (docs.select(F.col(text_col).cast("string")).mapInArrow(run, "triple int, n long")
            .groupBy("triple").agg(F.sum("n").alias("n")))


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What is taken off a count of 0, 1, 2 and of 3 or more, if so many things were counted once to four times."""
    n1, n2, n3, n4 = (max(1, n) for n in (n1, n2, n3, n4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def _smoothed(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Interpolated modified Kneser-Ney: discounted counts along the last axis, and the lower order for the rest."""
    cut = _discounts(*(int((counts == k).sum()) for k in (1, 2, 3, 4)))[np.minimum(counts, 3)]
    total = counts.sum(axis=-1, keepdims=True)
    seen = np.maximum(total, 1)
    rest = np.where(total > 0, cut.sum(axis=-1, keepdims=True) / seen, 1.0)
    return (counts - cut) / seen + rest * lower


class ByteModel:
    """Log probabilities of a byte after two others; ``counts`` has (triple, n)."""

    def __init__(self, triples: np.ndarray, n: np.ndarray):
        split = np.stack([triples >> 16, (triples >> 8) & 255, triples & 255])
        self.symbol = np.zeros(256, np.int64)  # bytes that trusted text lacks share symbol 0
        known = np.unique(split)
        self.symbol[known] = np.arange(1, len(known) + 1)
        size = len(known) + 1
        cube = np.zeros((size,) * 3, np.int64)
        np.add.at(cube, tuple(self.symbol[split]), n)
        pairs = (cube > 0).sum(axis=0)
        singles = (pairs > 0).sum(axis=0)
        p1 = _smoothed(singles, np.full(size, 1 / size))
        p3 = _smoothed(cube, _smoothed(pairs, p1)[None])
        self.log_p = np.log(p3).astype(np.float32).ravel()
        self.size = size
        self.mean = float((self.log_p * cube.ravel()).sum() / max(1, cube.sum()))

    def spelled(self, data: np.ndarray) -> np.ndarray:
        """Sums of the log probabilities of all bytes before each position, from the third byte on."""
        x = self.symbol[data]
        p = self.log_p[(x[:-2] * self.size + x[1:-1]) * self.size + x[2:]]
        return np.concatenate(([0.0, 0.0, 0.0], np.cumsum(p, dtype=np.float64)))


@dataclass(frozen=True)
class Words:
    """Words of texts laid end to end, each with the marks and spaces before it, and their hashes.

    The edge that a text starts with is no word, but the first word follows it.
    """

    text: np.ndarray  # the number of each word's text
    word: np.ndarray
    before: np.ndarray  # the word before it
    pair: np.ndarray  # both
    spelled: np.ndarray  # log probability of its bytes


def split_words(texts: list[bytes], spelling: ByteModel | None = None) -> Words:
    """Words of ``texts``, which start with their edges; taken a slice at a time."""
    parts, start, size = [], 0, 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= _SLICE_BYTES or k == len(texts) - 1:
            parts.append(_split(texts[start : k + 1], start, spelling))
            start, size = k + 1, 0
    return Words(*(np.concatenate(c) for c in zip(*parts)))


def _split(texts: list[bytes], number: int, spelling: ByteModel | None) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_ends = np.cumsum([len(t) for t in texts])
    text_starts = np.concatenate(([0], text_ends[:-1]))
    inside = _IN_WORD[data]
    stop = np.zeros(len(data) + 1, bool)
    stop[1:-1] = inside[:-1] & ~inside[1:]
    stop[text_ends] = stop[text_starts + 2] = True
    ends = np.flatnonzero(stop)
    starts = np.concatenate(([0], ends[:-1]))
    # A polynomial of each word's bytes, from sums over the bytes before its start and its end.
    powers = _powers(_FACTOR, len(data))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1])))
    word = _mixed((sums[ends] - sums[starts]) * _powers(pow(_FACTOR, -1, 1 << 64), len(data))[starts])
    word >>= np.uint64(_UNUSED_BITS)
    before = np.roll(word, 1)
    real = np.ones(len(word), bool)
    real[np.searchsorted(starts, text_starts)] = False
    text = number + np.cumsum(~real) - 1
    log_p = np.zeros(len(word)) if spelling is None else np.diff(spelling.spelled(data)[ends], prepend=0.0)
    word, before = word[real], before[real]
    return text[real], word, before, _pair(before, word), log_p[real]


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of pairs from those of their words."""
    return _mixed(before * np.uint64(_FACTOR) + word) >> np.uint64(_UNUSED_BITS)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, upto: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, from 0 to ``upto``."""
    if len(_POWERS.get(base, ())) <= upto:
        factors = np.full(upto + upto // 4 + 1, base, np.uint64)
        factors[0] = 1
        _POWERS[base] = np.cumprod(factors)
    return _POWERS[base][: upto + 1]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _packed(x: np.ndarray) -> bytes:
    """Whole numbers as bytes of equal rank side by side, compressed."""
    return len(x).to_bytes(4, "little") + pa.compress(x.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:4], "little")
    planes = np.frombuffer(pa.decompress(data[4:], 8 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view("<u8").ravel()


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of each 48-bit key; each part has a range of keys, so that rising keys stay close to each other."""
    return ((keys >> np.uint64(16)) * np.uint64(parts)) >> np.uint64(32)


def _places(part: np.ndarray, parts: int) -> list[tuple[int, slice]]:
    """Where each part is among rising ones."""
    cuts = np.searchsorted(part, np.arange(parts + 1, dtype=part.dtype)).tolist()
    return [(k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]


def _steps(keys: np.ndarray) -> np.ndarray:
    """Differences of rising keys, which take fewer bytes."""
    return np.diff(keys, prepend=np.uint64(0))


_FACTS = ["total", "once", "twice", "often", "follows"]


@dataclass(frozen=True)
class QualityModel:
    """``facts`` tells by ``total`` how often a word that another follows was seen, how many different words follow it
    once, twice and more often, and how many it follows.  Rows without a key have many pairs packed: steps of keys, and totals."""

    spelling: ByteModel
    facts: DataFrame
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    pairs: int  # different ones
    spelled: float  # share of the predictions by words alone that is left to spelling
    trusted: DataFrame  # (id)


def _bytes(docs: DataFrame, text_col: str) -> int:
    return docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0


def _times(df: DataFrame, column: str) -> list[int]:
    """How many rows have 1, 2, 3 and 4 in the column, and how many are 3 or more."""
    is_ = [F.count_if(F.col(column) == k) for k in (1, 2, 3, 4)]
    return list(df.agg(*is_, F.count_if(F.col(column) >= 3)).first())


def fit_quality(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """A model of the texts of ``docs`` whose ids are in ``trusted``; without any, it only knows that all bytes are as likely."""
    ids = trusted.select(F.col(id_col).alias("id"))
    work = Workspace(docs.sparkSession, "quality-model")
    own = work.settled(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
                  .join(ids.hint("merge"), "id", "left_semi").select("text"), "trusted")
    table = count_triples(own).toArrow()

    parts = 1 + _bytes(own, "text") // _PART_BYTES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, _GROUP_BYTES):
            words = split_words(_texts(batch.column(0)))
            different, place = np.unique(np.concatenate([words.before, words.word]), return_inverse=True)
            pairs, n = np.unique((place[: len(words.word)] << 32) | place[len(words.word) :], return_counts=True)
            before, word = different[pairs >> 32], different[pairs & 0xFFFFFFFF]
            part = _part(_pair(before, word), parts).astype(np.uint16 if parts < 1 << 16 else np.uint32)
            order = np.argsort(part, kind="stable")
            before, word, n = before[order], word[order], n[order].astype(np.uint64)
            places = _places(part[order], parts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part for part, _ in places], pa.int32()),
                 pa.array([_packed(np.concatenate([_steps(before[at]), word[at], n[at]])) for _, at in places], pa.binary())],
                ["part", "pairs"])

    def add_up(table: pa.Table) -> pa.Table:
        """Each pair of a part once, and what they tell about their words."""
        blocks = [_unpacked(b.as_py()).reshape(3, -1) for b in table["pairs"]]
        before, word = np.concatenate([np.cumsum(b[0]) for b in blocks]), np.concatenate([b[1] for b in blocks])
        keys, first, place = np.unique(_pair(before, word), return_index=True, return_inverse=True)
        total = np.bincount(place, np.concatenate([b[2] for b in blocks])).astype(np.int64)
        leads, lead = np.unique(before[first], return_inverse=True)
        ends, follows = np.unique(word[first], return_counts=True)
        told = np.zeros((len(_FACTS), len(leads) + len(ends) + 1), np.int64)
        for k, weight in enumerate((total, total == 1, total == 2, total >= 3)):
            told[k, : len(leads)] = np.bincount(lead, weight)
        told[4, len(leads) : -1] = follows
        empty = [None] * (told.shape[1] - 1)
        return pa.table([pa.array([*leads.tolist(), *ends.tolist(), None], pa.int64()), *map(pa.array, told),
                         pa.array([*empty, _packed(np.concatenate([_steps(keys), total.astype(np.uint64)]))], pa.binary()),
                         pa.array([*empty, [int((total == k).sum()) for k in (1, 2, 3, 4)]], pa.list_(pa.int64()))],
                        ["key", *_FACTS, "pairs", "times"])

    kinds = ", ".join(f"{n} long" for n in ("key", *_FACTS))
    found = work.settled(own.mapInArrow(count, "part int, pairs binary").groupBy("part")
                         .applyInArrow(add_up, f"{kinds}, pairs binary, times array<long>"), "word-pairs")
    words = work.settled(found.where("key IS NOT NULL").groupBy("key").agg(*(F.sum(n).alias(n) for n in _FACTS)), "words")

    times = found.agg(*(F.sum(F.get("times", F.lit(k))) for k in range(4))).first()
    pair_discounts = _discounts(*(n or 0 for n in times))
    followed = _times(words, "follows")
    word_discounts = _discounts(*followed[:4])
    different = words.agg(F.sum("follows")).first()[0] or 0
    left = float(np.dot(word_discounts[1:], [followed[0], followed[1], followed[4]])) / different if different else 1.0
    facts = settled(words.withColumn("pairs", F.lit(None).cast("binary"))
                    .unionByName(found.where("key IS NULL").drop("times")), "word-counts")
    work.clear()
    return QualityModel(ByteModel(table["triple"].to_numpy().astype(np.int64), table["n"].to_numpy()), facts,
                        pair_discounts, word_discounts, different, left, ids)


def _without_own(words: Words, at: dict[str, np.ndarray], facts: np.ndarray, known: np.ndarray,
                 discounts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The counts that each word is judged by, less those of its own text if that is a trusted one.

    ``at`` are the places of each word, the one before and the pair in ``facts``.
    """
    pair, total = facts[0, at["pair"]], facts[0, at["before"]]
    spare = (discounts[1:] @ facts[1:4])[at["before"]]
    follows = facts[4, at["word"]]
    mine = known[words.text]
    if mine.any():
        text = words.text[mine] << 32
        _, first, place, n = np.unique(text | at["pair"][mine], return_index=True, return_inverse=True, return_counts=True)
        before, after = pair[mine][first], np.maximum(pair[mine][first] - n, 0)

        def per_text(name: str, weights: np.ndarray) -> np.ndarray:
            _, group = np.unique(text | at[name][mine], return_inverse=True)
            return np.bincount(group[first], weights, group.max() + 1)[group]

        cut = discounts[np.minimum(before, 3)] - discounts[np.minimum(after, 3)]
        pair, total, spare, follows = pair.copy(), total.copy(), spare.copy(), follows.copy()
        pair[mine] = after[place]
        total[mine] = np.maximum(total[mine] - per_text("before", n), 0)
        spare[mine] = np.maximum(spare[mine] - per_text("before", cut), 0)
        follows[mine] = np.maximum(follows[mine] - per_text("word", after == 0), 0)
    return pair, total, spare, follows


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", id_col: str = "doc_id",
                  with_text: bool = True) -> DataFrame:
    """The rows of ``docs`` with ``perplexity`` (of a byte), which replaces a column of that name; a null text is empty.

    A trusted document is judged by the counts of the others, as documents that the model hasn't seen are.
    ``docs`` is read several times and must give the same rows.  Without ``with_text``, the text column is left out.
    """
    kept = [c for c in docs.columns if c not in ("perplexity", text_col)]
    texts_too = [F.col(text_col).cast("string").alias(text_col)] * with_text
    schema = docs.select(*texts_too, *kept, F.lit(0.0).alias("__log_p"), F.lit(0).cast("long").alias("__bytes"),
                         F.lit(None).cast("boolean").alias("__trusted")).schema
    size = _bytes(docs, text_col)
    groups, parts = 1 + size // _GROUP_BYTES, 1 + size // _PART_BYTES
    spelling = docs.sparkSession.sparkContext.broadcast(model.spelling)
    pair_discounts, word_discounts, different, left = model.pair_discounts, model.word_discounts, model.pairs, model.spelled

    def group(name: Column, other: Column) -> Column:
        return F.pmod(F.xxhash64(F.coalesce(name, other)), F.lit(groups)).cast("int").alias("__group")

    text, name = F.col(text_col).cast("string"), F.col(id_col).cast("string")
    dealt = docs.select(group(name, text), text.alias("__text"), name.alias("__id"), *kept)

    def keys_of(words: Words) -> np.ndarray:
        keys = np.sort(np.concatenate([words.word, words.before, words.pair]))
        return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys

    def ask(table: pa.Table) -> pa.Table:
        keys = keys_of(split_words(_texts(table["__text"].combine_chunks())))
        rows = [(part, _packed(_steps(keys[at]))) for part, at in _places(_part(keys, parts), parts)]
        return pa.table([pa.array([table["__group"][0].as_py()] * len(rows), pa.int32()), pa.array([r[0] for r in rows], pa.int32()),
                         pa.array([r[1] for r in rows], pa.binary())], ["group", "part", "keys"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packed pairs by the parts that are asked for them."""
        for batch in batches:
            for block in batch.column(0):
                steps, total = _unpacked(block.as_py()).reshape(2, -1)
                keys = np.cumsum(steps)
                places = _places(_part(keys, parts), parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part for part, _ in places], pa.int32()),
                     pa.array([_packed(np.concatenate([_steps(keys[at]), total[at]])) for _, at in places], pa.binary())],
                    ["part", "pairs"])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        free_unused_memory()
        words = known.filter(pc.is_valid(known["key"]))
        pairs = [_unpacked(b.as_py()).reshape(2, -1) for b in known["pairs"].drop_null()]
        keys = np.concatenate([words["key"].to_numpy().astype(np.uint64), *(np.cumsum(p[0]) for p in pairs), [np.uint64((1 << 63) - 1)]])
        facts = np.zeros((len(_FACTS), len(keys)), np.int64)
        facts[:, : len(words)] = [words[n].to_numpy() for n in _FACTS]
        facts[0, len(words) : -1] = np.concatenate([p[1] for p in pairs]) if pairs else 0
        order = np.argsort(keys)
        keys, facts = keys[order], facts[:, order]
        found = []
        for wanted in asked["keys"]:
            wanted = np.cumsum(_unpacked(wanted.as_py()))
            at = np.searchsorted(keys, wanted)
            found.append(_packed(np.where(keys[at] == wanted, facts[:, at], 0).ravel()))
        return pa.table([asked["group"], asked["part"], pa.array(found, pa.binary())], ["group", "part", "data"])

    known = model.facts.where("key IS NOT NULL").select(F.expr(f"cast(shiftright(shiftright(key, 16) * {parts}L, 32) as int)").alias("part"), "key", *_FACTS, "pairs")
    facts = known.unionByName(model.facts.where("key IS NULL").select("pairs").mapInArrow(deal, "part int, pairs binary"),
                              allowMissingColumns=True)
    ids = model.trusted.select(F.col("id").cast("string").alias("id")).where("id IS NOT NULL")
    marks = ids.select(group(F.col("id"), F.lit("")).alias("group"), F.lit(-1).alias("part"), F.col("id").cast("binary").alias("data"))

    def result(table: pa.Table, log_p: list, length: list, trusted: list) -> pa.Table:
        return pa.table([*table.columns[1 : 1 + with_text], *table.columns[3:], pa.array(log_p, pa.float64()),
                         pa.array(length, pa.int64()), pa.array(trusted, pa.bool_())], schema.names)

    def judge(table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return result(table, [], [], [])
        free_unused_memory()
        told = sorted(zip(told["part"].to_pylist(), told["data"].to_pylist()))
        trusted = {d.decode() for p, d in told if p < 0}
        texts = _texts(table["__text"].combine_chunks())
        known = np.array([i in trusted for i in table["__id"].to_pylist()])
        length = [len(t) - 2 for t in texts]
        words = split_words(texts, spelling.value)
        if not len(words.text):
            return result(table, [0.0] * len(texts), length, known)
        facts = np.concatenate([_unpacked(d).astype(np.int64).reshape(len(_FACTS), -1) for p, d in told if p >= 0], axis=1)
        keys = keys_of(words)
        at = {n: np.searchsorted(keys, getattr(words, n)) for n in ("word", "before", "pair")}
        pair, total, spare, follows = _without_own(words, at, facts, known, pair_discounts)
        # Discounted counts first, and what was taken off them for the prediction from less.
        alone = (follows - word_discounts[np.minimum(follows, 3).astype(int)]) / max(1, different) + left * np.exp(words.spelled)
        seen = np.maximum(total, 1)
        p = (pair - pair_discounts[np.minimum(pair, 3)]) / seen + np.where(total > 0, np.minimum(spare / seen, 1), 1.0) * alone
        # Long odd words can be less likely than the least number; their bytes still tell how much.
        log_p = np.where(p > 1e-290, np.log(np.maximum(p, 1e-290)), words.spelled)
        return result(table, np.bincount(words.text, log_p, len(texts)), length, known)

    rounds = min(_ROUNDS, groups)
    judged = []
    for k in range(rounds):
        work = Workspace(docs.sparkSession, "quality-answers")
        some = dealt.where(F.col("__group") % rounds == k)
        asked = some.select("__group", "__text").groupBy("__group").applyInArrow(ask, "group int, part int, keys binary")
        answers = work.settled(asked.groupBy("part").cogroup(facts.groupBy("part"))
                               .applyInArrow(answer, "group int, part int, data binary"), "answers")
        told = answers.unionByName(marks.where(F.col("group") % rounds == k))
        judged.append(settled(some.groupBy("__group").cogroup(told.groupBy("group")).applyInArrow(judge, schema), "judged"))
        work.clear()
    judged = reduce(DataFrame.unionByName, judged)
    average = judged.where("__trusted").agg(F.sum("__log_p") / F.nullif(F.sum("__bytes"), F.lit(0))).first()[0]
    prior = _PRIOR * (model.spelling.mean if average is None else average)
    return judged.select(*(c for c in docs.columns if c in kept or with_text and c == text_col),
                         F.exp(-(F.col("__log_p") + prior) / (F.col("__bytes") + _PRIOR)).alias("perplexity"))


def quality_limits(scored: DataFrame, trusted: DataFrame, share: float = 0.995, id_col: str = "doc_id",
                   lang_col: str = "lang") -> DataFrame:
    """(``lang_col``, max_perplexity): what ``share`` of the trusted documents of a language stay below."""
    return (scored.join(trusted.select(id_col), id_col, "left_semi").groupBy(lang_col)
            .agg(F.percentile_approx("perplexity", share, 10_000).alias("max_perplexity")))


def judge_quality(scored: DataFrame, limits: DataFrame, lang_col: str = "lang") -> DataFrame:
    """Add ``max_perplexity`` and ``keep``, which replace columns of those names; a language without trusted documents has no limit and is kept."""
    named = limits.select(F.col(lang_col).alias("__lang"), "max_perplexity")
    scored = scored.drop("max_perplexity", "keep")
    return (scored.join(named, scored[lang_col].eqNullSafe(F.col("__lang")), "left").drop("__lang")
            .withColumn("keep", F.coalesce(F.col("perplexity") <= F.col("max_perplexity"), F.lit(True))))
