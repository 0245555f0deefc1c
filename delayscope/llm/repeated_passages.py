"""Remove word passages that occur more than once in a corpus, wherever they start.

A window is a fixed number of words.  It is a repeat if the same words in the same order
start at another place too, in this or another text.

1. Every text is cut into blocks of half a window, side by side from its first word.
   These are the anchors: wherever a window starts, it holds a whole block.
2. Every run of words as long as a block, from every word on, is looked up among the
   anchors.  An anchor that only its own text has, once, can't lie in a repeat.
3. The windows around the other anchors are compared whole.  Those that repeat
   overlap and join to the longest repeated passages.

Texts travel in sheets of a few megabytes.  A sheet sends each hash twice at most, however
often it holds it, and the hash ranges that hashes are compared in grow in number with
the corpus.  So a passage that a third of all texts share costs two entries a sheet, and
no pairs of places are built.  Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayscope.llm.shingles import chunks, run_hashes, word_hashes
from delayscope.llm.staging import settled

SHEET_BYTES = 8 << 20  # text that one task holds at once
RANGE_BYTES = 24 << 20  # text whose hashes, eight bytes a word, are compared at once


def _packed(values: np.ndarray) -> bytes:
    """Sorted hashes by byte position, so that the leading bytes compress."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(columns: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(v.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel() for v in columns]


def _merged(arrays: list[np.ndarray]) -> np.ndarray:
    """All values in order."""
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *arrays]))


def _known(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _questions(sheet: int, seen: np.ndarray, asked: np.ndarray, ranges: int) -> pa.Table:
    """What a sheet sends to each hash range: its sorted hashes, each twice at most, and those it asks about."""
    twice = np.ones(len(seen), bool)
    twice[2:] = seen[2:] != seen[:-2]
    seen, asked = seen[twice], np.unique(asked)
    edges = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)
    parts = list(zip(np.split(seen, np.searchsorted(seen, edges)), np.split(asked, np.searchsorted(asked, edges))))
    rows = [(sheet, k, _packed(s), _packed(a)) for k, (s, a) in enumerate(parts) if len(s)]
    names = ["sheet", "range", "seen", "asked"]
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    return pa.table([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)


def _answers(questions: DataFrame) -> DataFrame:
    """``sheet`` and ``hashes``: those it asked about that all sheets together have seen more than once."""

    def repeated(table: pa.Table) -> pa.Table:
        seen = _merged(_unpacked(table["seen"]))
        known = np.unique(seen[1:][seen[1:] == seen[:-1]])
        found = [a[_known(a, known)] for a in _unpacked(table["asked"])]
        return pa.table([table["sheet"], pa.array([_packed(f) for f in found], pa.binary())], ["sheet", "hashes"])

    return (questions.groupBy("range").applyInArrow(repeated, "sheet long, hashes binary")
            .where(F.length("hashes") > 0))


def _runs(texts: pa.ChunkedArray, window: int) -> Iterator[tuple]:
    """Per megabyte of text: words before each text, block and window hashes, which are whole, and each word's place."""
    block = (window + 1) // 2
    for part in chunks(texts.cast(pa.binary()).to_pylist()):
        words, bounds = word_hashes(part, fold=False)
        lengths = np.diff(bounds)
        place = np.arange(len(words)) - np.repeat(bounds[:-1], lengths)
        left = np.repeat(lengths, lengths) - place
        blocks, windows = run_hashes(words, block), run_hashes(words, window)
        yield part, bounds, place, blocks, (left >= block)[: len(blocks)], windows, (left >= window)[: len(windows)]


def _ask_anchors(window: int, ranges: int) -> Callable[[pa.Table], pa.Table]:
    block = (window + 1) // 2

    def ask(table: pa.Table) -> pa.Table:
        seen, anchors = [], []
        for _, _, place, blocks, whole, _, _ in _runs(table["text"], window):
            seen.append(blocks[whole])
            anchors.append(blocks[whole & (place[: len(blocks)] % block == 0)])
        return _questions(table["sheet"][0].as_py(), _merged(seen), np.concatenate(anchors), ranges)

    return ask


def _ask_windows(window: int, ranges: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    block = (window + 1) // 2

    def ask(table: pa.Table, anchors: pa.Table) -> pa.Table:
        known, seen = _merged(_unpacked(anchors["hashes"])), []
        if len(known) and len(table):
            for _, _, place, blocks, _, windows, whole in _runs(table["text"], window):
                starts = np.flatnonzero(whole)
                anchor = starts + -place[starts] % block
                seen.append(windows[starts[_known(blocks, known)[anchor]]])
        seen = _merged(seen)
        sheet = table["sheet"][0].as_py() if len(table) else 0
        return _questions(sheet, seen, seen, ranges)

    return ask


def _cut(window: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        known = _merged(_unpacked(repeats["hashes"]))
        counts, removed, spans, kept = [], [], [], []
        for part, bounds, _, _, _, windows, whole in _runs(table["text"], window):
            starts = np.flatnonzero(whole & _known(windows, known))
            cover = np.zeros(bounds[-1] + 1, np.int32)
            cover[starts] += 1
            cover[starts + window] -= 1
            inside = np.cumsum(cover)[:-1] > 0
            for text, a, b in zip(part, bounds[:-1], bounds[1:]):
                gone = inside[a:b]
                edges = np.flatnonzero(np.diff(np.concatenate(([0], gone.view(np.int8), [0]))))
                counts.append(b - a)
                removed.append(int(gone.sum()))
                spans.append([{"start": int(s), "end": int(e)} for s, e in edges.reshape(-1, 2)])
                kept.append(b" ".join(compress(text.split(), ~gone) if len(edges) else text.split()))
        return pa.table(
            [table["id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array(kept, pa.binary()).cast(pa.string())],
            ["id", "n_words", "n_removed", "spans", "kept_text"])

    return cut


def drop_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed``, ``spans`` and ``kept_text``, one row for each input row.

    Every word goes that lies in ``window`` words in a row which also start anywhere else;
    all copies go, the first one too.  ``spans`` are the removed stretches, as word numbers
    from 0, the end excluded; what is left is joined by single spaces.  Words are runs of
    characters other than space and the controls 9 to 13, and case counts.

    A null text has no words; texts shorter than a window only lose nothing.  Repeated rows
    repeat each other, so they lose all words if they have a window.  Ids, null ones
    included, are only carried along.  Other columns are not read.
    """
    rows = docs.select(F.xxhash64(F.monotonically_increasing_id()).alias("row"),
                       F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = settled(rows, "texts")  # fixes which sheet a row is on
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = size // RANGE_BYTES + 1
    sheets = rows.select(F.expr(f"pmod(row, {size // SHEET_BYTES + 1})").alias("sheet"), "id", "text")
    question = "sheet long, range int, seen binary, asked binary"

    by_sheet = sheets.groupBy("sheet")
    anchors = settled(_answers(by_sheet.applyInArrow(_ask_anchors(window, ranges), question)), "anchors")
    asked = by_sheet.cogroup(anchors.groupBy("sheet")).applyInArrow(_ask_windows(window, ranges), question)
    repeats = settled(_answers(asked), "repeats")
    kind = rows.schema["id"].dataType.simpleString()
    done = by_sheet.cogroup(repeats.groupBy("sheet")).applyInArrow(
        _cut(window), f"id {kind}, n_words long, n_removed long, "
                      "spans array<struct<start:long,end:long>>, kept_text string")
    return done.withColumnRenamed("id", id_col)
