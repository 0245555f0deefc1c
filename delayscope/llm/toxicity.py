"""Score texts for toxicity after undoing leetspeak, spelled-out spacing and letter repetition.

Disguised words are read as the output of a noisy channel.  Each character of a
suspicious word may stand for itself, for letters that look like it, or for a
repetition, and a separator for nothing or for a word's end; Viterbi decoding picks the most likely reading under a model of
letter triples counted over the whole corpus.  The score then weighs the words
of the restored text by what labelled documents say about them.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayscope.llm.pieces import Memo, text_slices
from delayscope.llm.staging import settled

# Letters that a character of leetspeak may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
_SWAP = -1.0  # log probability of writing a lookalike
_REPEAT = -0.5  # of repeating a letter
_LATIN = "a-zß-öø-ÿœ"
_MARKS = re.escape("".join(LOOKALIKES))
_CLOSING = "!|+("
_BETWEEN = r"\s._*-"  # may separate the letters of a word
_SPELLED = re.compile(rf"(?<![^\W_])(?:[^\W\d_]|[{_MARKS}])(?:[{_BETWEEN}]{{1,3}}(?:[^\W\d_]|[{_MARKS}])){{3,}}(?![^\W_])")
_DISGUISED = re.compile(rf"(?<![{_LATIN}{_MARKS}])(?=[{_LATIN}{_MARKS}]*(?:[{_MARKS}][{_LATIN}]|[{_LATIN}][0-9@$]|([{_LATIN}])\1\1))[{_LATIN}{_MARKS}]{{3,}}")
_SEPARATOR = re.compile(f"[{_BETWEEN}]")
_LONG = re.compile(r"(.)\1{3,}")
_WORD = re.compile(r"[^\W\d_]+")
_LETTERS = np.zeros(256, np.int64)  # 0 is anything but a letter
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(1, 27)


def _code(letter: str) -> int:
    """1 to 26 for a to z with or without an accent, 0 for others."""
    plain = {"ß": "s", "æ": "a", "œ": "o", "ø": "o"}.get(letter) or unicodedata.normalize("NFD", letter)[0].lower()
    return ord(plain) - 96 if "a" <= plain <= "z" else 0


# Accented letters are two bytes, the first of which is 0xC3.
_ACCENTED = np.array([_code(chr(0xC0 + k % 64).lower()) for k in range(256)])


def _letter_codes(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    codes, lead = _LETTERS[data], data == 0xC3
    second = np.flatnonzero(lead[:-1]) + 1
    codes[second] = _ACCENTED[data[second]]
    return codes[~lead]


def letter_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log probability of a letter after two others (27 x 27 x 27, 0 for a word's edge), over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, np.int64)
        for batch in text_slices(batches, 1 << 19):  # its letters take 8 bytes each
            x = _letter_codes(b" ".join(t or b"" for t in batch.column(0).cast(pa.binary()).to_pylist()))
            if len(x) > 2:
                total += np.bincount(x[:-2] * 729 + x[1:-1] * 27 + x[2:], minlength=27**3)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(27**3)), pa.array(total)], ["triple", "n"])

    counts = np.ones(27**3)
    rows = docs.select(F.col(text_col).cast("string")).mapInArrow(run, "triple long, n long").groupBy("triple").agg(F.sum("n"))
    for triple, n in rows.collect():  # 19,683 rows at most
        counts[triple] += n
    counts = counts.reshape(27, 27, 27)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore_word(word: str, model: np.ndarray) -> str:
    """The most likely letters behind a disguised word or several; a separator inside is nothing or a word's end."""
    paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}  # by the last two letters
    for k, char in enumerate(_LONG.sub(r"\1\1\1", word)):
        readings = [(_code(c), c, 0.0 if c == char else _SWAP) for c in ("" if char in LOOKALIKES else char) + LOOKALIKES.get(char, "")]
        between = _SEPARATOR.match(char)
        after: dict[tuple[int, int], tuple[float, tuple]] = {}
        for (a, b), (score, text) in paths.items():
            if between:
                steps = [((a, b), score, text), ((b, 0), score + model[a, b, 0], (text, " "))]
            else:
                steps = []
                for code, letter, cost in readings:
                    steps.append(((b, code), score + cost + model[a, b, code], (text, letter)))
                    if k and code and code == b:
                        steps.append(((a, b), score + cost + _REPEAT, text))
            for state, value, result in steps:
                if state not in after or value > after[state][0]:
                    after[state] = (value, result)
        paths = after
    text = max(((score + model[a, b, 0], text) for (a, b), (score, text) in paths.items()), key=lambda path: path[0])[1]
    letters = []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters))


class Restorer:
    """Words of a text and their stems in lower case, with disguised words in their restored form too."""

    def __init__(self, model: np.ndarray):
        self._known = Memo(lambda words: [restore_word(w, model) for w in words], 300_000)

    def words(self, text: str) -> set[str]:
        text = text.lower()
        found = set(_WORD.findall(text))
        hidden = {m.group() for m in _DISGUISED.finditer(text)}
        hidden |= {w.rstrip(_CLOSING) for w in hidden}  # a mark at the end may be a letter or punctuation
        hidden |= {m.group() for m in _SPELLED.finditer(text) if _WORD.search(m.group())}
        self._known.learn(hidden)
        found.update(*(self._known[w].split() for w in hidden))
        # Stems catch the inflected forms of a word.
        return found | {w[:4] + "-" for w in found if len(w) > 5} | {w[:5] + "-" for w in found if len(w) > 5}


@dataclass(frozen=True)
class ToxicityModel:
    letters: np.ndarray
    weights: dict[str, float]
    base: float

    def score(self, words: set[str]) -> float:
        x = self.base + sum(self.weights[w] for w in self.weights.keys() & words)
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, x))))


def _logistic(row: np.ndarray, word: np.ndarray, y: np.ndarray, times: np.ndarray, penalty: float = 5e-5, steps: int = 1000) -> np.ndarray:
    """Weights of a logistic regression over rows that occur ``times``; ``row`` and ``word`` list what each row has.

    The last word is in every row; the weights of the others are kept sparse by an L1 penalty.
    """
    share, width = times / times.sum(), int(word.max()) + 1
    weights = momentum = np.zeros(width)
    rate = 4 / max(1.0, float(share @ np.bincount(row).astype(float) ** 2))
    for k in range(steps):
        x = np.bincount(row, momentum[word])
        error = (1 / (1 + np.exp(-np.clip(x, -50, 50))) - y) * share
        moved = momentum - rate * np.bincount(word, error[row], width)
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - rate * penalty, 0)
        weights, momentum = moved, moved + k / (k + 3) * (moved - weights)
    return weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 20_000,
                 id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents to weigh the words that mark toxic ones.

    Without labels of both kinds, every text scores the rate of toxic ones.
    """
    letters = letter_model(docs, text_col)
    sample = (labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    labelled = docs.select(F.col(text_col).cast("string").alias("text"), F.col(id_col).alias("id")).join(F.broadcast(sample), "id")
    labelled = settled(labelled.select("text", "label"), "labelled")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(letters)
        for batch in text_slices(batches):
            seen = (Counter(), Counter())
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[label > 0].update(restorer.words(text or "") | {""})
            found = list(seen[0].keys() | seen[1].keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), *(pa.array([c[w] for w in found], pa.int64()) for c in seen)], ["word", "clean", "toxic"])

    counts = settled(labelled.mapInArrow(count, "word string, clean long, toxic long")
                     .groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "words")
    total = counts.where("word = ''").first()
    clean, toxic = (total.clean, total.toxic) if total else (0, 0)
    if not clean or not toxic:
        return ToxicityModel(letters, {}, math.log((toxic + 0.5) / (clean + 0.5)))
    # Words that toxic documents have much more often than clean ones; the regression drops those that add nothing.
    marks = [r.word for r in counts.where(f"word != '' AND toxic > 2 AND toxic / {toxic} > 3 * clean / {clean}")
             .orderBy("word").collect()]
    place = {w: k for k, w in enumerate(marks)}

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(letters)
        for batch in text_slices(batches):
            found = [sorted(place[w] for w in place.keys() & restorer.words(t or "")) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.int32())), batch.column(1)], ["hits", "label"])

    seen = labelled.mapInArrow(hits, "hits array<int>, label int").groupBy("hits", "label").count().collect()  # `rows` at most
    found = [[*r.hits, len(marks)] for r in seen]
    weights = _logistic(np.repeat(np.arange(len(seen)), [len(f) for f in found]), np.concatenate(found),
                        np.array([r.label > 0 for r in seen], float), np.array([r["count"] for r in seen], float))
    return ToxicityModel(letters, {w: float(v) for w, v in zip(marks, weights) if v}, float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``toxicity`` from 0 to 1, which replaces a column of that name; null texts are empty."""
    kept = [c for c in docs.columns if c != "toxicity"]
    schema = docs.select(*kept, F.lit(0.0).alias("toxicity")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model.letters)
        for batch in text_slices(batches):
            scores = [model.score(restorer.words(t or "")) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(scores, pa.float64())], schema.names)

    return docs.select(F.col(text_col).cast("string").alias("__text"), *kept).mapInArrow(run, schema)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the ids that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0
