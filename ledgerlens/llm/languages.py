"""Language identification by word, with spans for texts that mix languages.

Each word is scored by its three-letter sequences under every language that uses its
script. The best labelling of a text's words, found by dynamic programming, pays a penalty
for each change of language, so single odd words don't break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import parts

BUCKETS = 1 << 15
# First code points of the Unicode ranges of scripts, in order, with the script that starts there.
SCRIPTS = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "other Indic"), (0x0E00, "Thai"), (0x0E80, "other"),
    (0x1100, "Hangul"), (0x1200, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"),
    (0x3100, "other"), (0x3130, "Hangul"), (0x3190, "other"), (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"),
    (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB13, "Armenian"), (0xFB1D, "Hebrew"), (0xFB50, "Arabic"),
    (0xFE00, "other"), (0xFE70, "Arabic"), (0xFF00, "Latin"), (0xFF66, "Kana"), (0xFFA0, "Hangul"), (0xFFE0, "other"),
    (0x1D400, "Latin"), (0x1D6A8, "Greek"), (0x1D7CC, "other"), (0x20000, "Han"), (0x32400, "other"),
)
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
_TABLE = 0x32400  # no code point from here on is a letter


class Alphabet:
    """Lower case, letters and scripts of arrays of code points."""

    def __init__(self):
        chars = [chr(i) for i in range(_TABLE)]
        self.letter = np.array([c.isalpha() for c in chars])
        self.lower = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in chars], dtype=np.uint32)
        self.starts = np.array([start for start, _ in SCRIPTS])
        self.script = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])

    def letters(self, points: np.ndarray) -> np.ndarray:
        """Lower-case letters; 0 in place of anything else."""
        known = np.minimum(points, _TABLE - 1)
        return np.where(self.letter[known] & (points < _TABLE), self.lower[known], 0)

    def scripts(self, points: np.ndarray) -> np.ndarray:
        return self.script[np.searchsorted(self.starts, points, side="right") - 1]


class Letters(NamedTuple):
    """Per letter the bucket of its sequence; per word its text, first and end character, first letter, script."""

    bucket: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    script: np.ndarray


def find_letters(texts: list[str], alphabet: Alphabet) -> Letters:
    """Words here are runs of letters. Characters count from the start of their text."""
    sizes = np.array([len(text) + 1 for text in texts])
    offsets = np.cumsum(sizes) - sizes
    data = "\n".join(texts).encode("utf-32-le", "surrogatepass")
    points = np.frombuffer(data, dtype=np.uint32)
    low = np.zeros(len(points) + 2, dtype=np.uint32)
    low[1:-1] = alphabet.letters(points)
    at = np.flatnonzero(low) - 1
    mixed = (low[at] * np.uint32(0x9E3779B1)) ^ (low[at + 1] * np.uint32(0x85EBCA77)) ^ (low[at + 2] * np.uint32(0xC2B2AE3D))
    bucket = ((mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D)) >> np.uint32(17)
    first = np.flatnonzero(low[at] == 0)
    start, end = at[first], at[np.append(first[1:], len(at)) - 1] + 1 if len(at) else at
    row = np.searchsorted(offsets, start, side="right") - 1
    return Letters(bucket, row, start - offsets[row], end - offsets[row], first, alphabet.scripts(points[start]))


class Model(NamedTuple):
    """Languages in order, log-probabilities (bucket, language) and whether a language uses a script."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray


def even_limit(sizes: list[int], most: int) -> float:
    """The highest limit for each size that keeps the sum within ``most``; sizes below it stay whole."""
    left = most
    for i, size in enumerate(sorted(sizes)):
        limit = left / (len(sizes) - i)
        if size > limit:
            return limit
        left -= size
    return float("inf")


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", most_rows: int = 20_000,
          id_col: str = "doc_id") -> Model:
    """Count letter sequences per language in the labelled rows.

    If there are more than about ``most_rows`` rows with a label, that many are chosen by
    a hash of their ids and texts: as many of each language, and all of those that have fewer.
    Null texts and languages are left out. What comes to the driver are
    ``BUCKETS`` counts a language at most.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = {lang: n for lang, n in rows.groupBy(F.col(lang_col).cast("string")).count().collect()}
    limit = even_limit(list(sizes.values()), most_rows)
    cut = {lang: int(limit / n * (1 << 40)) for lang, n in sizes.items() if n > limit}
    if cut:
        below = F.create_map(*[F.lit(x) for pair in cut.items() for x in pair])[F.col(lang_col).cast("string")]
        rows = rows.where(F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 40)) < F.coalesce(below, F.lit(1 << 40)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet()
        for batch in batches:
            for at, texts in parts(batch.column(0), 4 << 20):
                names = batch.column(1).slice(at, len(texts)).dictionary_encode()
                found = find_letters(texts.to_pylist(), alphabet)
                lang = names.indices.to_numpy()[found.row].astype(np.int64)
                sizes = np.diff(np.append(found.first, len(found.bucket)))
                keys = np.concatenate((np.repeat(lang, sizes) << 16 | found.bucket, lang << 16 | BUCKETS | found.script))
                keys, n = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [names.dictionary.take(pa.array(keys >> 16)).cast(pa.string()), pa.array(keys & 0xFFFF), pa.array(n)],
                    names=["lang", "bucket", "n"])

    counts = rows.select(F.col(text_col), F.col(lang_col).cast("string")).mapInArrow(
        count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(languages)))
    table[counts["bucket"].astype(int), [languages.index(x) for x in counts["lang"]]] = counts["n"]
    letters, scripts = table[:BUCKETS] + 0.5, table[BUCKETS:]
    scores = np.log(letters / letters.sum(axis=0)).astype(np.float32) if languages else letters
    return Model(languages, scores, scripts >= 0.01 * np.maximum(1, scripts.sum(axis=0)))


def label_words(words: Letters, rows: int, model: Model, penalty: float = 12.0) -> np.ndarray:
    """The language (as a number) of each word, by the best path through its text; all texts advance together."""
    scores = np.add.reduceat(model.scores[words.bucket], words.first, axis=0)
    fits = model.uses[words.script]
    none = ~fits.any(axis=1)
    scores[~fits] = -1e6
    scores[none] = 0.0  # no language uses this script: the words around it decide
    count = np.bincount(words.row, minlength=rows)
    begin = np.cumsum(count) - count
    order = np.argsort(-count, kind="stable")
    longest, begin = count[order], begin[order]
    active = np.searchsorted(-longest, -np.arange(int(longest[0])), side="left")
    best = np.zeros((rows, len(model.languages)), dtype=np.float32)
    came_from = np.empty(scores.shape, dtype=np.int16)
    stay = np.arange(len(model.languages), dtype=np.int16)
    for step, n in enumerate(active):
        now, at = best[:n], begin[:n] + step
        top = now.argmax(axis=1)
        changed = now[np.arange(n), top][:, None] - np.float32(penalty)
        came_from[at] = np.where(changed > now, top[:, None], stay)
        best[:n] = np.maximum(now, changed) + scores[at]
    label = np.empty(len(scores), dtype=np.int16)
    current = best.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at = begin[:n] + step
        label[at] = current[:n]
        current[:n] = came_from[at, current[:n]]
    return label


def languages(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text",
              penalty: float = 12.0) -> DataFrame:
    """The main language of each document and the spans of its languages.

    Returns ``id_col``, ``lang_pred``, ``score`` and ``spans``, an array of (start, end, lang) in
    characters, one row per input row. The main language has the most letters; ``score`` is its
    share of them. A null text or one without letters is ``und`` with score 0 and no spans, as is
    every text if the model knows no language. Other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alphabet, names = Alphabet(), np.array([*model.languages, "und"])
        for batch in batches:
            for at, texts in parts(batch.column(1), 4 << 20):
                n = len(texts)
                words = find_letters(texts.to_pylist(), alphabet)
                main, share, bounds = np.full(n, len(names) - 1), np.zeros(n), np.zeros(n + 1, dtype=np.int32)
                spans = [np.empty(0, np.int64)] * 2 + [np.empty(0, names.dtype)]
                if len(words.row) and model.languages:
                    label = label_words(words, n, model, penalty)
                    sizes = words.end - words.start
                    letters = np.bincount(words.row * len(names) + label, sizes, n * len(names)).reshape(n, -1)
                    has = letters.sum(axis=1) > 0
                    main[has] = letters[has].argmax(axis=1)
                    share[has] = letters[has].max(axis=1) / letters[has].sum(axis=1)
                    new = np.ones(len(label), dtype=bool)
                    new[1:] = (label[1:] != label[:-1]) | (words.row[1:] != words.row[:-1])
                    first = np.flatnonzero(new)
                    last = np.append(first[1:], len(label)) - 1
                    spans = [words.start[first], words.end[last], names[label[first]]]
                    bounds[1:] = np.cumsum(np.bincount(words.row[first], minlength=n))
                spans = pa.StructArray.from_arrays([pa.array(x) for x in spans], names=["start", "end", "lang"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), pa.array(names[main]), pa.array(share),
                     pa.ListArray.from_arrays(pa.array(bounds), spans)], names=["id", "lang_pred", "score", "spans"])

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    found = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        predict, f"id {id_type}, lang_pred string, score double, spans array<struct<start:bigint,end:bigint,lang:string>>")
    return found.withColumnRenamed("id", id_col)
