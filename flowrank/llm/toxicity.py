"""Toxicity classification by compression distance.

Two zstandard dictionaries are trained, one on wording typical of toxic
documents and one on ordinary wording.  A text's windows are its words.  A word
that the toxic dictionary knows compresses better with it than with the other.
How telling a pair of compressed lengths is depends on the word's length, so the
lengths are calibrated on labelled documents that trained no dictionary.  The
most telling window of a document gives its score.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import bounded_sample, map_batches
from .words import ALPHANUMERIC, split_words, text_slices

TRAINING_DOCUMENTS = 20_000
DICTIONARY_BYTES = 8192
LEVEL = 9
MAX_CACHED_WORDS = 2_000_000

# Spaces around a window, which any dictionary compresses: without them so short an input would be stored as it is.
_PAD = b" " * 24
_LENGTHS, _GAINS, _SIZES = 25, 13, 41
CELLS = _LENGTHS * _GAINS * _SIZES


class WindowCells:
    """The calibration cell of each word: its length, its gain from the toxic dictionary, its compressed length."""

    def __init__(self, toxic: bytes, ordinary: bytes) -> None:
        self.toxic, self.ordinary = (
            zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                     write_dict_id=False, write_checksum=False) if d else None for d in (toxic, ordinary))
        self.keys, self.cells = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def cell(self, word: bytes) -> int:
        if not self.toxic or not self.ordinary:
            return 0
        window = _PAD + b" " + word + b" " + _PAD
        size = len(self.toxic.compress(window))
        gain = min(max(len(self.ordinary.compress(window)) - size, -4), 8) + 4
        return (min(len(word), _LENGTHS - 1) * _GAINS + gain) * _SIZES + min(size, _SIZES - 1)

    def of(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Cells of words given by place and hash; every distinct word is compressed once per worker."""
        distinct, sample, which = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) > MAX_CACHED_WORDS:
            self.keys, self.cells = self.keys[:0], self.cells[:0]
        at = np.searchsorted(self.keys, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.keys)
        new[inside] = self.keys[at[inside]] != distinct[inside]
        if new.any():
            raw = data.tobytes().lower()
            cells = [self.cell(raw[a:b]) for a, b in zip(start[sample[new]].tolist(), end[sample[new]].tolist(), strict=True)]
            self.keys, self.cells = np.insert(self.keys, at[new], distinct[new]), np.insert(self.cells, at[new], cells)
            at = np.searchsorted(self.keys, distinct)
        return self.cells[at][which]


_CELLS: dict[tuple[bytes, bytes], WindowCells] = {}


def _cells(toxic: bytes, ordinary: bytes) -> WindowCells:
    if (toxic, ordinary) not in _CELLS:
        _CELLS.clear()
        _CELLS[toxic, ordinary] = WindowCells(toxic, ordinary)
    return _CELLS[toxic, ordinary]


@dataclass
class ToxicityModel:
    """Dictionaries, the log-odds of each calibration cell, and the logistic curve from the largest to a probability."""

    toxic: bytes
    ordinary: bytes
    odds: np.ndarray
    slope: float
    intercept: float


def _grams(word: str) -> set[str]:
    padded = f" {word} "
    return {padded[i:i + 5] for i in range(max(1, len(padded) - 4))}


def _ratio(a: np.ndarray, b: np.ndarray, total_a: float, total_b: float) -> np.ndarray:
    """Log-likelihood ratio of two rates, 0 where the first is not the larger."""
    def fit(k: np.ndarray, n: float, p: np.ndarray) -> np.ndarray:
        return k * np.log(np.maximum(p, 1e-12)) + (n - k) * np.log(np.maximum(1 - p, 1e-12))

    pooled = (a + b) / (total_a + total_b)
    ratio = 2 * (fit(a, total_a, a / total_a) + fit(b, total_b, b / total_b) - fit(a, total_a, pooled) - fit(b, total_b, pooled))
    return np.where(a / total_a > b / total_b, ratio, 0)


def train_dictionaries(words: pd.DataFrame, size: int = DICTIONARY_BYTES, significance: float = 25.0) -> tuple[bytes, bytes]:
    """Dictionaries from a table ``word, toxic, ordinary`` of document counts.

    The toxic one is trained on words made of five-letter pieces that toxic
    documents use significantly more, for most of their words are ordinary too.
    Either is empty if there is too little text to train it.
    """
    toxic, ordinary = Counter(), Counter()
    for word, a, b in words.itertuples(index=False):
        for gram in _grams(word):
            toxic[gram] += a
            ordinary[gram] += b
    grams = [g for g, n in toxic.items() if n >= 3]
    a, b = (np.array([c[g] for g in grams], float) for c in (toxic, ordinary))
    telling = {g for g, r in zip(grams, _ratio(a, b, max(words["toxic"].sum(), 1), max(words["ordinary"].sum(), 1)), strict=True) if r > significance}

    def train(rows: Iterator[tuple[str, int]]) -> bytes:
        samples = [f" {w} ".encode() for w, n in rows for _ in range(min(n, 50))]
        random.Random(1).shuffle(samples)
        try:
            return zstandard.train_dictionary(size, samples[:200_000], k=24, d=6).as_bytes()
        except zstandard.ZstdError:
            return b"".join(dict.fromkeys(samples))[-size:]

    marked = ((w, a) for w, a, b in words.itertuples(index=False) if a >= b and a and len(_grams(w) & telling) >= 0.3 * len(_grams(w)))
    return train(marked), train((w, b) for w, b in zip(words["word"], words["ordinary"], strict=True) if b)


def _document_words(rows: DataFrame) -> pd.DataFrame:
    """``word, toxic, ordinary``: in how many documents of either label each word occurs."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    each = rows.select("label", F.explode(words).alias("word")).where(F.length("word").between(2, 40))
    return each.groupBy("word").agg(F.sum("label").cast("long").alias("toxic"), F.sum(1 - F.col("label")).cast("long").alias("ordinary")).toPandas()


def fit_toxicity(labelled: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from rows of ``doc_id, text, label`` (0 or 1; rows with nulls are left out).

    At most about ``training_documents`` documents are used, chosen by a hash of
    their id: half train the dictionaries, half calibrate them.  With no toxic or
    no ordinary document among them every text scores the share of toxic ones.
    """
    rows = bounded_sample(labelled.where("text is not null and label is not null"), "doc_id", training_documents)
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))
    toxic, ordinary = train_dictionaries(_document_words(rows.where(half == 0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, texts in text_slices(batch.column(1)):
                words = split_words(texts, ALPHANUMERIC)
                cells = _cells(toxic, ordinary).of(texts.data, words.start, words.end, words.hash)
                pairs = np.unique(words.owner() * CELLS + cells)
                found = np.split(pairs % CELLS, np.searchsorted(pairs // CELLS, np.arange(1, len(texts))))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array([f.tolist() for f in found], pa.list_(pa.int64()))],
                                                 names=["label", "cells"])

    seen = rows.where(half == 1).select(F.col("label").cast("int"), "text").mapInArrow(run, "label int, cells array<long>").toPandas()
    counts = np.zeros((2, CELLS))
    for label, cells in seen.itertuples(index=False):
        counts[int(label), cells] += 1
    sizes = np.array([(seen["label"] == 0).sum(), (seen["label"] == 1).sum()], float)
    rates = (counts + np.array([[1.0], [0.1]])) / (sizes[:, None] + 1)
    odds = np.where(counts.sum(axis=0) > 0, np.log(rates[1] / rates[0]), 0.0)
    best = np.array([odds[c].max() if len(c) else 0.0 for c in seen["cells"]])
    return ToxicityModel(toxic, ordinary, odds, *_logistic(best, seen["label"].to_numpy(float)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a slightly damped logistic regression by Newton's method."""
    if not len(y) or y.min() == y.max():
        return 0.0, float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    design, beta = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    weight = np.where(y == 1, np.sqrt((y == 0).sum() / (y == 1).sum()), 1.0)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ beta))
        gradient = design.T @ (weight * (y - p)) - 0.1 * beta
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2)
        beta = beta + np.linalg.solve(hessian, gradient)
    return float(beta[0]), float(beta[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score``: the probability that each whole text is toxic; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        fitted = ToxicityModel(**shared.value)
        for row, end, texts in text_slices(batch.column(1)):
            words = split_words(texts, ALPHANUMERIC)
            odds = fitted.odds[_cells(fitted.toxic, fitted.ordinary).of(texts.data, words.start, words.end, words.hash)]
            best = np.zeros(len(texts))
            has = np.flatnonzero(words.counts)
            if len(has):
                best[has] = np.maximum.reduceat(odds, words.first[has])
            score = 1 / (1 + np.exp(-(fitted.slope * best + fitted.intercept)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), pa.array(score)], names=["doc_id", "score"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), work, "doc_id long, score double")
