"""Language identification of documents that may mix several languages.

Every word has a likelihood under each language from its character n-grams.
Expectation-maximisation estimates what share of a document's words each
language wrote, and a penalised likelihood picks the set of languages: one more
language must raise the log-likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import bounded_samples, map_batches
from .words import Texts, text_slices

# Documents of each language that are counted at most, so that rare languages are learned from all they have.
TRAINING_DOCUMENTS = 20_000
UNKNOWN = "und"
_SLOTS = 1 << 15
_LETTER = regex.compile(r"\p{L}")

# Letters in lower case; characters beyond ASCII count as letters, all else as word gaps.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)


def word_ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Three-byte n-grams of words with a gap on either side.

    Returns the slot of each n-gram, where each word's n-grams begin, and the
    text of each word.  The n-grams of a word lie one after another.
    """
    gaps = np.zeros(len(texts.data) + len(texts) + 1, np.uint8)
    at = np.arange(len(texts.data)) + np.repeat(np.arange(len(texts)), np.diff(texts.bounds)) + 1
    gaps[:] = 32
    gaps[at] = _FOLD[texts.data]
    letter = gaps != 32
    middle = np.flatnonzero(letter)
    code = gaps.astype(np.uint32)
    value = (code[middle - 1] * np.uint32(0x9E3779B1)) ^ (code[middle] * np.uint32(0x85EBCA77)) ^ (code[middle + 1] * np.uint32(0xC2B2AE3D))
    value = (value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    first = np.flatnonzero(~letter[middle - 1])
    edges = texts.bounds + np.arange(len(texts) + 1)
    return (value >> np.uint32(17)).astype(np.int64), first, np.searchsorted(edges, middle[first], side="right") - 1


@dataclass
class LanguageModel:
    """Languages, and the log-probability of every n-gram slot under each."""

    languages: list[str]
    logs: np.ndarray


def fit_languages(labelled: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn n-gram likelihoods from ``text`` and ``lang``; rows without either are left out.

    At most about ``training_documents`` documents of each language, chosen by a
    hash of their id, are counted.  Without usable rows the model knows no language.
    """
    rows = bounded_samples(labelled.where("lang is not null and text is not null"), "doc_id", "lang", training_documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for row, end, texts in text_slices(batch.column(1)):
                slots, first, doc = word_ngrams(texts)
                owner = langs[row:end][np.repeat(doc, np.diff(np.append(first, len(slots))))]
                for lang in set(langs[row:end]):
                    counts[lang] = counts.get(lang, 0) + np.bincount(slots[owner == lang], minlength=_SLOTS)
        for lang, found in counts.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(found[at])], names=["lang", "slot", "n"])

    totals = rows.select("lang", "text").mapInArrow(run, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(totals["lang"].unique())
    counts = np.full((_SLOTS, len(languages)), 0.5)
    counts[totals["slot"].to_numpy(np.int64), np.searchsorted(languages, totals["lang"].to_numpy(str)) if languages else []] += totals["n"].to_numpy(float)
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def mixtures(texts: Texts, model: LanguageModel, rounds: int = 12, penalty: float = 6.0) -> tuple[np.ndarray, np.ndarray]:
    """Shares of each language in each text, zero for those not selected, and the number of words."""
    slots, first, doc = word_ngrams(texts)
    n, k = len(texts), len(model.languages)
    words = np.bincount(doc, minlength=n)
    shares = np.full((n, k), 1.0 / max(k, 1))
    if not len(first) or not k:
        return np.zeros((n, k)), words
    logs = np.add.reduceat(model.logs[slots], first, axis=0)
    peak = logs.max(axis=1, keepdims=True)
    like = np.exp(logs - peak).astype(np.float64) + 1e-12
    has = np.flatnonzero(words)
    starts = np.searchsorted(doc, has)

    def fit(shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(rounds):
            parts = like * shares[doc]
            parts /= parts.sum(axis=1, keepdims=True)
            shares[has] = np.add.reduceat(parts, starts, axis=0) / words[has, None]
        fitted = np.log((like * shares[doc]).sum(axis=1))
        return shares, np.add.reduceat(fitted, starts)

    shares, _ = fit(shares, rounds)
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best, best_score = np.zeros((n, k)), np.full(len(has), -np.inf)
    for size in range(1, k + 1):
        subset = np.where(rank < size, np.maximum(shares, 1e-9), 0)
        subset, score = fit(subset / subset.sum(axis=1, keepdims=True), 2 if size > 1 else 0)
        score = score - penalty * (size - 1) * np.log(words[has] + 1)
        better = score > best_score
        best[has[better]], best_score[better] = subset[has[better]], score[better]
    return best, words


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, languages`` for each document.

    ``lang_pred`` has the largest share and ``score`` is that share; ``languages``
    maps each selected language to its share.  A text that is null or has no
    letter gets ``und`` with score 0, as does any text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.logs))

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        known_model = LanguageModel(*shared.value)
        names = known_model.languages
        for row, end, texts in text_slices(batch.column(1)):
            part = batch.slice(row, end - row)
            shares, words = mixtures(texts, known_model)
            ascii_letters = np.append(0, np.cumsum((_FOLD[texts.data] != 32) & (texts.data < 128)))[texts.bounds]
            known = (words > 0) & bool(names)
            for i in np.flatnonzero(known & (np.diff(ascii_letters) == 0)):
                known[i] = _LETTER.search(part.column(1)[int(i)].as_py()) is not None
            top = shares.argmax(axis=1) if names else np.zeros(len(texts), int)
            preds = [names[t] if k else UNKNOWN for t, k in zip(top, known, strict=True)]
            scores = [float(min(1.0, shares[i, t])) if k else 0.0 for i, (t, k) in enumerate(zip(top, known, strict=True))]
            maps = [[(names[j], float(shares[i, j])) for j in np.flatnonzero(shares[i])] if k else [] for i, k in enumerate(known)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(preds, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(maps, pa.map_(pa.string(), pa.float64()))], names=["doc_id", "lang_pred", "score", "languages"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), work,
                       "doc_id long, lang_pred string, score double, languages map<string,double>")
