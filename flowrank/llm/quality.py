"""Quality classification by a sparse rule ensemble over text statistics.

A random forest learns from labelled documents.  Each path of its trees becomes
a rule, a conjunction of bounds on statistics; a lasso logistic regression then
gives weights to few of the rules.  The rules that are left are compiled into
one Spark column expression, so scoring needs no model at run time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import bounded_sample, map_batches
from .words import SPACED, split_words, text_slices

TRAINING_DOCUMENTS = 20_000

STATISTICS = ("words", "mean_word", "long_words", "upper", "digits", "symbols", "lone_symbols", "ends_symbol",
              "repeats", "distinct", "lines")


def _bytes(chars: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars.encode())] = True
    return table


_UPPER = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGIT = _bytes("0123456789")
_SYMBOL = _bytes("!#$%&*+/<=>@[\\]^_`{|}~")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``STATISTICS`` of each whole text; null counts as empty, whose statistics are all 0."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, end, texts in text_slices(batch.column(1)):
            words = split_words(texts, SPACED, fold_case=False)
            size = np.maximum(np.diff(texts.bounds), 1)
            count = np.maximum(words.counts, 1)
            doc, width = words.owner(), words.end - words.start

            def chars(table: np.ndarray) -> np.ndarray:
                return np.diff(np.append(0, np.cumsum(table[texts.data]))[texts.bounds]) / size

            def share(flags: np.ndarray) -> np.ndarray:
                return np.bincount(doc, weights=flags, minlength=len(texts)) / count

            last = _SYMBOL[texts.data[words.end - 1]] if len(doc) else np.zeros(0, bool)
            same = np.zeros(len(doc), bool)
            same[1:] = (words.hash[1:] == words.hash[:-1]) & (doc[1:] == doc[:-1])
            kinds = np.unique(words.hash ^ (doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
            values = [words.counts.astype(float), share(width), share(width > 20), chars(_UPPER), chars(_DIGIT), chars(_SYMBOL),
                      share(last & (width == 1)), share(last & (width > 1)), share(same),
                      np.bincount(doc[kinds], minlength=len(texts)) / count, chars(_bytes("\n"))]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, end - row), *map(pa.array, values)], names=["doc_id", *STATISTICS])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), work,
                       "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


Bound = tuple[str, str, float]


@dataclass
class RuleEnsemble:
    """Weighted rules; a rule is a conjunction of ``(statistic, "<=" or ">", bound)``."""

    rules: list[tuple[tuple[Bound, ...], float]]
    intercept: float

    def score(self) -> Column:
        """Probability of label 1 as an expression over the statistics' columns."""
        odds = F.lit(self.intercept)
        for bounds, weight in self.rules:
            odds = odds + F.when(rule_column(bounds), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def rule_column(bounds: tuple[Bound, ...]) -> Column:
    found = F.lit(True)
    for name, side, bound in bounds:
        found = found & (F.col(name) <= bound if side == "<=" else F.col(name) > bound)
    return found


def tree_rules(description: str) -> list[tuple[Bound, ...]]:
    """Every path from the root of each tree of a forest's ``toDebugString`` to a node below it."""
    path: list[tuple[int, Bound]] = []
    rules: dict[tuple[Bound, ...], None] = {}
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([^)]+)\)", line)
        if found:
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, (STATISTICS[int(found[2])], found[3], float(found[4])))]
            rules[tuple(b for _, b in path)] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001,
              training_documents: int = TRAINING_DOCUMENTS) -> RuleEnsemble:
    """Learn from rows of ``doc_id``, the statistics and ``label`` (0 or 1; rows with null are left out).

    About ``training_documents`` rows at most are used, chosen by a hash of their
    id.  With no rows, or one label only, every document gets the same score.
    """
    rows = bounded_sample(labelled.where("label is not null"), "doc_id", training_documents)
    rows = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows.withColumn("label", F.col("label").cast("double"))).cache()
    total, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, total):
        return RuleEnsemble([], math.log((ones + 1) / (total - ones + 1)))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, minInstancesPerNode=max(1, total // 1000)).fit(rows)
    rules = tree_rules(forest.toDebugString)
    flags = F.array(*(rule_column(r).cast("double") for r in rules)) if rules else F.array(F.lit(0.0))
    ruled = rows.select("label", array_to_vector(flags).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(ruled)
    rows.unpersist()
    weights = lasso.coefficients.toArray()
    return RuleEnsemble([(r, float(w)) for r, w in zip(rules, weights, strict=False) if w], float(lasso.intercept))
