"""SimHash fingerprints of documents and a search within a Hamming radius.

Terms are runs of words, weighted by the logarithm of their count.  Every term's
hash votes on each bit of the fingerprint, so similar texts agree on most bits.

The search cuts fingerprints into blocks.  Two fingerprints within the radius
agree on at least ``blocks - radius`` whole blocks, so with one table for each
choice of that many blocks, keyed by them, every such pair meets in a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import map_batches
from .words import ALPHANUMERIC, Texts, mix, shingles, split_words, text_slices

BITS = 256
TERM_WORDS = 2

# Row v holds the eight bits of byte v as votes of +1 and -1.
_VOTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1


def fingerprint_texts(texts: Texts, bits: int = BITS, term_words: int = TERM_WORDS) -> np.ndarray:
    """One row of ``bits / 8`` bytes for each text; a text without words has all bits 0."""
    doc, terms = shingles(split_words(texts, ALPHANUMERIC), term_words)
    order = np.lexsort((terms, doc))
    doc, terms = doc[order], terms[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (terms[1:] != terms[:-1])
    first = np.flatnonzero(new)
    weights = 1 + np.log(np.diff(np.append(first, len(doc))))
    doc, terms = doc[first], terms[first]
    votes = np.zeros((len(texts), bits))
    for word, seed in enumerate(mix(np.arange(1, bits // 64 + 1, dtype=np.uint64))):
        hashed = mix(terms + seed).view(np.uint8).reshape(-1, 8)
        for byte in range(8):
            # Terms are first counted by byte value, so each byte costs one pass however many bits it has.
            tally = np.bincount(doc * 256 + hashed[:, byte], weights=weights, minlength=len(texts) * 256)
            votes[:, word * 64 + byte * 8:word * 64 + byte * 8 + 8] = tally.reshape(-1, 256) @ _VOTES
    return np.packbits(votes > 0, axis=1)


def fingerprints(docs: DataFrame, columns: dict[str, str], bits: int = BITS) -> DataFrame:
    """Add a fingerprint column, as lowercase hex, for each text column: ``{text column: new column}``.

    Null counts as empty, and every text without words has the same fingerprint.
    """
    names = [c for c in docs.columns if c not in columns]
    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in names), *(f"`{c}` string" for c in columns.values())])

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = []
        for i in range(len(columns)):
            rows = [fingerprint_texts(texts, bits) for _, _, texts in text_slices(batch.column(len(names) + i))]
            found.append(pa.array([r.tobytes().hex() for r in np.concatenate(rows)], pa.string()))
        yield pa.RecordBatch.from_arrays([*batch.columns[:len(names)], *found], names=[*names, *columns.values()])

    return map_batches(docs.select(*names, *columns), work, schema)


def hamming(a: str | Column, b: str | Column, bits: int = BITS) -> Column:
    """Number of bits in which two fingerprints differ."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    parts = []
    for at in range(1, bits // 4, 8):
        one, other = (F.conv(F.substring(c, at, 8), 16, 10).cast("long") for c in (a, b))
        parts.append(F.bit_count(one.bitwiseXOR(other)))
    return sum(parts[1:], parts[0])


def likeness(a: str | Column, b: str | Column, bits: int = BITS) -> Column:
    """Share of equal bits, from 0 to 1."""
    return 1 - hamming(a, b, bits) / bits


def pairs_within(prints: DataFrame, radius: int, blocks: int, bits: int = BITS) -> DataFrame:
    """All pairs of different fingerprints at most ``radius`` bits apart: ``a, b, distance`` with ``a < b``.

    ``prints`` has a column ``fingerprint``; equal and null ones are searched
    once or not at all, so copies add no pairs.  More blocks make keys longer
    and rarer but need more tables.  ``blocks`` must exceed ``radius`` and cut
    the hex digits evenly.
    """
    digits = bits // 4
    if blocks <= radius or digits % blocks:
        raise ValueError("blocks must exceed the radius and divide the number of hex digits")
    width = digits // blocks
    tables = [F.struct(F.lit(i).alias("table"), F.concat(*(F.substring("fingerprint", 1 + b * width, width) for b in chosen)).alias("key"))
              for i, chosen in enumerate(combinations(range(blocks), blocks - radius))]
    keyed = prints.select("fingerprint").where("fingerprint is not null").distinct().select("fingerprint", F.inline(F.array(*tables)))
    left, right = keyed.withColumnRenamed("fingerprint", "a"), keyed.withColumnRenamed("fingerprint", "b")
    distance = hamming("a", "b", bits)
    near = left.join(right, ["table", "key"]).where((F.col("a") < F.col("b")) & (distance <= radius))
    return near.select("a", "b", distance.alias("distance")).distinct()
