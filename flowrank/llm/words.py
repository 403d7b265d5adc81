"""Vectorised word splitting and hashing over Arrow string columns.

A column's texts lie one after another in one UTF-8 buffer, so words, their
hashes and their n-grams come from a few NumPy passes over that buffer instead
of a Python loop per word.  Word hashes are polynomial hashes over a random
byte table, finished with a mixer: equal words always have equal hashes, and
two different words share one with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000

_RATIO = 0x9E3779B97F4A7C15
_INVERSE = pow(_RATIO, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20170401).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def _lowered(codes: np.ndarray) -> np.ndarray:
    out = codes.copy()
    out[65:91] = codes[97:123]
    return out


_LOWER_CODES = _lowered(_BYTE_CODES)

# Words between ASCII white space, punctuation included.
SPACED = np.ones(256, bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False

# Words of ASCII letters, digits and every character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash ratio and of its inverse, extended as longer texts arrive."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 1)
            for name, ratio in (("up", _RATIO), ("down", _INVERSE)):
                factors = np.full(size, ratio, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class Texts:
    """Texts laid end to end: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into runs of rows of about ``slice_bytes``; nulls count as empty.

    Yields ``(first row, end row, texts)``.  A longer text forms a run of its own.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(bounds, bounds[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, Texts(data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row])
        row = end


@dataclass
class Words:
    """Words of some texts: byte range, hash, and ``first[i]:first[i + 1]`` as the words of text ``i``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def span_hashes(texts: Texts, start: np.ndarray, end: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Hashes of byte ranges, with A-Z as a-z if ``fold_case``."""
    up, down = _POWERS.get(len(texts.data) + 1)
    codes = (_LOWER_CODES if fold_case else _BYTE_CODES)[texts.data]
    sums = np.zeros(len(texts.data) + 1, np.uint64)
    np.cumsum(codes * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def split_words(texts: Texts, word_bytes: np.ndarray, fold_case: bool = True) -> Words:
    """Words as the longest runs of ``word_bytes`` within each text."""
    inside = word_bytes[texts.data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = texts.bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(inside))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(start, end, span_hashes(texts, start, end, fold_case), np.searchsorted(start, texts.bounds))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of every run of ``size`` words; a text of fewer words gives all of them as one run."""
    counts = words.counts
    n = len(words.hash)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(_RATIO)) | np.uint64(1)
    owner = words.owner()
    rolled = np.zeros(max(n - size + 1, 0), np.uint64)
    for i in range(size if len(rolled) else 0):
        rolled += words.hash[i:i + len(rolled)] * factors[i]
    whole = np.flatnonzero(owner[:len(rolled)] == owner[size - 1:]) if len(rolled) else np.zeros(0, np.int64)
    text, value = owner[whole], mix(rolled[whole])
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        sums = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            has = counts[short] > i
            sums[has] += words.hash[words.first[short[has]] + i] * factors[i]
        text = np.concatenate([text, short])
        value = np.concatenate([value, mix(sums ^ mix(counts[short].astype(np.uint64)))])
    return text, value


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes ``starts[i] .. starts[i] + lengths[i] - 1`` for every ``i``, one after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)
