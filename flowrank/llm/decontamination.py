"""Benchmark decontamination by Wu-Manber search for many word windows at once.

Benchmark items are cut into windows of consecutive words.  Over a document's
words, a shift table indexed by two-word blocks tells how far the search may
jump without missing a window; where it may not jump, the block's suffix bucket
names the windows that end so, and comparing all their words confirms them.
Many stretches of text are searched side by side with NumPy.

Patterns go to the tasks in blocks of bounded size, one pass over the documents
for each block, so the benchmark may grow too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import map_batches, stored
from .words import ALPHANUMERIC, Texts, Words, mix, ragged, split_words, text_slices

WINDOW = 13
BLOCK_CHARS = 8_000_000
STRETCH = 512
_TABLE_BITS = 18


def _block_keys(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(3) + last)


class PatternSet:
    """Search tables for windows of one length; ``windows[i]`` holds a window's word hashes."""

    def __init__(self, windows: np.ndarray, items: np.ndarray) -> None:
        self.windows, which = np.unique(windows, axis=0, return_inverse=True)
        which = which.ravel()
        self.length = windows.shape[1]
        self.block = min(2, self.length)
        keys = self._keys(self.windows, self.length - 1)
        order = np.argsort(keys, kind="stable")
        self.windows, self.keys = self.windows[order], keys[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        pairs = np.unique(np.stack([place[which], items], axis=1), axis=0)
        self.items = pairs[:, 1]
        self.item_bounds = np.searchsorted(pairs[:, 0], np.arange(len(order) + 1))
        self.shifts = np.full(1 << _TABLE_BITS, self.length - self.block + 1, np.int64)
        for at in range(self.block - 1, self.length):
            slots = (self._keys(self.windows, at) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
            np.minimum.at(self.shifts, slots, self.length - 1 - at)

    @classmethod
    def restored(cls, state: dict) -> PatternSet:
        """The set whose ``vars()`` are ``state``."""
        patterns = cls.__new__(cls)
        vars(patterns).update(state)
        return patterns

    def _keys(self, windows: np.ndarray, at: int) -> np.ndarray:
        last = windows[:, at]
        return _block_keys(windows[:, at - 1], last) if self.block == 2 else _block_keys(last, last)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence: index of its first word, and the window's number."""
        ends = words.first[1:]
        first_end = words.first[:-1] + self.length - 1
        stretches = np.maximum(-(-(ends - first_end) // STRETCH), 0)
        at = ragged(np.zeros(len(stretches), np.int64), stretches) * STRETCH + np.repeat(first_end, stretches)
        stop = np.minimum(at + STRETCH, np.repeat(ends, stretches))
        hits = []
        while len(at):
            last = words.hash[at]
            keys = _block_keys(words.hash[at - 1], last) if self.block == 2 else _block_keys(last, last)
            shift = self.shifts[(keys >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)]
            still = shift == 0
            if still.any():
                low, high = np.searchsorted(self.keys, keys[still]), np.searchsorted(self.keys, keys[still], side="right")
                begin, window = np.repeat(at[still] - self.length + 1, high - low), ragged(low, high - low)
                same = (words.hash[begin[:, None] + np.arange(self.length)] == self.windows[window]).all(axis=1)
                hits.append((begin[same], window[same]))
            at = at + np.maximum(shift, 1)
            live = at < stop
            at, stop = at[live], stop[live]
        if not hits:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([h[0] for h in hits]), np.concatenate([h[1] for h in hits])


def pattern_sets(items: list[tuple[int, str]], window: int) -> list[PatternSet]:
    """Search tables for items given as ``(number, text)``, one for each window length."""
    found: dict[int, tuple[list[np.ndarray], list[np.ndarray]]] = {}
    for number, text in items:
        data = np.frombuffer(text.encode(), np.uint8)
        hashes = split_words(Texts(data, np.array([0, len(data)])), ALPHANUMERIC).hash
        if len(hashes):
            size = min(window, len(hashes))
            views = np.lib.stride_tricks.sliding_window_view(hashes, size)
            windows, owners = found.setdefault(size, ([], []))
            windows.append(views)
            owners.append(np.full(len(views), number))
    return [PatternSet(np.concatenate(w), np.concatenate(o)) for w, o in found.values()]


def _search(df: DataFrame, items: list[tuple[str | None, str]], window: int, keep_text: bool) -> DataFrame:
    """One pass: add the hits of these items to the ``hits`` bitmap and ``items`` list of each document."""
    names = sorted({name for name, _ in items if name is not None})
    numbers = {name: i for i, name in enumerate(names)} | {None: len(names)}
    tables = [vars(p) for p in pattern_sets([(numbers[name], text) for name, text in items], window)]
    broadcast = df.sparkSession.sparkContext.broadcast(tables)

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, end, texts in text_slices(batch.column(1)):
            part = batch.slice(row, end - row)
            words = split_words(texts, ALPHANUMERIC)
            edges = np.zeros(len(words.hash) + 1, np.int64)
            seen = [np.zeros((0, 2), np.int64)]
            for patterns in map(PatternSet.restored, broadcast.value):
                begin, which = patterns.find(words)
                np.add.at(edges, begin, 1)
                np.add.at(edges, begin + patterns.length, -1)
                doc = np.searchsorted(words.first, begin, side="right") - 1
                counts = np.diff(patterns.item_bounds)[which]
                owners = patterns.items[ragged(patterns.item_bounds[which], counts)]
                seen.append(np.unique(np.stack([np.repeat(doc, counts), owners], axis=1), axis=0))
            hit = np.cumsum(edges[:-1]) > 0
            bits = [np.packbits(hit[a:b]) if hit[a:b].any() else None for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)]
            old_bits, old_items = part.column(3).to_pylist(), part.column(4).to_pylist()
            merged = [b if o is None else np.frombuffer(o, np.uint8) if b is None else b | np.frombuffer(o, np.uint8)
                      for b, o in zip(bits, old_bits, strict=True)]
            for doc, owner in np.unique(np.concatenate(seen), axis=0).tolist():
                if owner < len(names):
                    old_items[doc].append(names[owner])
            n_hit = [0 if b is None else int(np.unpackbits(b).sum()) for b in merged]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1) if keep_text else pa.nulls(len(part), pa.string()), pa.array(words.counts),
                 pa.array([None if b is None else b.tobytes() for b in merged], pa.binary()),
                 pa.array(old_items, pa.list_(pa.string())), pa.array(n_hit, pa.int64())],
                names=["doc_id", "text", "n_words", "hits", "items", "n_hit"])

    return map_batches(df, work, "doc_id long, text string, n_words long, hits binary, items array<string>, n_hit long")


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str | None, str]]]:
    block, size = [], 0
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull())
    for row in rows.toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= block_chars:
            yield block
            block, size = [], 0
    yield block


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Words of each document that lie inside a benchmark window.

    Words are runs of ASCII letters (upper case as lower), digits and characters
    beyond ASCII.  An item of fewer than ``window`` words is one window.  Returns
    ``doc_id, n_words, n_hit, items`` with one row for each input row; ``items``
    lists the ids of the items found, each once, in text order.  Null and empty
    texts have no words; items without an id mark words but are not listed.
    """
    marked = docs.select(F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_words"),
                         F.lit(None).cast("binary").alias("hits"), F.array().cast("array<string>").alias("items"))
    blocks = _blocks(benchmark, block_chars)
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        marked = _search(marked, block, window, keep_text=following is not None)
        if following is not None:
            # Written after each block, so that a task never holds the tables of more than one.
            marked = stored(marked, "searched-block")
        block = following
    return marked.select("doc_id", "n_words", "n_hit", F.array_sort(F.array_distinct("items")).alias("items"))


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words", one_in: int = 20):
    """Whether at least one word in ``one_in`` lies in a benchmark window."""
    return (F.col(n_hit) > 0) & (F.col(n_hit) * one_in >= F.col(n_words))
