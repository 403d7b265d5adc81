"""Fast byte-level BPE encoding: every distinct piece of text is encoded once per worker.

The tokenizer's own splitting starts a new piece at any space before a visible
character and at any punctuation after a letter, so a text can be cut there and
its ids are the ids of the pieces in order.  Pieces repeat heavily, which saves
most calls to the tokenizer.
"""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from .words import Texts, ragged, span_hashes

MAX_CACHED_PIECES = 2_000_000

# Slots of the table that finds pieces by hash, a power of two; it grows to at least two for each piece.
MIN_SLOTS = 1 << 20

# First bytes of characters that are certainly not white space.
_VISIBLE = np.zeros(256, bool)
_VISIBLE[33:127] = _VISIBLE[0xC3:0xE1] = _VISIBLE[0xE4:0xF5] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[33:48] = _PUNCTUATION[58:65] = _PUNCTUATION[91:97] = _PUNCTUATION[123:127] = True


class PieceEncoder:
    """Token ids of texts, with a bounded cache of pieces found by hash."""

    def __init__(self, tokenizer_file: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._clear()

    def _clear(self) -> None:
        # Piece 0 stands for a free slot.
        self.keys = np.zeros(1, np.uint64)
        self.starts = self.lengths = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)
        self.slots = np.zeros(MIN_SLOTS, np.int32)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's piece, 0 for one that is not known."""
        mask = len(self.slots) - 1
        slot = (keys & np.uint64(mask)).astype(np.int64)
        found = self.slots[slot]
        # A key whose slot was taken lies in the next free one.
        at = np.flatnonzero((found > 0) & (self.keys[found] != keys))
        while len(at):
            slot[at] = (slot[at] + 1) & mask
            found[at] = self.slots[slot[at]]
            at = at[(found[at] > 0) & (self.keys[found[at]] != keys[at])]
        return found

    def _place(self, first: int) -> None:
        """Give the pieces from number ``first`` on a slot each."""
        if 2 * len(self.keys) > len(self.slots):
            self.slots = np.zeros(1 << (4 * len(self.keys)).bit_length(), np.int32)
            first = 1
        mask = len(self.slots) - 1
        piece = np.arange(first, len(self.keys), dtype=np.int32)
        slot = (self.keys[first:] & np.uint64(mask)).astype(np.int64)
        while len(piece):
            free = self.slots[slot] == 0
            self.slots[slot[free]] = piece[free]
            left = self.slots[slot] != piece
            piece, slot = piece[left], (slot[left] + 1) & mask

    def _learn(self, texts: Texts, start: np.ndarray, end: np.ndarray, keys: np.ndarray) -> None:
        raw = texts.data.tobytes()
        pieces = [raw[a:b].decode("utf-8", "replace") for a, b in zip(start.tolist(), end.tolist(), strict=True)]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))
        first = len(self.keys)
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.keys = np.append(self.keys, keys)
        self.ids = np.append(self.ids, ids)
        self._place(first)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the bounds of each text's ids among them."""
        if not len(texts.data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        cut = np.zeros(len(texts.data), bool)
        cut[:-1] = (texts.data[:-1] == 32) & _VISIBLE[texts.data[1:]]
        cut[1:] |= _LETTER[texts.data[:-1]] & _PUNCTUATION[texts.data[1:]]
        raw = texts.data.tobytes()
        for token in self.special:
            if token in raw:
                # A special token's string is one token, and white space before it one piece.
                for found in re.finditer(rb"(?<!\s)\s*+" + re.escape(token), raw):
                    cut[found.start() + 1:found.end()] = False
        edges = texts.bounds[:-1]
        cut[edges[edges < len(cut)]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(cut))
        keys = span_hashes(texts, start, end, fold_case=False)
        found = self._find(keys)
        new = np.flatnonzero(found == 0)
        if len(new):
            if len(self.keys) > MAX_CACHED_PIECES:
                self._clear()
                new = np.arange(len(keys))
            unknown, sample = np.unique(keys[new], return_index=True)
            self._learn(texts, start[new[sample]], end[new[sample]], unknown)
            found[new] = self._find(keys[new])
        lengths = self.lengths[found]
        ids = self.ids[ragged(self.starts[found], lengths)]
        sums = np.append(0, np.cumsum(lengths))
        return ids, sums[np.searchsorted(start, texts.bounds)]


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(tokenizer_file: str) -> PieceEncoder:
    """The worker's encoder of a tokenizer file, kept between tasks."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = PieceEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


def default_tokenizer_file() -> str:
    """``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
