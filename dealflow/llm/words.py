"""Words of many texts as arrays: split, hash and join whole columns without a loop over words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from dealflow.llm.common import text_bytes
from dealflow.llm.substrings import spread

SPACE = np.zeros(256, bool)
SPACE[[0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20]] = True
LONG_WORD = 64
MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class Words:
    """The words (runs without ASCII white space) of a column of texts.

    `data` holds them one after another without the white space; word i is
    `data[ends[i]:ends[i + 1]]`, and text j has the words from `bounds[j]` to `bounds[j + 1]`.
    A null text has none.
    """

    def __init__(self, texts: pa.Array):
        data, edges = text_bytes(texts)
        inside = ~SPACE[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        starts = edges[:-1][np.diff(edges) > 0]
        first[starts] = inside[starts]
        heads = np.flatnonzero(first)
        self.bounds = np.searchsorted(heads, edges)
        self.data = data[inside]
        self.ends = np.append((np.cumsum(inside) - 1)[heads], len(self.data))

    def array(self) -> pa.Array:
        """The words as an Arrow column."""
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.ends) - 1, [None, pa.py_buffer(self.ends), pa.py_buffer(self.data)]
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        lengths = np.diff(self.ends)
        hashes = lengths.astype(np.uint64)
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
        active = np.flatnonzero(lengths <= LONG_WORD)
        for depth in range(0, LONG_WORD, 8):
            active = active[lengths[active] > depth]
            if not len(active):
                break
            digit = eights[self.ends[active] + depth].view("<u8").ravel()
            spare = np.maximum(depth + 8 - lengths[active], 0).astype(np.uint64) * np.uint64(8)
            hashes[active] = mixed(hashes[active] ^ (digit << spare))
        for i in np.flatnonzero(lengths > LONG_WORD):
            hashes[i] = xxhash.xxh3_64_intdigest(self.data[self.ends[i] : self.ends[i + 1]])
        return hashes


    def slices(self, first: np.ndarray, count: np.ndarray) -> pa.Array:
        """Runs of `count` words from word `first` on, joined by one space each."""
        words = len(self.ends) - 1
        spaced = np.full(len(self.data) + words, 0x20, np.uint8)
        spaced[np.arange(len(self.data)) + np.repeat(np.arange(words), np.diff(self.ends))] = self.data
        edges = self.ends + np.arange(words + 1)
        sizes = np.where(count > 0, edges[first + count] - edges[first] - 1, 0)
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        letters = spaced[spread(edges[first], sizes)]
        return pa.Array.from_buffers(
            pa.large_string(), len(sizes), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]
        )

    def only(self, keep: np.ndarray) -> Words:
        """The same texts with just the words that `keep` marks."""
        out = object.__new__(Words)
        sizes = np.diff(self.ends)
        out.data = self.data[np.repeat(keep, sizes)]
        out.ends = np.concatenate(([0], np.cumsum(sizes[keep])))
        out.bounds = np.concatenate(([0], np.cumsum(keep)))[self.bounds]
        return out

    def joined(self) -> pa.Array:
        """Every text's words, joined by one space each."""
        return self.slices(self.bounds[:-1], np.diff(self.bounds))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * MULTIPLIER
    return values ^ (values >> np.uint64(29))
