"""A compressed full-text index over numbered words, searched for many texts at once.

The index holds the Burrows-Wheeler transform of its texts in a wavelet matrix of packed bits.
Backward search puts words in front of a match; when a match can't grow, it loses words at its
end until it can. This gives, for every position of a text, the longest match that starts there.
"""

from __future__ import annotations

import numpy as np

#: Longest match that is told apart from longer ones.
DEPTH = 64


class Bits:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little")
        self.words = packed.view("<u8")
        ones = np.bitwise_count(self.words).astype(np.int32)
        self.before = np.concatenate(([0], np.cumsum(ones, dtype=np.int32)[:-1])).astype(np.int32)

    def rank(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class Wavelet:
    """Counts how often a symbol occurs before any position of a sequence."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for shift in reversed(range(max(size - 1, 1).bit_length())):
            ones = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        self.first = np.zeros(size, np.int64)
        self.first = self._follow(np.arange(size), np.zeros(size, np.int64))

    def _follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.rank(at)
            at = np.where(symbols >> shift & 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self._follow(symbols, at) - self.first[symbols]


def sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions of `symbols` ordered by the `DEPTH` symbols from there on, and the ranks of all
    positions by their first 1, 2, 4 ... symbols."""
    ranks, count = [symbols.astype(np.int32)], len(symbols)
    while True:
        width = 1 << len(ranks) - 1
        after = np.zeros(count, np.int64)
        after[:-width] = ranks[-1][width:] + 1
        key = ranks[-1] * np.int64(max(int(ranks[-1].max()), count) + 2) + after
        order = np.argsort(key)
        key = key[order]
        rank = np.empty(count, np.int32)
        rank[order] = np.cumsum(np.concatenate(([False], key[1:] != key[:-1])))
        if 2 * width == DEPTH or rank[order[-1]] == count - 1:
            return order, ranks
        ranks.append(rank)


class FMIndex:
    """Index over texts given as `symbols` from 1 on, each text followed by a 0.

    `weights` says how many times the text around each position counts.
    """

    def __init__(self, symbols: np.ndarray, weights: np.ndarray):
        order, ranks = sort_suffixes(symbols)
        size = int(symbols.max(initial=0)) + 1
        self.count = len(symbols)
        self.wavelet = Wavelet(symbols[order - 1], size)
        self.starts = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=size))))
        self.weight = np.concatenate(([0], np.cumsum(weights[order])))
        self.minima = self._shared_minima(order, ranks)

    def _shared_minima(self, order: np.ndarray, ranks: list[np.ndarray]) -> list[np.ndarray]:
        """How many symbols each suffix shares with the one before it in order, and the minima
        of 2, 4, 8 ... such neighbours from every place on."""
        a, b = order[1:].copy(), order[:-1].copy()
        shared = np.full(self.count + 1, -1, np.int8)
        shared[1:-1] = 0
        for power in reversed(range(len(ranks))):
            padded = np.append(ranks[power], np.full(DEPTH, -1, np.int32))
            same = (padded[a] == padded[b]) & (padded[a] >= 0)
            step = same * (1 << power)
            shared[1:-1] += step.astype(np.int8)
            a += step
            b += step
        minima = [shared]
        while 2 ** len(minima) <= len(shared):
            half = 2 ** (len(minima) - 1)
            minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
        return minima

    def _widen(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Shorten matches at their end as little as gives them more suffixes."""
        length = np.maximum(self.minima[0][low], self.minima[0][high])
        low, high = low.copy(), high.copy()
        for step in reversed(range(len(self.minima))):
            least, span = self.minima[step], 1 << step
            start = low - span + 1
            inside = start >= 0
            low -= np.where(inside & (least[np.where(inside, start, 0)] >= length), span, 0)
            inside = high + span <= self.count + 1
            high += np.where(inside & (least[np.where(inside, high, 0)] >= length), span, 0)
        return low, high, np.maximum(length, 0).astype(np.int64)

    def matches(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray, weight: int) -> np.ndarray:
        """For each position of `symbols` in the texts from `starts` to `ends`, the length of the
        longest match from there on that counts at least `weight` times in the index."""
        found = np.zeros(len(symbols), np.int8)
        at, first = ends.astype(np.int64), starts
        low, high, length = (np.full(len(at), v, np.int64) for v in (0, self.count, 0))
        while True:
            open_texts = at > first
            if not open_texts.all():
                at, first, low, high, length = (x[open_texts] for x in (at, first, low, high, length))
            if not len(at):
                return found
            symbol = symbols[at - 1]
            new_low, new_high = (self.starts[symbol] + self.wavelet.rank(symbol, x) for x in (low, high))
            grows = self.weight[new_high] - self.weight[new_low] >= weight
            stuck = ~grows & (length == 0)
            shorter = np.flatnonzero(~grows & ~stuck)
            low[grows], high[grows] = new_low[grows], new_high[grows]
            length[grows] += 1
            at -= grows | stuck
            found[at[grows]] = length[grows]
            if len(shorter):
                low[shorter], high[shorter], length[shorter] = self._widen(low[shorter], high[shorter])
