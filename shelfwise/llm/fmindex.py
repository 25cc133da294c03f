"""A searchable index over one shard of numbered words: where does a phrase occur?"""

from __future__ import annotations

import numpy as np

#: Every how many places the index keeps the place of a suffix.
SAMPLE = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order; a suffix ends at its first 0, and of equal ones the earlier comes first.

    Suffixes are sorted by their first symbol, then those still tied by 2, 4, 8 ... symbols. ``symbols`` ends with a 0.
    """
    stops = symbols == 0
    key = np.where(stops, np.cumsum(stops), symbols.astype(np.int64) + stops.sum())
    order = np.argsort(key, kind="stable")
    tied = np.arange(len(order))
    rank = np.zeros(len(order), np.int64)
    reach, key = 1, key[order]
    while len(tied):
        new = np.concatenate([[True], key[1:] != key[:-1]])
        group = np.cumsum(new) - 1
        rank[order[tied]] = tied[new][group]
        tied = tied[np.bincount(group)[group] > 1]
        at = order[tied]
        key = rank[at] * len(order) + rank[np.minimum(at + reach, len(order) - 1)]
        sorting = np.argsort(key, kind="stable")
        order[tied], key = at[sorting], key[sorting]
        reach *= 2
    return order


class PhraseIndex:
    """Symbols before each sorted suffix in a wavelet tree, with sampled places of suffixes.

    The tree splits the symbols by one bit a level, zeros first, and counts the ones up to each place, so
    the rank of any symbol takes one look a level.
    """

    def __init__(self, symbols: np.ndarray, highest: int):
        order = suffix_order(symbols)
        previous = symbols[order - 1]
        counts = np.bincount(symbols, minlength=highest + 1)
        self.size = len(symbols)
        self.levels = []
        for bit in range(max(1, int(highest).bit_length()) - 1, -1, -1):
            ones = (previous >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]), len(ones) - int(ones.sum())))
            previous = np.concatenate([previous[~ones], previous[ones]])
        self.base = np.zeros(highest + 1, np.int64)
        first = np.cumsum(counts) - counts
        self.base = first - self._descend(np.arange(highest + 1), np.zeros(highest + 1, np.int64))
        kept = (order % SAMPLE == 0) | (symbols[order - 1] == 0)
        self.sampled, self.places = np.flatnonzero(kept), order[kept]

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for bit, ones, zeros in self.levels:
            row = np.where(symbol >> bit & 1, zeros + ones[row], row - ones[row])
        return row

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backward search of all rows of ``phrases`` at once: which were found, and their first and last row (exclusive)."""
        found = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for k in range(phrases.shape[1] - 1, -1, -1):
            symbol = phrases[found, k]
            low, high = (self.base[symbol] + self._descend(symbol, row) for row in (low, high))
            some = low < high
            found, low, high = found[some], low[some], high[some]
        return found, low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The place of each sorted suffix: step to the suffix before it until one has its place sampled."""
        places, steps = np.zeros(len(rows), np.int64), 0
        open_, row = np.arange(len(rows)), rows
        while len(open_):
            at = np.minimum(np.searchsorted(self.sampled, row), len(self.sampled) - 1)
            known = self.sampled[at] == row
            places[open_[known]] = self.places[at[known]] + steps
            open_, row = open_[~known], row[~known]
            symbol = np.zeros(len(row), np.int64)
            for bit, ones, zeros in self.levels:
                one = ones[row + 1] > ones[row]
                symbol |= one.astype(np.int64) << bit
                row = np.where(one, zeros + ones[row], row - ones[row])
            row = self.base[symbol] + row
            steps += 1
        return places
