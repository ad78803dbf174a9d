"""An FM-index over numbered words: finds every place of many phrases at once, built with numpy.

The suffixes of the indexed runs are sorted. For each, the word before it is kept in a wavelet tree,
which counts a word among the first rows in a few steps. A phrase is searched from its last word to
its first; each step narrows the rows whose suffixes start with what was read. Places are kept for
every sixteenth word only; the others are reached by steps back from there.
"""

from __future__ import annotations

import numpy as np

_EVERY = 16


class _Bits:
    """Packed bits that can be counted up to any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.packed = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.packed), dtype=np.int64)])

    def ones(self, end: np.ndarray) -> np.ndarray:
        """Set bits before each position."""
        part = self.packed[end >> 6] & ((np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[end >> 6] + np.bitwise_count(part)

    def at(self, place: np.ndarray) -> np.ndarray:
        return (self.packed[place >> 6] >> (place & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)


def _suffix_ranks(words: np.ndarray) -> np.ndarray:
    """Rank of each suffix, by doubling the length compared; only suffixes still tied are sorted again."""
    order = np.argsort(words, kind="stable")
    fresh = np.concatenate([[True], np.diff(words[order]) != 0])[: len(words)]
    rank = np.empty(len(words), np.int64)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(len(words)), 0))
    tied = order[~(fresh & np.append(fresh[1:], True))]
    length = 1
    while len(tied):
        # Tied suffixes are longer than what was compared, as the ends of runs are all unlike.
        old, ahead = rank[tied], rank[tied + length]
        by = np.lexsort((ahead, old))
        tied, old, ahead = tied[by], old[by], ahead[by]
        at = np.arange(len(tied))
        group = np.concatenate([[True], np.diff(old) != 0])
        fresh = group | np.concatenate([[True], np.diff(ahead) != 0])
        rank[tied] = old + np.maximum.accumulate(np.where(fresh, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        length *= 2
    return rank


class PhraseIndex:
    """Index of runs of words; words are numbers from 1 to ``largest``, and a 0 ends each run."""

    def __init__(self, words: np.ndarray, largest: int):
        words = words.astype(np.int64)
        self.size = len(words)
        ends = words == 0
        rank = _suffix_ranks(np.where(ends, np.cumsum(ends) - ends.sum() - 1, words))
        suffixes = np.empty(len(words), np.int64)
        suffixes[rank] = np.arange(len(words))
        before = words[suffixes - 1]
        self.first = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=largest + 1))])
        known = (before == 0) | (suffixes % _EVERY == 0)
        self.known, self.places = _Bits(known), suffixes[known]
        self.tree = []
        for level in reversed(range(int(largest).bit_length())):
            bits = before >> level & 1 == 1
            self.tree.append((level, _Bits(bits), len(bits) - int(bits.sum())))
            before = np.concatenate([before[~bits], before[bits]])

    def _back(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Row, among the suffixes that start with ``word``, that ``row`` leads to when it stands before."""
        start = np.zeros(len(row), np.int64)
        for level, bits, zeros in self.tree:
            one = word >> level & 1 == 1
            set_row, set_start = bits.ones(row), bits.ones(start)
            row = np.where(one, zeros + set_row, row - set_row)
            start = np.where(one, zeros + set_start, start - set_start)
        return self.first[word] + row - start

    def _word_before(self, row: np.ndarray) -> np.ndarray:
        word = np.zeros(len(row), np.int64)
        for level, bits, zeros in self.tree:
            one, ones = bits.at(row), bits.ones(row)
            word |= one << level
            row = np.where(one == 1, zeros + ones, row - ones)
        return word

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every occurrence of every phrase: its row in ``phrases``, and where it starts.

        A phrase is a row of word numbers; shorter ones are filled up with 0 in front.
        """
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for column in reversed(range(phrases.shape[1])):
            word = phrases[:, column].astype(np.int64)
            on = np.flatnonzero((word > 0) & (low < high))
            low[on], high[on] = self._back(word[on], low[on]), self._back(word[on], high[on])
        count = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), count)
        row = np.arange(len(phrase)) + np.repeat(low - np.cumsum(count) + count, count)
        place, steps, left = np.zeros(len(row), np.int64), 0, np.arange(len(row))
        while len(left):
            found = self.known.at(row[left]) == 1
            done, left = left[found], left[~found]
            place[done] = self.places[self.known.ones(row[done])] + steps
            row[left] = self._back(self._word_before(row[left]), row[left])
            steps += 1
        return phrase, place
