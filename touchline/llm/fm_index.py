"""An FM-index over sequences of words: a wavelet matrix of the Burrows-Wheeler transform, searched backwards."""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in sorted order (prefix doubling). The last symbol must be the only smallest one."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    reach, n = 1, len(symbols)
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - reach)] = rank[reach:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.zeros(n, np.int64)
        new[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        rank, reach = new, 2 * reach
        if not n or rank[order[-1]] == n - 1:
            return order


class FMIndex:
    """Counts occurrences of word sequences; symbols are small positive numbers and 0 ends the text.

    Each level of the wavelet matrix keeps one bit a symbol, in 64-bit words, and one
    running count for each of these words.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0)
        order = suffix_order(text)
        last = text[order - 1]
        self.size = len(text)
        self._levels = []
        top = int(text.max()).bit_length()
        for bit in range(top - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            words = np.append(packed, np.zeros(-len(packed) % 8 + 8, np.uint8)).view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(words), dtype=np.int64))
            self._levels.append((bit, words, before, len(last) - int(ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        every = np.arange(int(text.max()) + 1)
        smaller = np.append(0, np.cumsum(np.bincount(text, minlength=len(every))))[:-1]
        self._base = np.zeros(len(every), np.int64)
        self._base = smaller - self.extend(every, np.zeros(len(every), np.int64))

    def extend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Ends of the intervals of sequences once ``symbol`` is put before them, for arrays of both."""
        at = place
        for bit, words, before, zeros in self._levels:
            word = at >> 6
            ones = before[word] + np.bitwise_count(words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where(symbol >> bit & 1, zeros + ones, at - ones)
        return self._base[symbol] + at


def repeated_windows(index: FMIndex, text: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows of ``length`` words that the index holds at least twice: ``(passage, first start, last start)``.

    Passage k covers the windows of ``text`` that start from ``first[k]`` to ``last[k]``. All passages are searched side by
    side, each from its end: the match grows backwards while it occurs twice, and every window inside it is repeated.
    """
    lane = np.arange(len(first))
    start = last.copy()  # the latest window not yet decided
    at = start + length - 1
    low, high = np.zeros(len(lane), np.int64), np.full(len(lane), index.size)
    runs = []
    while len(lane):
        symbol = text[at]
        new_low, new_high = index.extend(symbol, low), index.extend(symbol, high)
        grows = new_high - new_low >= 2
        ended = ~grows | (at == first[lane])
        at = at - grows  # now the word before the match
        low, high = new_low, new_high
        if ended.any():
            found = ended & (at < start)
            runs.append((lane[found], at[found] + 1, start[found]))
            start = np.where(ended, np.where(found, at, start - 1), start)
            at = np.where(ended, start + length - 1, at)
            low, high = np.where(ended, 0, low), np.where(ended, index.size, high)
            left = start >= first[lane]
            lane, start, at, low, high = lane[left], start[left], at[left], low[left], high[left]
    return tuple(np.concatenate(c) for c in zip(*runs, strict=True)) if runs else (np.zeros(0, np.int64),) * 3
