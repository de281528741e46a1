"""A compressed full-text index over word ids: Burrows-Wheeler transform in a wavelet matrix."""

from __future__ import annotations

import numpy as np

_ONE, _SIX, _MASK = np.uint64(1), np.uint64(6), np.uint64(63)


class BitRanks:
    """Packed bits that count the ones before any position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)[:-1]]).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        inside = self.words[word] & ((_ONE << (at.astype(np.uint64) & _MASK)) - _ONE)
        return self.before[word] + np.bitwise_count(inside)


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` ordered by at least ``depth`` symbols, by prefix doubling."""
    rank, size = text.astype(np.int64), 1
    order = np.argsort(rank, kind="stable")
    while size < depth:
        follow = np.zeros(len(rank), np.int64)
        follow[:-size] = rank[size:] + 1
        key = rank * (int(rank.max()) + 2) + follow
        order = np.argsort(key, kind="stable")
        step = key[order[1:]] != key[order[:-1]]
        rank = np.empty(len(key), np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(step)])
        size *= 2
    return order


class FMIndex:
    """Backward search for patterns of at most ``depth`` symbols in ``text`` (ids from 0)."""

    def __init__(self, text: np.ndarray, depth: int):
        self.order = suffix_order(text, depth)
        last = text[self.order - 1]
        counts = np.bincount(text)
        self.first = np.cumsum(counts) - counts
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            bits = (last >> bit) & 1
            self.levels.append((bit, BitRanks(bits), int(len(bits) - bits.sum())))
            last = np.concatenate([last[bits == 0], last[bits == 1]])
        symbols = np.arange(len(counts))
        self.base = self._down(symbols, np.zeros(len(counts), np.int64))

    def _down(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ranks, zeros in self.levels:
            ones = ranks.ones(at)
            at = np.where((symbols >> bit) & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns that put one symbol before those of ``low`` to ``high``."""
        start = self.first[symbols] - self.base[symbols]
        return start + self._down(symbols, low), start + self._down(symbols, high)
