"""Array routines over the text of many documents at once: words, hashes and windows.

Texts are taken as the UTF-8 bytes of an Arrow column, half a megabyte at a time. Words are
separated by ASCII white space. Hashes are 64 bits wide; sums and products wrap around.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 500_000  # the arrays made from a slice take many times as much
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base."""
    global _powers
    if len(_powers) < n:
        _powers = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(max(n, 2 * len(_powers)), _BASE))])
    return _powers[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Texts:
    """Consecutive documents: rows ``first`` to ``first + len(ends)`` of a batch."""

    first: int
    data: np.ndarray  # bytes of all texts
    starts: np.ndarray
    ends: np.ndarray

    def words(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end, hash and document of every word."""
        data = LOWER[self.data] if lower else self.data
        inside = ~_WHITE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[self.starts] = edge[self.ends] = True
        before = np.concatenate([[False], inside[:-1]]) & ~edge[:-1]
        after = np.concatenate([inside[1:], [False]]) & ~edge[1:]
        starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
        docs = np.searchsorted(self.ends, starts, side="right")
        if not len(starts):
            return starts, ends, np.zeros(0, np.uint64), docs
        own = data[inside].astype(np.uint64) + np.uint64(1)
        lengths = ends - starts
        first = np.cumsum(lengths) - lengths
        own *= powers(int(lengths.max()))[np.arange(len(own)) - np.repeat(first, lengths)]
        return starts, ends, mix(np.add.reduceat(own, first)), docs


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column, NULL as empty, in slices of about ``most`` bytes."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        own = offsets[at:to + 1] - offsets[at]
        yield Texts(at, data[offsets[at]:offsets[to]], own[:-1], own[1:])
        at = to


def window_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive values, by doubling; ``len(values) - n + 1`` of them."""
    out, have, total = None, 0, values
    size = 1
    while True:
        if n & size:
            if out is None:
                out, have = total, size
            else:
                m = len(values) - have - size + 1
                out = mix(out[:m] * _BASE + total[have:have + m]) if m > 0 else np.zeros(0, np.uint64)
                have += size
        if size * 2 > n:
            return out[:max(0, len(values) - n + 1)]
        m = len(values) - 2 * size + 1
        total = mix(total[:m] * _BASE + total[size:size + m]) if m > 0 else np.zeros(0, np.uint64)
        size *= 2


def window_minima(values: np.ndarray, n: int) -> np.ndarray:
    """The smallest of every ``n`` consecutive values."""
    size = 1
    total = values
    while size * 2 <= n:
        total = np.minimum(total[:-size], total[size:]) if len(total) > size else total[:0]
        size *= 2
    rest = n - size
    return (np.minimum(total[:len(total) - rest], total[rest:]) if len(total) > rest else total[:0]) if rest else total


def _inverse_base() -> np.uint64:
    inverse = pow(int(_BASE), -1, 1 << 64)
    return np.uint64(inverse)


_inverses = np.ones(1, np.uint64)


def inverse_powers(n: int) -> np.ndarray:
    global _inverses
    if len(_inverses) < n:
        _inverses = np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(max(n, 2 * len(_inverses)), _inverse_base()))])
    return _inverses[:n]


class Hashed:
    """Hashes of any stretch of a sequence of values, from running sums."""

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64) + np.uint64(1)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(len(values)))])
        self.back = inverse_powers(len(values) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, n: int) -> np.ndarray:
        """Hash of every ``n`` consecutive values."""
        if len(self.sums) <= n:
            return np.zeros(0, np.uint64)
        return mix((self.sums[n:] - self.sums[:-n]) * self.back[:len(self.sums) - n])


def anchors(grams: np.ndarray, width: int, valid: np.ndarray) -> np.ndarray:
    """Positions that stand for the windows over ``width`` consecutive grams.

    A window is represented by its smallest gram, the first of equals, so equal windows have their
    anchor at the same place. Only windows whose start is ``valid`` count.
    """
    keys = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    least = window_minima(keys, width)
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)[np.flatnonzero(valid[:len(least)])]
    return np.unique(chosen[np.concatenate([[True], chosen[1:] != chosen[:-1]])]) if len(chosen) else chosen
