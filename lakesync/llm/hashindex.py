"""A minimal perfect hash over 64-bit keys, built and read with numpy.

Keys are thrown into a bit array; those alone in their cell are placed, the others go to the next,
smaller array. The number of set bits before a key's cell is its index, so n keys get the indexes 0
to n - 1 with no gap.
"""

from __future__ import annotations

import numpy as np

from lakesync.llm.words import mix

_ROOM = 2
_LEVELS = 64


class PerfectHash:
    """Index of each of a fixed set of keys; other keys get any index or -1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = []
        before = 0
        for bits in levels:
            self.ranks.append(before + np.cumsum(bits, dtype=np.int64) - 1)
            before += int(bits.sum())

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Index distinct keys; repeated keys fail."""
        levels = []
        while len(keys):
            if len(levels) == _LEVELS:
                raise ValueError("keys must be distinct")
            cells = _cells(keys, len(levels), _ROOM * len(keys))
            count = np.bincount(cells, minlength=_ROOM * len(keys))
            levels.append(count == 1)
            keys = keys[count[cells] > 1]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            cells = _cells(keys[left], level, len(bits))
            placed = bits[cells]
            found[left[placed]] = ranks[cells[placed]]
            left = left[~placed]
        return found

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.levels), *map(len, self.levels)], "<i8").tobytes()
        return sizes + b"".join(np.packbits(bits).tobytes() for bits in self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        count = int(np.frombuffer(data, "<i8", 1)[0])
        at, levels = 8 * (count + 1), []
        for size in np.frombuffer(data, "<i8", count, 8).tolist():
            packed = np.frombuffer(data, np.uint8, -(-size // 8), at)
            levels.append(np.unpackbits(packed, count=size).astype(bool))
            at += len(packed)
        return cls(levels)


def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)
