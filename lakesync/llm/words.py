"""Words and word windows of UTF-8 texts as numpy arrays, for code that runs inside Spark tasks.

A word is a run of bytes other than ASCII white space (space, tab, line feed, vertical tab, form
feed, carriage return); every other character, other Unicode blanks included, belongs to a word.
Words are named by 64-bit hashes that do not depend on the process, the machine or the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Odd 64-bit constants with well-spread bits.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(9)], np.uint64)
_LONG_WORD = 64


@dataclass
class Words:
    """Words of consecutive texts: ``bounds[d]:bounds[d + 1]`` are the words of text ``d``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * _SPREAD
    x = (x ^ (x >> np.uint64(32))) * _SPREAD
    return x ^ (x >> np.uint64(32))


def text_slices(column: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of texts into runs of rows of about ``max_bytes``; a longer text is alone.

    Yields the first row, the bytes and the row offsets into them. Nulls count as empty texts.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        end = min(end, len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Find and hash the words of texts; ``fold_case`` lower-cases A-Z first."""
    if fold_case:
        data = LOWER[data]
    solid = ~SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads], last[tails] = solid[heads], solid[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), _hash_words(data, starts, ends))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", buffer=padded, strides=(1,))
    size = ends - starts
    hashes = size.astype(np.uint64) * _STEP
    at = np.arange(len(starts))
    for done in range(0, _LONG_WORD, 8):
        at = at[size[at] > done]
        if not len(at):
            break
        part = eight[starts[at] + done] & _KEEP[np.minimum(size[at] - done, 8)]
        hashes[at] = mix(hashes[at] + part * _STEP + _STEP)
    for k in np.flatnonzero(size > _LONG_WORD):
        hashes[k] = xxhash.xxh3_64_intdigest(data[starts[k] : ends[k]].tobytes())
    return hashes


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words, across text borders too."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(count, np.uint64(size))
    for k in range(size):
        out = out * _STEP + hashes[k : k + count]
    return mix(out)


def within_text(bounds: np.ndarray, size: int) -> np.ndarray:
    """Which word positions start a run of ``size`` words of one text."""
    inside = np.ones(int(bounds[-1]), bool)
    for k in range(1, size):
        cut = bounds[1:] - k
        inside[cut[cut >= bounds[:-1]]] = False
    return inside[: max(0, len(inside) - size + 1)]
