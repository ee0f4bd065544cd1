"""Vectorised word and n-gram hashes over Arrow text columns, for use inside tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# An odd base, so that its powers can be divided out again modulo 2^64.
BASE = 0x9E3779B97F4A7C15
SEGMENT = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE^i and its inverse for i < n, modulo 2^64."""
    up, down = np.full(n, BASE, np.uint64), np.full(n, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the n + 1 offsets of its rows; nulls are empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all rows, and the n + 1 offsets of the rows among them.

    Works on segments of about a megabyte that end between words, so memory stays
    small whatever the length of a text; only one longer word makes a longer segment.
    """
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    low, end = int(offsets[0]), int(offsets[-1])
    while low < end:
        high = min(low + SEGMENT, end)
        while high < end and not SPACE[data[high]]:
            gap = np.flatnonzero(SPACE[data[high : high + SEGMENT]])
            high = high + int(gap[0]) if len(gap) else min(high + SEGMENT, end)
        part = data[low:high]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~SPACE[part]
        fresh = np.zeros(len(part) + 1, bool)  # a row begins here
        rows = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high, "right")]
        fresh[rows - low] = True
        first = np.flatnonzero(inside[1:-1] & (~inside[:-2] | fresh[:-1]))
        last = np.flatnonzero(inside[1:-1] & (~inside[2:] | fresh[1:]))
        size = SEGMENT * -(-len(part) // SEGMENT)
        up, down = _powers(size)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[: len(part)], out=sums[1:])
        hashes.append(mix((sums[last + 1] - sums[first]) * down[first]))
        starts.append(first + low)
        low = high
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the windows of n consecutive words."""
    if len(hashes) < n:
        return hashes[:0]
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        total = total * np.uint64(BASE) + hashes[i : len(hashes) - n + 1 + i]
    return mix(total)
