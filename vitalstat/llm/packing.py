"""Compact binary columns for large sets of 64-bit integers.

Hashes that travel through a shuffle one per row cost more in row overhead than in content.
These helpers keep many of them in one binary value, each in as few whole bytes as needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np


def pack(values: np.ndarray) -> bytes:
    """Unsigned 64-bit integers, all stored in the byte width that the largest one needs."""
    width = (int(values.max()).bit_length() + 7) // 8 if len(values) else 0
    narrow = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    return bytes([width]) + len(values).to_bytes(8, "little") + narrow.tobytes()


def unpack(data: bytes) -> np.ndarray:
    width, count = data[0], int.from_bytes(data[1:9], "little")
    wide = np.zeros((count, 8), np.uint8)
    wide[:, :width] = np.frombuffer(data, np.uint8, offset=9).reshape(count, width)
    return wide.view("<u8").reshape(-1).astype(np.uint64, copy=False)


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending unsigned integers, stored as the first one and the steps between them."""
    return values[:1].astype("<u8").tobytes() + pack(np.diff(values))


def unpack_sorted(data: bytes) -> np.ndarray:
    first = np.frombuffer(data, "<u8", count=1).astype(np.uint64)
    return np.cumsum(np.concatenate([first, unpack(data[8:])]), dtype=np.uint64)


def ranges(values: np.ndarray, bits: int, count: int) -> Iterator[tuple[int, slice]]:
    """Cut ascending ``bits``-bit integers into ``count`` equal value ranges; skip empty ones."""
    bounds = np.array([(i << bits) // count for i in range(1, count)], np.uint64)
    cuts = [0, *np.searchsorted(values, bounds).tolist(), len(values)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            yield i, slice(a, b)


def joined(parts: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *parts])


def contains(ordered: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value is in an ascending array, and where."""
    if not len(ordered):
        return np.zeros(len(values), bool), np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return ordered[at] == values, at
