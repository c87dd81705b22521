"""Counts of hashed byte n-grams."""

from __future__ import annotations

import numpy as np


def buckets(data: np.ndarray, offsets: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket (0 to ``2 ** bits - 1``) of every n-gram of ``size`` bytes.

    Texts shorter than that have none, and no n-gram spans two texts.
    """
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h *= np.uint64(0x9E3779B97F4A7C15)
        h += data[i : n + i]
        h += np.uint64(1)
    inside = text[:n] == text[size - 1 :]
    h *= np.uint64(0xD6E8FEB86659FD93)
    return text[:n][inside], (h >> np.uint64(64 - bits)).astype(np.int64)[inside]
