"""Word splitting and word hashes over whole Arrow columns of text.

Every function works on the UTF-8 bytes of many texts at once. Both kinds of words used here end
at ASCII characters only, so cutting bytes and cutting characters give the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# bytes that belong to a word: all but white space, or ASCII letters and digits and all above ASCII
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# text that is worked on at once: arrays of eight bytes per byte of it are held several times over
SLICE_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """Words of several texts: ``first[i]`` to ``first[i + 1]`` are those of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and where each begins; a null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None or not data.size:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``most`` bytes of text; one longer text is a run."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(sizes, (sizes[i - 1] if i else 0) + most, "right")))
        yield batch.slice(i, j - i)
        i = j


def lower(data: np.ndarray) -> np.ndarray:
    """Lower-case A to Z and nothing else."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def split(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = SPACED) -> Words:
    """Find the words of every text."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64))
    inside = kind[data]
    before, after = np.zeros_like(inside), np.zeros_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return Words(data, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))


def _power(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, m in enumerate((MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64))):
            _powers[i] = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, m, np.uint64)]))
    return _powers


def running_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which any span down the first axis can be hashed, and factors to multiply with.

    The hash of bytes i to j is ``mix((sums[j] - sums[i]) * factors[i])``: a polynomial in the bytes.
    """
    up, down = _power(max(len(data) + 1, SLICE_BYTES))
    sums = np.zeros((len(data) + 1, *data.shape[1:]), np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)].reshape(-1, *[1] * (data.ndim - 1)), axis=0, out=sums[1:])
    return sums, down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of a hash, in place."""
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span of bytes; equal spans have equal hashes. Works in runs of spans."""
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(starts, starts[i] + SLICE_BYTES)))
        low = int(starts[i])
        sums, factors = running_sums(data[low : int(ends[i:j].max())])
        out[i:j] = mix((sums[ends[i:j] - low] - sums[starts[i:j] - low]) * factors[starts[i:j] - low])
        i = j
    return out


def take(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans as an Arrow column of binary values."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    where = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[where]))]
    )
