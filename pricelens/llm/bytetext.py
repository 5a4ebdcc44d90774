"""Array operations on the bytes of many texts at once.

Texts arrive in Arrow batches, whose text column is one run of bytes with offsets.
These helpers cut a batch into slices of a megabyte and work on all bytes of a
slice with numpy, so that per-word work costs nanoseconds and memory stays bounded.
A text longer than the slice size forms a slice of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
# For work that holds tens of numbers for each byte: its arrays then take megabytes, not tens of them.
SMALL_SLICE_BYTES = 1 << 18

# Word separators: the space and the characters 9 to 13.
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, np.ndarray] = {}
_BYTE_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUE = _BYTE_VALUE[LOWER]


class Texts(NamedTuple):
    """Some consecutive texts of a batch: their bytes and where each begins; ``first`` is the row of the first."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice in order: where each begins and ends, its text and its 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def returns_memory(run: Callable) -> Callable:
    """A function for ``mapInArrow`` that ends by returning freed memory to the system.

    Spark keeps Python workers for later tasks, and what they hold meanwhile adds up.
    """
    @wraps(run)
    def returning(batches):
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # where the C library has it
            trim(0)

    return returning


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a string column into slices of about ``limit`` bytes; NULL counts as empty text."""
    if column.null_count:
        column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Texts(at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at])
        at = to


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; a bijection."""
    h = h ^ (h >> np.uint64(31))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(32)
    return h


def _powers(base: int, n: int) -> np.ndarray:
    found = _POWERS.get(base)
    if found is None or len(found) < n:
        found = np.full(n + (n >> 3), base, np.uint64)
        found[0] = 1
        np.multiply.accumulate(found, out=found)
        _POWERS[base] = found
    return found[:n]


class Hasher:
    """Hashes of any stretches of a slice in constant time each, from running sums."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = (_LOWER_VALUE if lower else _BYTE_VALUE)[data]
        values *= _powers(_BASE, max(1, len(data)))[: len(data)]
        np.cumsum(values, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from ``start`` to ``end``, equal for equal bytes wherever they stand."""
        inverse = _powers(pow(_BASE, -1, 1 << 64), len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * inverse[start] + (end - start).astype(np.uint64))

    def every(self, width: int) -> np.ndarray:
        """Hash of the ``width`` bytes from each position."""
        n = len(self.sums) - width
        inverse = _powers(pow(_BASE, -1, 1 << 64), len(self.sums))
        return mix((self.sums[width:] - self.sums[:-width]) * inverse[:n])


def words(texts: Texts) -> Words:
    """Words of the texts with the letters A-Z in lower case."""
    inside = ~SPACE[texts.data]
    edge = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    before = np.empty(len(inside), bool)
    before[1:] = inside[:-1]
    before[edge] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty(len(inside), bool)
    after[:-1] = inside[1:]
    after[texts.offsets[1:][np.diff(texts.offsets) > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    text = np.searchsorted(texts.offsets, start, "right") - 1
    return Words(start, end, text, Hasher(texts.data, lower=True).of(start, end))
