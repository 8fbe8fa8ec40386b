"""Whole text columns as flat byte arrays: runs of bytes, their hashes and sums per text.

Every operator here sees a slice of an Arrow column as one UTF-8 byte array with text
offsets, so that NumPy works on all texts at once. A null text counts as empty. A
slice holds whole texts only, and no more than ``SLICE_BYTES`` unless one text is longer.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_FACTOR = 0x9E3779B97F4A7C15 | 1
_UNFACTOR = pow(_FACTOR, -1, 1 << 64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry mask of the bytes in the inclusive ``ranges``."""
    mask = np.zeros(256, bool)
    for first, last in ranges:
        mask[first : last + 1] = True
    return mask


BLANK = byte_set((0x09, 0x0D), (0x20, 0x20))
LETTER = byte_set((0x41, 0x5A), (0x61, 0x7A))
#: ASCII punctuation but for the apostrophe, which tokenizers join with letters.
PUNCTUATION = byte_set((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


EXACT = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
#: As EXACT, with A-Z hashed as a-z.
FOLDED = EXACT.copy()
FOLDED[0x41:0x5B] = EXACT[0x61:0x7B]

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, factor in enumerate((_FACTOR, _UNFACTOR)):
            steps = np.full(n, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offset of each text plus the end."""
    column = texts.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def release() -> None:
    """Hand freed memory back to the system, where the C library can do so.

    Python workers outlive their tasks; what they hold on to counts against the executor.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``flat`` for consecutive groups of whole texts of about ``most`` bytes."""
    data, at = flat(texts)
    first, n = 0, len(at) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last
    release()


def runs(inside: np.ndarray, at: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true bytes within each text: starts, ends, and each text's first run.

    ``cuts`` marks further bytes at which a new run begins.
    """
    breaks = np.zeros(len(inside) + 1, bool)
    breaks[at] = True
    if cuts is not None:
        breaks[:-1] |= cuts
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | breaks[1:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:] | breaks[1:-1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, at)


def hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray = EXACT) -> np.ndarray:
    """A 64-bit rolling hash of the bytes of each run; equal runs have equal hashes.

    ``table`` gives each byte's value. Prefix sums of ``value * factor ** position`` give
    any run's hash from two of them, so the cost does not depend on the runs' lengths.
    """
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def windows(words: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all windows of ``n`` consecutive words of one owner."""
    count = max(0, len(words) - n + 1)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(_FACTOR) + words[k : k + count]
    valid = np.flatnonzero(owner[:count] == owner[n - 1 : n - 1 + count])
    return valid, mix(total[valid])


def owners(first: np.ndarray) -> np.ndarray:
    """The text index of each run, from each text's first run."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sum of ``values`` over each text's runs (or bytes)."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def struct(columns: dict[str, list[np.ndarray]], types: dict[str, pa.DataType] | None = None) -> pa.StructArray:
    """One Arrow struct array from lists of per-slice arrays."""
    arrays = [pa.array(np.concatenate(v) if v else [], (types or {}).get(k)) for k, v in columns.items()]
    return pa.StructArray.from_arrays(arrays, names=list(columns))


def cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of each run as an Arrow binary array."""
    length = ends - starts
    offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
    values = data[np.repeat(starts - offsets[:-1], length) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def pack(values: np.ndarray, first: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The raw bytes of each text's values, as binary or text."""
    offsets = (first * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(kind, len(first) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def distinct(hashed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes in order, one position of each, and every position's rank among them."""
    order = np.argsort(hashed)
    ranked = hashed[order]
    new = np.ones(len(ranked), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    rank = np.empty(len(ranked), np.int64)
    rank[order] = np.cumsum(new) - 1
    return ranked[new], order[new], rank


class Known:
    """Numbers hashes in the order in which they were first added."""

    def __init__(self):
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, hashed: np.ndarray) -> np.ndarray:
        """The number of each hash, or -1."""
        if not len(self.hashes):
            return np.full(len(hashed), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashed), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashed, self.numbers[at], -1)

    def add(self, hashed: np.ndarray) -> None:
        """Number new distinct hashes, given in ascending order."""
        at = np.searchsorted(self.hashes, hashed)
        self.numbers = np.insert(self.numbers, at, len(self.hashes) + np.arange(len(hashed)))
        self.hashes = np.insert(self.hashes, at, hashed)
