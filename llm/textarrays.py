"""Vectorised views of text columns: blocks of UTF-8 bytes, word hashes and word shingles.

Operators that run inside `mapInArrow` take their texts from here, so a task works on one bounded
block of bytes at a time, whatever the batch size. Hashes are fixed 64-bit values: the same word
has the same hash in every task, session and version of Python.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
RUN_BYTES = 1 << 19
BASE = 0x5851F42D4C957F2D
INVERSE = pow(BASE, -1, 2**64)
_TRIM = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
_POWERS: dict[int, np.ndarray] = {}
_U = np.uint64
_RANDOM = np.random.Generator(np.random.PCG64(20240611))
_BYTE = _RANDOM.integers(1, 2**64, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(0, 2**63, 1 << 16, dtype=np.uint64) * _U(2) + _U(1)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    x = x ^ (x >> _U(33))
    x = x * _U(0xFF51AFD7ED558CCD)
    x = x ^ (x >> _U(33))
    x = x * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column, and the offset of each row in them; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = (pc.fill_null(column, "") if column.null_count else column).cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about `size` bytes each; a longer text is a range of its own."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(rows, max(first + 1, last))
        yield first, last
        first = last


def text_blocks(column: pa.Array,
                size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row, bytes and offsets of each block of a text column."""
    data, offsets = text_bytes(column)
    for a, b in blocks(offsets, size):
        yield a, b, data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
    give_back_memory()


def give_back_memory() -> None:
    """Return what a worker has freed to the system.

    Workers live on between tasks, and the allocators would keep a worker at the size of its largest block.
    """
    pa.default_memory_pool().release_unused()
    if _TRIM is not None:
        _TRIM(0)


def squeezed(column: pa.Array) -> pa.Array:
    """Each text as its size and its compressed bytes, for a shuffle; null stays null."""
    return pa.array([None if not x.is_valid else len(b := x.as_buffer()).to_bytes(8, "little") + pa.compress(b, "zstd", asbytes=True)
                     for x in column.cast(pa.large_binary())], pa.binary())


def expanded(value: pa.BinaryScalar) -> bytes:
    """The UTF-8 bytes that `squeezed` packed."""
    raw = value.as_buffer()
    return pa.decompress(raw.slice(8), int.from_bytes(raw.slice(0, 8), "little"), "zstd", asbytes=True)


def word_spans(data: np.ndarray, offsets: np.ndarray,
               space: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of non-space bytes; a run ends where its text ends."""
    solid = ~space[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before = np.concatenate(([False], solid))
    after = np.concatenate((solid, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends


def powers(base: int, n: int) -> np.ndarray:
    """The first `n` powers of an odd number, modulo 2**64."""
    known = _POWERS.get(base, np.ones(1, dtype=np.uint64))
    if len(known) < n:
        known = np.full(max(n, RUN_BYTES + 4096), base, dtype=np.uint64)
        known[0] = 1
        _POWERS[base] = known = np.multiply.accumulate(known)
    return known[:n]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums; `range_hashes` turns two of them into the hash of what lies between."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the ranges of values that `prefix_hashes` summed."""
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                fold: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of each byte span, in ascending order; `fold` maps bytes first, as to lower case."""
    table = _BYTE if fold is None else _BYTE[fold]
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        left = int(starts[i])
        j = max(i + 1, int(np.searchsorted(starts, left + RUN_BYTES)))
        sums = prefix_hashes(table[data[left:int(ends[j - 1])]])
        out[i:j] = range_hashes(sums, starts[i:j] - left, ends[i:j] - left)
        i = j
    return out


def shingle_hashes(words: np.ndarray, counts: np.ndarray,
                   width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `width` consecutive words, and how many each text has.

    `words` holds the texts' word hashes one text after the other, `counts` their numbers of
    words. A text of fewer words than `width` is one shingle; a text without words has none.
    """
    made = np.where(counts >= width, counts - width + 1, (counts > 0).astype(counts.dtype))
    ends = np.cumsum(counts)
    first = np.arange(int(made.sum())) + np.repeat(ends - counts - (np.cumsum(made) - made), made)
    last = np.minimum(first + width, np.repeat(ends, made))
    return range_hashes(prefix_hashes(words), first, last), made


def text_shingles(data: np.ndarray, offsets: np.ndarray,
                  width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of each text's lower-cased (A-Z) words, and their number per text."""
    starts, ends = word_spans(data, offsets)
    words = span_hashes(data, starts, ends, ASCII_LOWER)
    counts = np.diff(np.searchsorted(starts, offsets))
    return shingle_hashes(words, counts, width)
