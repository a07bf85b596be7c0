"""Numpy over the raw bytes of Arrow text columns: words, their 64-bit hashes, and hashes of word sequences.

A whole batch of texts is handled as one byte array with document edges, so no Python code runs per word.
Words are runs of bytes other than the six ASCII white-space characters. Hashes are polynomials modulo
2**64 over randomised byte values, finished with a bijective mixer. Long strings can be made that such polynomials do not tell
apart, whatever their base, so long words get a cryptographic hash.
"""

from __future__ import annotations

import ctypes
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once: what numpy derives from them is many times as large, and small blocks stay in the cache.
BLOCK = 1 << 18
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Bytes from which on a word is hashed on its own.
LONG_WORD = 256

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit values; different salts give independent ones."""
    x = x + _U((salt * 0xD1342543DE82EF95 + 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64), 77)


def _power_table(n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, for exponents 0..n-1."""
    if base not in _powers or len(_powers[base][0]) < n:
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            t = np.full(n, b, dtype=np.uint64)
            t[0] = 1
            tables.append(np.cumprod(t, dtype=np.uint64))
        if n > 4 * BLOCK:
            return tables[0], tables[1]
        _powers[base] = (tables[0], tables[1])
    return _powers[base]


def text_data(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column laid end to end, and the n + 1 edges of its rows; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    column = pc.fill_null(column, b"" if binary else "").cast(pa.large_binary() if binary else pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    edges = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or edges[-1] == edges[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[edges[0]:edges[-1]], edges - edges[0]


def slices(sizes: np.ndarray, limit: int = 2 * BLOCK) -> Iterator[tuple[int, int]]:
    """Row ranges whose sizes add up to at most the limit; a larger row stands alone."""
    total, start, n = np.concatenate(([0], np.cumsum(sizes))), 0, len(sizes)
    while start < n:
        stop = max(start + 1, int(np.searchsorted(total, total[start] + limit, "right")) - 1)
        yield start, stop
        start = stop


def give_back_memory() -> None:
    """Return freed memory to the system. Spark keeps idle Python workers, which would hold on to it otherwise."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def text_slices(batch: pa.RecordBatch, text: str = "text", limit: int = 2 * BLOCK
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with a bounded amount of text, each with its bytes and row edges."""
    data, edges = text_data(batch.column(text))
    for a, b in slices(np.diff(edges), limit):
        yield batch.slice(a, b - a), data[edges[a]:edges[b]], edges[a:b + 1] - edges[a]
    give_back_memory()


def runs(inside: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every run of bytes that are inside; no run crosses a row edge."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.zeros(len(inside) + 1, dtype=bool)
    cut[edges] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    return np.flatnonzero(inside & (~before | cut[:-1])), np.flatnonzero(inside & (~after | cut[1:])) + 1


def word_spans(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; no word crosses a row edge."""
    return runs(~SPACE[data], edges)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + BLOCK, "right")))
        at = starts[a]
        block = data[at:ends[b - 1]]
        power, inverse = _power_table(max(BLOCK, len(block)), _BASE)
        total = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[block] * power[:len(block)], out=total[1:])
        s, e = starts[a:b] - at, ends[a:b] - at
        out[a:b] = (total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64)
        a = b
    for i in np.flatnonzero(ends - starts >= LONG_WORD):
        out[i] = int.from_bytes(hashlib.blake2b(data[starts[i]:ends[i]], digest_size=8).digest())
    return mix(out)


def sequence_hashes(values: np.ndarray, length: int, salt: int = 0) -> np.ndarray:
    """A hash of every run of ``length`` consecutive values: one for each start that leaves a whole run."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    scrambled = mix(values, salt)
    out = np.zeros(n, dtype=np.uint64)
    step = (_BASE * (2 * salt + 3)) & 0xFFFFFFFFFFFFFFFF
    for a in range(0, n, BLOCK):
        b = min(n, a + BLOCK)
        part = scrambled[a:b + length - 1]
        power, inverse = _power_table(BLOCK + 4096 + length, step)
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * power[:len(part)], out=total[1:])
        out[a:b] = (total[length:] - total[:-length]) * inverse[:b - a]
    return mix(out, salt)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenation of ``start, start + 1, ...`` with ``count`` numbers for each start."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(total)
