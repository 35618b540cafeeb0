"""Vectorised text helpers for Arrow batches: bytes, word hashes and word windows.

Texts are handled as UTF-8 bytes straight from the Arrow buffers, so no Python string is made
per row or per word. Hashes are 64-bit and equal in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; NumPy needs about forty bytes of memory for each.
SLICE_BYTES = 2 << 20
# Rows of a slice are numbered in this many bits, beside which a hash keeps the other 52.
ROW_BITS = 12

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def seeds(n: int, start: int = 1) -> np.ndarray:
    """``n`` fixed odd 64-bit constants."""
    return mix(np.arange(start, start + n, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


_BYTE_VALUES = seeds(256)


_tables: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the hash base and of its inverse, at least ``n``; one pair of tables serves all slices."""
    if not _tables or len(_tables[0]) < n:
        _tables[:] = _powers(max(n + n // 4, SLICE_BYTES + SLICE_BYTES // 2))
    return _tables


def _powers(size: int) -> list[np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(size, base & _MASK, dtype=np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and each row's offsets into them (one more than rows); null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of ``column``, or one longer row, and 4,096 rows at most."""
    for batch in batches:
        ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64))
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            stop = min(stop, start + (1 << ROW_BITS))
            yield batch.slice(start, stop - start)
            start = stop


def byte_class(pattern_bytes: bytes) -> np.ndarray:
    """Table of 256 flags, set for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(pattern_bytes, dtype=np.uint8)] = True
    return table


ASCII_LOWER = np.arange(256, dtype=np.uint8)
ASCII_LOWER[65:91] += 32
NOT_SPACE = ~byte_class(b" \t\n\v\f\r")
LETTERS_AND_DIGITS = byte_class(bytes(range(48, 58)) + bytes(range(97, 123)) + bytes(range(128, 256)))


@dataclass
class Words:
    """Words of a slice of rows: hash and byte range of each, and each row's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, fold: np.ndarray = ASCII_LOWER) -> Words:
    """Split rows into runs of the bytes flagged in ``inside``, after folding bytes by ``fold``."""
    data = fold[data]
    flags = inside[data]
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = flags
    after = np.zeros(len(data) + 1, dtype=bool)
    after[:-1] = flags
    breaks = np.zeros(len(data) + 1, dtype=bool)
    breaks[offsets] = True
    starts = np.flatnonzero(after & (~before | breaks))
    ends = np.flatnonzero(before & (~after | breaks))
    return Words(span_hashes(data, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit polynomial hashes of the byte ranges [start, end)."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of all runs of ``size`` bytes."""
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: len(data) - size + 1])


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first word and row of each run of ``size`` words; a shorter row that has words is one run."""
    weights, n, counts = seeds(size, 1000), len(w.hashes), w.counts
    rows = np.repeat(np.arange(len(counts)), counts)
    full = np.flatnonzero(np.arange(n) + size <= w.first[1:][rows]) if n else np.zeros(0, np.int64)
    hashes = np.zeros(len(full), dtype=np.uint64)
    for j in range(size):
        hashes += w.hashes[full + j] * weights[j]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if not len(short):
        return mix(hashes), full, rows[full]
    brief = counts[short].astype(np.uint64)
    for j in range(size - 1):
        has = counts[short] > j
        brief[has] += w.hashes[w.first[short[has]] + j] * weights[j]
    firsts = np.concatenate([full, w.first[short]])
    order = np.argsort(firsts, kind="stable")
    return mix(np.concatenate([hashes, brief]))[order], firsts[order], np.concatenate([rows[full], short])[order]


def distinct_per_row(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Each row's distinct hashes in ascending order, as keys: the row number above 52 bits of the hash."""
    bits = np.uint64(ROW_BITS)
    keys = np.sort((rows.astype(np.uint64) << (np.uint64(64) - bits)) | (hashes >> bits))
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and 52-bit hashes of keys."""
    shift = np.uint64(64 - ROW_BITS)
    return (keys >> shift).astype(np.int64), keys & ((np.uint64(1) << shift) - np.uint64(1))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of all the ranges, one after another."""
    total = int(lengths.sum())
    out = np.ones(total, dtype=np.int64)
    kept = lengths > 0
    starts, lengths = starts[kept], lengths[kept]
    if not total:
        return out
    heads = np.cumsum(lengths) - lengths
    out[heads] = starts
    out[heads[1:]] -= starts[:-1] + lengths[:-1] - 1
    return np.cumsum(out)
