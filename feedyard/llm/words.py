"""Words of Arrow text columns as NumPy arrays of byte positions and 64-bit hashes.

A word is a maximal run of the letters a-z (A-Z are lower-cased first), the
digits and all non-ASCII characters. NULL texts count as empty. Batches are cut
into slices of bounded text size, so a task's memory depends on the slice and on
the longest single text, not on the partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.arange(256)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
_IN_WORD = (
    _UPPER | (_BYTES >= 0x80) | ((_BYTES >= ord("a")) & (_BYTES <= ord("z")))
    | ((_BYTES >= ord("0")) & (_BYTES <= ord("9")))
)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class Words(NamedTuple):
    """One entry per word: its text's row, its byte range in the slice and its hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows (NULL is empty)."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_column(data: np.ndarray, offsets: np.ndarray, like: pa.Array) -> pa.Array:
    """A string column of ``data`` cut at ``offsets``, NULL where ``like`` is NULL."""
    column = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))
    )
    if like.null_count:
        column = pa.compute.if_else(like.is_valid(), column, pa.scalar(None, column.type))
    return column.cast(like.type)


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        offsets = text_bytes(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def run_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte runs ``data[start:end]``, equal exactly for equal bytes but for chance."""
    n = len(data)
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers[0][:n], out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers[1][np.minimum(start, max(n - 1, 0))])


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of True in ``inside``, cut where rows meet."""
    n = len(inside)
    cuts = offsets[(offsets > 0) & (offsets < n)]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(column: pa.Array) -> Words:
    """All words of a string column, in order."""
    data, offsets = text_bytes(column)
    start, end = runs(_IN_WORD[data], offsets)
    row = np.repeat(np.arange(len(column)), np.diff(np.searchsorted(start, offsets)))
    return Words(row, start, end, run_keys(_LOWER[data], start, end))


def grams(found: Words, size: int, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` words, ``step`` apart, within one text; and the index of each first word."""
    reach = (size - 1) * step
    count = max(len(found.key) - reach, 0)
    key = np.zeros(count, np.uint64)
    for i in range(size):
        key = (key + found.key[i * step:i * step + count]) * np.uint64(_BASE)
    at = np.flatnonzero(found.row[:count] == found.row[reach:reach + count])
    return mix(key[at] + np.uint64(step)), at


def row_counts(row: np.ndarray, rows: int) -> np.ndarray:
    return np.bincount(row, minlength=rows).astype(np.int64)
