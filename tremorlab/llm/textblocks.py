"""Vectorised work on the raw bytes of an Arrow text column.

A column is cut into blocks of whole documents. In a block the UTF-8 bytes of
all documents lie end to end in one NumPy array, so words are found and hashed
with a few array operations instead of a loop over words. Every byte of a
multi-byte character is above 0x7F, so byte tables express any ASCII-based rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer document forms a block of its own.
BLOCK_BYTES = 1 << 21

# An odd multiplier and its inverse modulo 2**64.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            table[0] = 1
            _powers[i] = np.cumprod(table, out=table)
    return _powers


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running hash before each byte, one entry longer than ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_tables(len(data) + 1)[0][: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; equal bytes give equal hashes wherever they stand."""
    raw = (sums[ends] - sums[starts]) * _power_tables(len(sums))[1][starts]
    return mix(raw + (ends - starts).astype(np.uint64) * _BASE)


def byte_table(*ranges: tuple[int, int]) -> bytes:
    """A 256-entry truth table that holds for the bytes in the inclusive ``ranges``."""
    return bytes(any(low <= b <= high for low, high in ranges) for b in range(256))


def matches(table: bytes, data: np.ndarray) -> np.ndarray:
    """Whether each byte is in a truth table."""
    return np.frombuffer(data.tobytes().translate(table), bool)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A to Z in lower case and all else unchanged."""
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, document offsets) for runs of whole documents; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
        row = stop


def word_spans(data: np.ndarray, offsets: np.ndarray, is_word: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes, and each document's word count."""
    inside = matches(is_word, data)
    begin, end = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begin[first], end[last] = inside[first], inside[last]
    starts = np.flatnonzero(begin)
    return starts, np.flatnonzero(end) + 1, np.diff(np.searchsorted(starts, offsets))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes start, start + 1, ... for each of the given runs, one after another."""
    if not len(lengths):
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(before[-1] + lengths[-1]))
