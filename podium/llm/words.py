"""Vectorised word splitting and hashing over Arrow text columns.

Both word definitions used here are unions of ASCII ranges and everything above
ASCII, so they can be applied to UTF-8 bytes.  A word's hash is a polynomial over
its bytes, read from prefix sums, which needs no loop over words or documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
CHUNK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    found = np.zeros(256, bool)
    for low, high in ranges:
        found[low : high + 1] = True
    return found


#: Bytes between words: ASCII white space.
WHITE_SPACE = _byte_set((0x20, 0x20), (0x09, 0x0D))
#: Bytes between words of lower-cased text: all ASCII but digits and a-z.
NOT_ALPHANUMERIC = _byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers = {base: np.ones(1, np.uint64) for base in (_BASE, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of the base modulo 2**64, kept for the next call up to a few MB."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        made = np.cumprod(steps)
        if n > 4 * CHUNK_BYTES:
            return made
        _powers[base] = made
    return _powers[base][:n]


class Words(NamedTuple):
    """Words of several documents, in order; those of document i are first[i]:first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


class Texts(NamedTuple):
    """Some rows of a batch with their text as UTF-8 bytes; null is empty."""

    rows: pa.RecordBatch
    data: np.ndarray
    offsets: np.ndarray


def texts(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut batches into runs of rows with about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        text = batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()).fill_null("")
        n = len(text)
        if not n:
            continue
        _, ends, data = text.buffers()
        offsets = np.frombuffer(ends, np.int64)[text.offset : text.offset + n + 1]
        data = np.frombuffer(data or b"", np.uint8)
        low = 0
        while low < n:
            high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
            high = min(high, n)
            yield Texts(batch.slice(low, high - low), data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
            low = high


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z; all other bytes stay."""
    return _LOWER[data]


def split(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """Find and hash the maximal runs of bytes outside ``separators`` within each document."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~separators[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    opens[edges] = inside[1:-1][edges]
    closes[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * _power(_BASE, n), out=sums[1:])
    found = mix((sums[end] - sums[start]) * _power(_INVERSE, n)[start])
    return Words(start, end, found, np.searchsorted(start, offsets))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words, by its first word."""
    n = max(0, len(hashes) - size + 1)
    found = np.full(n, size, np.uint64)
    for i in range(size):
        found = found * np.uint64(_BASE) + hashes[i : i + n]
    return mix(found)
