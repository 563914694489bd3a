"""Vectorised word hashing of Arrow text columns.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
Each word becomes one 64-bit hash, computed for a whole batch at once from
running sums, so Python never loops over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_SEGMENT = 1 << 19  # bytes hashed at a time; longer words get a segment of their own
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    upper = (codes >= 65) & (codes <= 90)
    return mix(np.where(upper, codes + np.uint64(32), codes) + np.uint64(1))


_VALUES = _byte_values()
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _SEGMENT + 1), _powers(_BASE_INVERSE, _SEGMENT + 1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the row bounds in them; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    if len(column) == 0 or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes between each start and end, with A-Z lower-cased; spans are in order."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + _SEGMENT, side="right")))
        size = int(ends[last - 1] - begin)
        up, down = (
            (_UP, _DOWN)
            if size <= _SEGMENT
            else (_powers(_BASE, size + 1), _powers(_BASE_INVERSE, size + 1))
        )
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_VALUES[data[begin : begin + size]] * up[:size], out=sums[1:])
        left, right = starts[first:last] - begin, ends[first:last] - begin
        out[first:last] = (sums[right] - sums[left]) * down[left]
        first = last
    return mix(out)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in row order, and the row bounds in them."""
    data, bounds = text_bytes(column)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = _IS_WORD[data]
    change = inside.copy()
    change[1:] ^= inside[:-1]
    starts = np.flatnonzero(change & inside)
    ends = np.flatnonzero(change & ~inside)
    seams = bounds[1:-1]
    seams = np.unique(seams[(seams > 0) & (seams < len(data))])
    seams = seams[inside[seams] & inside[seams - 1]]  # words that touch across two rows
    if len(seams):
        starts = np.sort(np.concatenate([starts, seams]))
        ends = np.sort(np.concatenate([ends, seams]))
    return hash_spans(data, starts, ends), np.searchsorted(starts, bounds)


def ngram_hashes(words: np.ndarray, n: int, first: np.ndarray | None = None) -> np.ndarray:
    """Hash of the n words from each position on; the last n - 1 positions have none.

    ``first`` gives other words for the first place of each n-gram.
    """
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    out = (words if first is None else first)[: len(words) - n + 1]
    for k in range(1, n):
        out = mix(out * np.uint64(_BASE) + words[k : len(words) - n + 1 + k])
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = values[1:] != values[:-1]
    return values[keep]


def sliced(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 22
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text; a longer text comes alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, bounds = text_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
            yield batch.slice(first, last - first)
            first = last
