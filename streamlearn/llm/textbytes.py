"""Words and hashes of whole text columns, computed on Arrow buffers without Python strings.

Texts are read as the UTF-8 bytes that Arrow already holds. A batch is cut into blocks of whole
texts, so the memory of a task follows the block size (or the longest text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Block(NamedTuple):
    """Texts ``first`` to ``last`` (exclusive) of a column; text i is ``data[bounds[i]:bounds[i+1]]``."""

    first: int
    last: int
    data: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts. NULL counts as an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    bounds = bounds.astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def of(base: np.uint64) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)

    return of(_BASE), of(_BASE_INVERSE)


def byte_values(fold_case: bool = False) -> np.ndarray:
    """One random 64-bit value per byte; with ``fold_case``, A-Z share those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
    if fold_case:
        values[65:91] = values[97:123]
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """64-bit hash of every ``data[start:end]``; equal bytes give equal hashes in any block."""
    size = 1 << max(20, len(data).bit_length())  # most blocks share one table
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def break_table(*ranges: tuple[int, int]) -> np.ndarray:
    """For each byte, whether it lies outside words: the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Words are runs of anything but the space and the control characters tab to carriage return.
WHITE_SPACE = break_table((0x20, 0x20), (0x09, 0x0D))


def words(block: Block, breaks: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of every word, and ``bounds``: text i has words ``bounds[i]`` to ``bounds[i+1]``."""
    data, edges = block.data, block.bounds
    if not len(data):
        none = np.empty(0, np.int64)
        return none, none, np.zeros(len(edges), np.int64)
    inside = ~breaks[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    opening, closing = edges[edges < len(data)], edges[edges > 0] - 1
    first[opening] = inside[opening]
    last[closing] = inside[closing]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, edges)


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words within a text, in order, with the bounds by text.

    With ``short``, a text of fewer words, but not none, has its whole sequence as one shingle.
    """
    counts = np.diff(bounds)
    total = len(hashes)
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    sums = np.zeros(total, np.uint64)
    for step in range(width):
        sums[:total - step] += hashes[step:] * factors[step]
    made = np.maximum(counts - width + 1, 0)
    keep = np.arange(total) < np.repeat(bounds[1:] - width + 1, counts)
    if short:
        for text in np.flatnonzero((counts > 0) & (counts < width)):
            a, b = bounds[text], bounds[text + 1]
            sums[a] = (hashes[a:b] * factors[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            keep[a], made[text] = True, 1
    return mix(sums[keep]), np.concatenate(([0], np.cumsum(made)))
