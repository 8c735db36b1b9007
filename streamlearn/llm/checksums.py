"""CRC-32 checksums of many short spans of a text block at once."""

from __future__ import annotations

import zlib

import numpy as np

_TABLE = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _TABLE = np.where(_TABLE & 1, (_TABLE >> 1) ^ np.uint32(0xEDB88320), _TABLE >> 1)

#: Spans are read byte by byte, all at once, up to this length; the rest of longer ones by ``zlib``.
STEPS = 48

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z as a-z, and nothing else changed."""
    return _LOWER[data]


def add_byte(sums: np.ndarray, byte: int) -> np.ndarray:
    """Checksums of the same bytes followed by ``byte``."""
    state = ~sums
    return ~(_TABLE[(state ^ np.uint32(byte)) & np.uint32(0xFF)] ^ (state >> np.uint32(8)))


def add_spans(sums: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Checksums of the same bytes followed by ``data[start:end]``; a checksum of 0 stands for no bytes."""
    lengths = ends - starts
    steps = np.minimum(lengths, STEPS).astype(np.uint8)
    order = np.argsort(steps, kind="stable")[::-1]  # longest first, so that each step has a prefix of them
    reach = len(steps) - np.cumsum(np.bincount(steps, minlength=STEPS + 1))
    state, at = ~sums[order], starts[order]
    for step in range(STEPS):
        n = reach[step]
        if not n:
            break
        part = state[:n]
        state[:n] = _TABLE[(part ^ data[at[:n] + step]) & np.uint32(0xFF)] ^ (part >> np.uint32(8))
    out = np.empty_like(state)
    out[order] = ~state
    for i in np.flatnonzero(lengths > STEPS):
        out[i] = zlib.crc32(data[starts[i] + STEPS:ends[i]].tobytes(), int(out[i]))
    return out
