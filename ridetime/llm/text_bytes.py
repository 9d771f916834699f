"""Vectorised hashing over the UTF-8 bytes of whole text columns.

Texts are handled in small blocks that fit into a processor's cache, so memory does not follow the
number of rows in an Arrow batch. All hashes are 64 bits wide and depend on
content only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 17
BASE = 0xD1342543DE82EF95
MODULUS = 1 << 64
MIX = np.uint64(0x9E3779B97F4A7C15)

#: A random 64-bit number for each byte value.
BYTE_CODES = np.random.default_rng(20240607).integers(0, MODULUS, 256, dtype=np.uint64)

_bytes = np.arange(256)
#: Byte values with A-Z mapped to a-z; other bytes stay.
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)


class Block(NamedTuple):
    """Consecutive texts: their bytes, and where each text starts and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a string column into blocks of at most ``limit`` bytes (one text,
    if it is longer). A null text counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = texts.cast(pa.large_string())
    _, ends, body = wide.buffers()
    offsets = np.frombuffer(ends, np.int64)[wide.offset : wide.offset + len(wide) + 1] if len(wide) else np.zeros(1, np.int64)
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(wide):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(29))) * MIX
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(base: int, length: int) -> np.ndarray:
    powers = np.full(length, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def powers(base: int, length: int) -> np.ndarray:
    """base ** 0 .. base ** (length - 1), kept for blocks of the usual size."""
    return _powers(base, max(length, BLOCK_BYTES + 1))[:length]


def prefix_sums(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Sums from which ``span_hashes`` reads the hash of any span of ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span [start, end): equal bytes give equal hashes wherever
    they stand."""
    return mixed((sums[ends] - sums[starts]) * powers(pow(BASE, -1, MODULUS), len(sums))[starts])


def runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes marked in ``inside`` (256 flags), none across
    texts: starts, ends, and for each text the number of runs before it."""
    member = inside[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = member
    after = before[1:].copy()
    after[:-1] = member[1:]
    after[-1:] = False
    edges = offsets[1:-1]
    before[edges] = False
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(member & ~before[:-1])
    ends = np.flatnonzero(member & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)
