"""Word and shingle hashes of whole Arrow batches.

Texts of a batch lie in one buffer, so a handful of array operations hash every
word of every text at once.  A word is a maximal run of ASCII letters, ASCII
digits and non-ASCII characters, compared without case.  Hashes have 64 bits and
depend on nothing but the word, so all tasks and all runs agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes hashed at once: bounds a task's memory and keeps arrays near the CPU.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class _Powers:
    """Powers of the hash base and of its inverse, extended to the longest buffer seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def reach(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) <= n:
            size = max(n + 1, SLICE_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _INVERSE)):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.multiply.accumulate(factors))
        return cls.up, cls.down


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array, and where each text starts (one entry more than texts).  Null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`range_hashes` gets the hash of any byte range."""
    up, _ = _Powers.reach(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte ranges ``[starts, ends)``: equal bytes give equal hashes wherever they stand."""
    _, down = _Powers.reach(len(sums) - 1)
    return mix((sums[ends] - sums[starts]) * down[starts])


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of at most ``limit`` text bytes, or of one longer text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(at, to - at)
        at = to


@dataclass
class Words:
    """``hashes`` of all words in order; text ``i`` owns words ``first[i]`` to ``first[i + 1]``.

    Words lie at bytes ``starts`` to ``ends`` of the lower-cased texts, of which text ``i`` begins at ``texts[i]``.
    """

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray


def words(texts: pa.Array) -> Words:
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    data, offsets = flat_bytes(pc.utf8_lower(texts))
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    # A text's edge also parts words.
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges + 1]
    stops[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = range_hashes(prefix_hashes(data), starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets), starts, ends, offsets)


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words in a row and where each text's begin.

    A text of fewer words, but at least one, has a single shingle of all its words.
    """
    h, first = found.hashes, found.first
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_first = np.concatenate([[0], np.cumsum(n)])
    begin = np.arange(out_first[-1]) + np.repeat(first[:-1] - out_first[:-1], n)
    last = np.repeat(first[1:], n)
    total = np.zeros(len(begin), np.uint64)
    for k in range(size):
        at = begin + k
        value = h[np.minimum(at, max(len(h) - 1, 0))] if len(h) else total
        total = total * np.uint64(_BASE) + np.where(at < last, value, np.uint64(k))
    return mix(total), out_first
