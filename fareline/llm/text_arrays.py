"""Words of many texts at once, as numpy arrays over Arrow string buffers.

A batch of texts is one run of UTF-8 bytes with offsets.  Word bounds and
64-bit word hashes come from whole-array operations on those bytes, so no
Python string is made per word.  White space and A-Z are single bytes that
never occur inside a longer UTF-8 sequence, which makes byte work exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are handled in slices of about this many bytes; a longer text forms its own slice.
SLICE_BYTES = 4 << 20
# Bytes hashed at once inside a slice; small enough to stay in the processor's cache.
_SPAN = 1 << 15

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Bytes that separate words: white space only, or everything that is no letter, digit or
# part of a non-ASCII character.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
NOT_WORD = np.ones(256, bool)
NOT_WORD[48:58] = NOT_WORD[65:91] = NOT_WORD[97:123] = NOT_WORD[128:] = False

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


@dataclass
class Words:
    """Words of a slice: hashes, byte bounds, and per text the range of its words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def slices(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the named text columns hold about ``SLICE_BYTES`` per slice."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = sum(pc.binary_length(batch.column(c)).fill_null(0).to_numpy(zero_copy_only=False)
                   .astype(np.int64) for c in columns)
        part = np.cumsum(size) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for first, last in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(first, last - first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the offsets of its texts; null is empty."""
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[filled.offset:filled.offset + len(filled) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    values = values ^ np.uint64((seed * 0xD6E8FEB86659FD93 + 0x2545F4914F6CDD1D) % 2**64)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE, _SPAN + 1), _powers(_BASE_INVERSE, _SPAN + 1)


def words(texts: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Find the words of each text and hash them, with A-Z lower-cased."""
    data, offsets = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, none.astype(np.uint64), np.zeros(len(offsets), np.int64))
    gap = separators[data]
    filled = offsets[:-1][np.diff(offsets) > 0]
    opens = np.empty(len(data), bool)
    opens[1:] = gap[:-1]
    opens[filled] = True
    closes = np.empty(len(data), bool)
    closes[:-1] = gap[1:]
    closes[np.append(filled[1:], len(data)) - 1] = True
    starts = np.flatnonzero(opens & ~gap)
    ends = np.flatnonzero(closes & ~gap) + 1
    return Words(data, starts, ends, _hashes(data, starts, ends), np.searchsorted(starts, offsets))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word from running sums, span by span."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + _SPAN, "right")))
        span = data[base:ends[last - 1]]
        up, down = _UP, _DOWN
        if len(span) > _SPAN:
            up, down = _powers(_BASE, len(span) + 1), _powers(_BASE_INVERSE, len(span) + 1)
        sums = np.zeros(len(span) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[span] * up[:len(span)], out=sums[1:])
        begin, end = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[end] - sums[begin]) * down[begin]
        first = last
    return mix(out)


def word_hash(word: str) -> int:
    """The hash that :func:`words` gives one word."""
    return int(words(pa.array([word])).hashes[0])
