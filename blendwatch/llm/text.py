"""Vectorised text handling inside Arrow tasks: words, their hashes and hashes of
word sequences, computed for many documents at once without per-word Python."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in slabs of about this many bytes, so memory does not depend
#: on how many rows Spark puts into one Arrow batch.
SLAB_BYTES = 4_000_000
#: Word hashes are computed over stretches of this many bytes, which fit the cache.
STRETCH = 1 << 17

_MIX = np.uint64(0xFF51AFD7ED558CCD)
_BASE = 0x9E3779B97F4A7C15
_CODE = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
#: White space and ASCII punctuation: what stands between terms.
PUNCTUATION = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


class Texts(NamedTuple):
    """UTF-8 bytes of many texts in a row; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def encoded(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


class Words(NamedTuple):
    """Words of many texts in a row; those of text i are ``splits[i]:splits[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    splits: np.ndarray


def texts_of(column: pa.Array) -> Texts:
    """The bytes behind an Arrow string column; nulls are empty texts."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(ends):
        ends = np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(raw[ends[0]:ends[-1]], ends - ends[0])


def slabs(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLAB_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of ``column``; a text
    longer than that comes alone."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(size, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            upto = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, upto - at)
            at = upto
            # Workers live on between stages; what Arrow keeps for later would add up.
            pa.default_memory_pool().release_unused()


def find_words(texts: Texts, separators: np.ndarray = SPACES) -> Words:
    """Where the words of each text begin and end: runs of bytes not in ``separators``."""
    data, offsets = texts
    if not len(data):
        return Words(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64))
    inside = ~separators[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return Words(starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def _powers(base: int, n: int) -> np.ndarray:
    row = np.full(n, base, np.uint64)
    row[:1] = 1
    return np.cumprod(row, dtype=np.uint64)


_POWERS = {sign: _powers(pow(_BASE, sign, 1 << 64), 2 * STRETCH) for sign in (1, -1)}


def powers(sign: int, n: int) -> np.ndarray:
    """The first n powers of the hash base, or of its inverse, modulo 2**64."""
    return _POWERS[sign][:n] if n <= 2 * STRETCH else _powers(pow(_BASE, sign, 1 << 64), n)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


def _ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each ``values[start:end]``, the same wherever it stands."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(1, len(values)), out=total[1:])
    return mixed((total[ends] - total[starts]) * powers(-1, len(values) + 1)[starts])


def word_hashes(texts: Texts, words: Words, fold: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; ``fold`` takes A-Z as a-z."""
    code = _CODE[_LOWER] if fold else _CODE
    out = np.empty(len(words.starts), np.uint64)
    at = 0
    while at < len(out):
        low = words.starts[at]
        upto = max(at + 1, int(np.searchsorted(words.starts, low + STRETCH)))
        part = slice(at, upto)
        high = words.ends[upto - 1]
        out[part] = _ranges(code[texts.data[low:high]], words.starts[part] - low, words.ends[part] - low)
        at = upto
    return out


def sequence_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each ``size`` consecutive words. Sequences that cross from
    one text into the next are included; ``sequence_counts`` tells how many of a
    text's sequences are its own."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(n, np.uint64)
    for at in range(0, n, STRETCH):
        upto = min(n, at + STRETCH)
        starts = np.arange(upto - at)
        out[at:upto] = _ranges(hashes[at:upto + size - 1], starts, starts + size)
    return out


def sequence_counts(words: Words, size: int) -> np.ndarray:
    """How many sequences of ``size`` words each text has."""
    return np.maximum(np.diff(words.splits) - size + 1, 0)
