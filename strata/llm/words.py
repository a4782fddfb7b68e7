"""Words of Arrow string columns as flat numpy arrays.

A word is a maximal run of bytes other than space and the ASCII controls
9 to 13; A-Z count as a-z. Words are known by 64-bit hashes, so a batch of
texts becomes one array of integers and no Python object is made per word.
Two different words share a hash with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 15
_PRIME = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CODE = np.arange(1, 257, dtype=np.uint64)
_CODE[65:91] += np.uint64(32)
_CODE[_SPACE] = 0


def _powers(base: int) -> np.ndarray:
    factors = np.full(BLOCK, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


_POWER: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly; one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """``hashes[bounds[i]:bounds[i + 1]]`` are the words of text ``i``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def of(self, i: int) -> np.ndarray:
        return self.hashes[self.bounds[i]:self.bounds[i + 1]]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and where each text starts; null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def words_of(texts: pa.Array) -> Words:
    """Hash every word. Works through the bytes in blocks, so that memory grows with the words only."""
    if not _POWER:
        _POWER.extend((_powers(_PRIME), _powers(pow(_PRIME, -1, 1 << 64))))
    data, at = text_buffer(texts)
    begins = np.zeros(len(data) + 1, bool)
    begins[at[:-1]] = True
    hashes, starts, lo = [], [], 0
    while lo < len(data):
        hi = min(lo + BLOCK, len(data))
        if hi < len(data):
            cuts = np.flatnonzero(_SPACE[data[lo:hi]] | begins[lo:hi])
            # A word longer than a block is hashed piece by piece; see below.
            hi = lo + int(cuts[-1]) if len(cuts) and cuts[-1] else hi
        part, first = data[lo:hi], begins[lo:hi]
        space = _SPACE[part]
        opens = ~space
        opens[1:] &= space[:-1] | first[1:]
        opens[0] = not space[0]
        joins = lo > 0 and opens[0] and not first[0] and not _SPACE[data[lo - 1]]
        begin = np.flatnonzero(opens)
        if len(begin):
            sums = np.add.reduceat(_CODE[part] * _POWER[0][:len(part)], begin) * _POWER[1][begin]
            if joins:
                hashes[-1][-1] = hashes[-1][-1] * np.uint64(_PRIME) + sums[0]
                sums, begin = sums[1:], begin[1:]
            if len(begin):
                hashes.append(sums)
                starts.append(begin + lo)
        lo = hi
    if not hashes:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    return Words(mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(starts), at))


def shingles_of(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, in order; a shorter text gives one run, an empty one none."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(_PRIME) + words[k:len(words) - size + 1 + k])
    return out


def slices(batch: pa.RecordBatch, column: str, most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each; a longer text stands alone."""
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), dtype=np.int64)
    run = np.cumsum(sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(sizes)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)
