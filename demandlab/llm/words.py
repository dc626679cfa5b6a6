"""Words of whole text columns as 64-bit hashes, computed on Arrow buffers.

A word is a run of digits, letters and non-ASCII characters, with A-Z read as
a-z. All of these are told from separators byte by byte in UTF-8, so a column
is cut into words without a Python loop over texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

_VALUE = np.zeros(256, np.uint8)
for _first, _last, _as in ((0x30, 0x39, 0x30), (0x41, 0x5A, 0x61), (0x61, 0x7A, 0x61), (0x80, 0xFF, 0x80)):
    _VALUE[_first:_last + 1] = np.arange(_as, _as + _last - _first + 1)

# Every byte but white space is part of a word and stands for itself.
UNCHANGED = np.zeros(256, np.uint8)
_plain = np.setdiff1d(np.arange(256), [0x20, *range(0x09, 0x0E)])
UNCHANGED[_plain] = np.arange(1, len(_plain) + 1)

_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 20


@cache
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """hashes: one per word; bounds: the words of text i are bounds[i] to bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column and each text's offsets; null reads as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _edges(value: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of all texts start and end; none spans two texts."""
    inside = value > 0
    breaks = np.zeros(len(value) + 1, bool)
    breaks[offsets] = True
    first = inside & (breaks[:-1] | np.concatenate(([True], ~inside[:-1]))[:len(inside)])
    last = inside & (breaks[1:] | np.concatenate((~inside[1:], [True]))[:len(inside)])
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def beginnings_of(texts: pa.Array, size: int) -> Words:
    """The first ``size`` bytes of every word that has as many."""
    data, offsets = text_bytes(texts)
    value = _VALUE[data]
    starts, ends = _edges(value, offsets)
    starts = starts[ends - starts >= size]
    hashes = np.full(len(starts), size, np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(_BASE) + value[starts + k]
    return Words(mix(hashes), np.searchsorted(starts, offsets))


def words_of(texts: pa.Array, letters: np.ndarray = _VALUE) -> Words:
    """The words of each text; ``letters`` gives each byte's value in a word, 0 for separators."""
    if not len(texts):
        return Words(np.zeros(0, np.uint64), np.zeros(1, np.int64))
    data, offsets = text_bytes(texts)
    value = letters[data]
    starts, ends = _edges(value, offsets)
    hashes = np.empty(len(starts), np.uint64)
    power, inverse = _powers(_BASE, _SLICE), _powers(pow(_BASE, -1, 1 << 64), _SLICE)
    i = 0
    while i < len(starts):
        at = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, at + _SLICE, "right")))
        size = ends[j - 1] - at
        if size > len(power):  # one word longer than a slice
            size = 1 << int(size).bit_length()
            power, inverse = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
            size = ends[j - 1] - at
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(value[at:at + size] * power[:size], dtype=np.uint64, out=total[1:])
        hashes[i:j] = (total[ends[i:j] - at] - total[starts[i:j] - at]) * inverse[starts[i:j] - at]
        i = j
    return Words(mix(hashes), np.searchsorted(starts, offsets))


def shingles_of(words: Words, n: int) -> Words:
    """Hashes of every n consecutive words; a text of fewer words has one shingle of them all."""
    end = np.repeat(words.bounds[1:], words.counts)
    at = np.arange(len(words.hashes))
    start = np.repeat(words.bounds[:-1], words.counts)
    picked = np.flatnonzero((at + n <= end) | (at == start))
    end = end[picked]
    out = np.zeros(len(picked), np.uint64)
    for j in range(n):
        beyond = picked + j >= end
        word = words.hashes[np.minimum(picked + j, len(words.hashes) - 1)] if len(picked) else out
        out = out * np.uint64(_BASE) + np.where(beyond, np.uint64(1), word)
    return Words(mix(out), np.searchsorted(picked, words.bounds))
