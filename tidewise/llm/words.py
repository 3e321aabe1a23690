"""Words of many texts at once, as 64-bit hashes computed on the texts' UTF-8 bytes.

A word is a run of bytes other than space, tab, newline, vertical tab, form feed and carriage
return. None of these bytes occurs inside a multi-byte character, so the words are the same as
those of ``[^\\x20\\x09-\\x0D]+`` on the decoded text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: An odd multiplier and its inverse modulo 2**64: the hash of a word is a polynomial in it.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_CHUNK = 1 << 16


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, _CHUNK + 1), _powers(_INVERSE, _CHUNK + 1)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and the offsets of each text in them; nulls are empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]] if len(texts) else data[:0], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; a word never crosses from one text into the next."""
    inside = ~_SPACE[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(data), dtype=bool)
    after[:-1] = inside[1:]
    ends_of_text = offsets[1:][offsets[1:] > 0] - 1
    after[ends_of_text] = False
    return starts, np.flatnonzero(inside & ~after) + 1


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every byte range; ranges are in order and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    table = _BYTE_LOWER if lower else _BYTE
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + _CHUNK, side="right")))
        size = int(ends[last - 1] - base)
        up, down = (_UP, _DOWN) if size <= _CHUNK else (_powers(_BASE, size + 1), _powers(_INVERSE, size + 1))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(table[data[base:base + size]] * up[:size], out=sums[1:])
        a, b = starts[first:last] - base, ends[first:last] - base
        out[first:last] = (sums[b] - sums[a]) * down[a]
        first = last
    return mix(out ^ (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets of each text's words among them."""
    data, offsets = text_buffer(texts)
    starts, ends = word_bounds(data, offsets)
    return hash_ranges(data, starts, ends, lower), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words, in order."""
    if len(words) < size:
        return np.empty(0, dtype=np.uint64)
    count = len(words) - size + 1
    out = words[:count].copy()
    for i in range(1, size):
        out *= np.uint64(_BASE)
        out += words[i:i + count]
    return mix(out)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` from each offset to the next; 0 where they are equal."""
    if not len(values):
        return np.zeros(len(offsets) - 1, dtype=np.int64)
    filled = np.flatnonzero(np.diff(offsets))
    out = np.zeros(len(offsets) - 1, dtype=values.dtype if values.dtype.kind == "f" else np.int64)
    if len(filled):
        out[filled] = np.add.reduceat(values, offsets[filled], dtype=out.dtype)
    return out


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
