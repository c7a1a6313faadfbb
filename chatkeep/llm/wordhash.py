"""Hashes of words and word shingles for whole batches of texts at once.

Words are runs of bytes other than space, tab, newline, vertical tab, form
feed and carriage return; A-Z are lower-cased first. A batch is one flat
byte array, so no Python loop runs over words.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_ORDER = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)

#: Code points of scripts written without spaces between words: Thai to Myanmar, Khmer, Tai, Chinese and Japanese.
_UNSPACED = ((0x0E00, 0x10A0), (0x1780, 0x1800), (0x1950, 0x1A00), (0x1A20, 0x1AB0), (0x2E80, 0x3130), (0x3190, 0xA000), (0xA9E0, 0xAA00), (0xAA60, 0xAAE0), (0xF900, 0xFB00), (0xFF00, 0xFFA0), (0x20000, 0x40000))
#: 1 for a character of such a script, 2 for a mark on the character before, 3 for a mark of no script.
_KIND = np.zeros(0x110000, dtype=np.uint8)
for _low, _high in _UNSPACED:
    _KIND[_low:_high] = 1
    if _high <= 0xFFFF:
        _KIND[_low:_high] += np.array([unicodedata.category(chr(c))[0] == "M" for c in range(_low, _high)], dtype=np.uint8)
_KIND[0xFE00:0xFE10] = _KIND[0xE0100:0xE01F0] = 3


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8_batches(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields the first row's index, the rows' bytes and their n + 1 offsets.
    NULL rows have no bytes; a longer text makes a run of its own. Memory that
    earlier batches took goes back to the system first.
    """
    pa.default_memory_pool().release_unused()
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
        yield row, flat[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Position of the first byte of each word."""
    word = ~_SPACE[data]
    first = word & np.append(True, ~word[:-1])[: len(word)]
    edges = offsets[offsets < len(data)]
    first[edges] = word[edges]
    return np.flatnonzero(first)


def unit_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Like ``word_starts``, but each character of a script without spaces is a word, together with its marks."""
    starts = word_starts(data, offsets)
    lead = np.flatnonzero(data >= 0xE0)
    if not len(lead):
        return starts
    byte = [data[np.minimum(lead + k, len(data) - 1)].astype(np.int32) & 63 for k in range(4)]
    long = data[lead] >= 0xF0
    kind = _KIND[np.where(long, (byte[0] & 7) << 18 | byte[1] << 12 | byte[2] << 6 | byte[3], (byte[0] & 15) << 12 | byte[1] << 6 | byte[2])]
    unspaced = (kind == 1) | (kind == 2)
    if not unspaced.any():
        return starts
    first = np.zeros(len(data) + 1, dtype=bool)
    first[(lead + 3 + long)[unspaced]] = True  # what follows such a character is a new word
    first[:-1] &= ~_SPACE[data]
    first[lead[kind > 1]] = False
    first[lead[kind == 1]] = first[starts] = True
    return np.flatnonzero(first[:-1])


def _hash_piece(data: np.ndarray, offsets: np.ndarray, find: Callable) -> tuple[np.ndarray, np.ndarray]:
    starts = find(data, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    letters = np.flatnonzero(~_SPACE[data])
    first = np.searchsorted(letters, starts)
    lengths = np.diff(np.append(first, len(letters)))
    powers = np.ones(int(lengths.max()), dtype=np.uint64)
    powers[1:] = _BASE
    powers = np.multiply.accumulate(powers)
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    values = _BYTE_VALUE[_LOWER[data[letters]]] * powers[place]
    return mix(np.add.reduceat(values, first)), np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, find: Callable = word_starts) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and for each text the range of its words; ``find`` says where words start.

    A text longer than PIECE_BYTES is hashed in pieces cut at white space.
    """
    if len(data) <= PIECE_BYTES or len(offsets) > 2:
        return _hash_piece(data, offsets, find)
    parts, at = [], 0
    while at < len(data):
        stop = min(at + PIECE_BYTES, len(data))
        while stop < len(data) and not _SPACE[data[stop]]:
            stop += 1
        parts.append(_hash_piece(data[at:stop], np.array([0, stop - at]), find)[0])
        at = stop
    words = np.concatenate(parts)
    return words, np.array([0, len(words)])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole sequence as the only one; a text
    without words has none.
    """
    words, bounds = word_hashes(data, offsets)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * _ORDER[0]) | np.uint64(1)
    runs = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for k in range(size):
        runs += words[k : k + len(runs)] * factors[k]
    runs = mix(runs)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        elif b > a:
            yield mix((words[a:b] * factors[: b - a]).sum(keepdims=True) + _ORDER[1] * np.arange(b - a, b - a + 1, dtype=np.uint64))
        else:
            yield runs[:0]
