"""Vectorised work on the texts of an Arrow batch: words, word hashes, shingles.

Texts are handled as one flat byte array with document offsets, so a task
spends no Python step per word.  Words are maximal runs of bytes other than
space and the controls 0x09 to 0x0D.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # the arrays made from a slice take some fifty times as much memory


class Texts(NamedTuple):
    """Documents ``first`` to ``first + len(starts) - 1`` of a batch: their bytes and where each begins."""

    first: int
    data: np.ndarray
    starts: np.ndarray  # one more than there are documents


class Words(NamedTuple):
    """The words of some documents, in order."""

    begin: np.ndarray  # byte offset of each word
    end: np.ndarray
    starts: np.ndarray  # first word of each document, and the number of words


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES, lower: bool = False) -> Iterator[Texts]:
    """Cut a text column into runs of whole documents of about ``max_bytes``; null counts as empty.

    A longer document is a run of its own.  ``lower`` lower-cases A to Z.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(column))
        part = data[offsets[first] : offsets[last]]
        if lower:
            part = part + ((part >= 65) & (part <= 90)) * np.uint8(32)
        yield Texts(first, part, offsets[first : last + 1] - offsets[first])
        first = last


def find_words(texts: Texts) -> Words:
    """Locate the words of each document."""
    data = texts.data
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    before = np.zeros(len(data), bool)
    before[1:] = solid[:-1]
    before[texts.starts[:-1][texts.starts[:-1] < len(data)]] = False
    begin = np.flatnonzero(solid & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = solid[1:]
    inner = texts.starts[1:-1]
    after[inner[inner > 0] - 1] = False
    end = np.flatnonzero(solid & ~after) + 1
    return Words(begin, end, np.searchsorted(begin, texts.starts))


def word_array(texts: Texts, words: Words) -> pa.Array:
    """The words as one Arrow array of bytes."""
    length = words.end - words.begin
    offsets = np.concatenate([[0], np.cumsum(length)])
    data = texts.data[spans(words.begin, length)]
    return pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def spans(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Every index of the runs ``begin[i]`` to ``begin[i] + length[i] - 1``, one run after the other."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(begin - (ends - length), length)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every input bit sways every output bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = np.uint64(0xB5026F5AA96619E9)
_POWERS = np.cumprod(np.full(64, _STEP, np.uint64))


def hash_words(texts: Texts, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every task."""
    length = words.end - words.begin
    if not len(length):
        return np.zeros(0, np.uint64)
    powers = _POWERS
    if (longest := int(length.max())) > len(powers):
        powers = np.cumprod(np.full(longest, _STEP, np.uint64))
    at = spans(words.begin, length)
    place = at - np.repeat(words.begin, length)
    terms = _BYTE_VALUES[texts.data[at]] * powers[place]
    return mix(np.add.reduceat(terms, np.cumsum(length) - length) + length.astype(np.uint64))


def hash_shingles(hashes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and where each document's begin.

    A document with fewer words has one shingle, its whole sequence; one
    without words has none.
    """
    count = np.diff(starts)
    made = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = spans(starts[:-1], made)
    length = np.repeat(np.minimum(count, size), made)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    total = length.astype(np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        total = total + np.where(k < length, padded[first + k] * weights[k], np.uint64(0))
    return mix(total), np.concatenate([[0], np.cumsum(made)])


def distinct_sets(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each document's values and drop its repeats; returns them with new document starts."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    fresh = np.ones(len(values), bool)
    fresh[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[fresh], np.searchsorted(owner[fresh], np.arange(len(starts)))
