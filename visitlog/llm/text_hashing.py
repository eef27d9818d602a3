"""Hashes of words and word n-grams, computed for a whole Arrow batch of texts at once.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Hashes depend on the text alone, so equal
words and n-grams get equal hashes on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts hashed together; bounds the working memory of a task (about 40 bytes per byte of text).
SLICE_BYTES = 4 << 20

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False
_BYTE_VALUES = np.where(_IS_WORD, np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64), 0).astype(np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


class Words(NamedTuple):
    """Word hashes of several texts in a row; text ``i`` has ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int, known: dict[int, np.ndarray] = {}) -> np.ndarray:
    """base ** 0 ... base ** (n - 1) modulo 2 ** 64, kept between calls."""
    have = known.get(base, np.ones(1, dtype=np.uint64))
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
    known[base] = have
    return have[:n]


def slices(batch: pa.RecordBatch, text: str = "text", most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with at most ``most_bytes`` of text each (a longer text comes alone)."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def hash_words(texts: pa.Array) -> Words:
    """Word hashes of every text; null texts have no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64))
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = _IS_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64))
    sums = np.add.reduceat(_BYTE_VALUES[data] * _powers(_BASE, len(data)), starts)
    return Words(mix(sums * _powers(_INVERSE, len(data))[starts]), np.searchsorted(starts, offsets))


def hash_ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the ``n`` words from each word on, and whether they lie in one text.

    Both arrays are as long as ``words.hashes``; hashes that are not in one text mean nothing.
    """
    size = len(words.hashes)
    grams = np.zeros(size, dtype=np.uint64)
    for k in range(min(n, size)):
        grams[: size - k] += words.hashes[k:] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    lengths = np.diff(words.bounds)
    left = np.repeat(words.bounds[1:], lengths) - np.arange(size)
    return mix(grams), left >= n


def hash_texts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of each text's whole word sequence; both 0 for a text without words."""
    found = []
    filled = np.flatnonzero(np.diff(words.bounds))
    for salt in (np.uint64(0), np.uint64(0x94D049BB133111EB)):
        out = np.zeros(len(words.bounds) - 1, dtype=np.uint64)
        if len(filled):
            starts = words.bounds[filled]
            sums = np.add.reduceat(mix(words.hashes ^ salt) * _powers(_BASE, len(words.hashes)), starts)
            out[filled] = mix(sums * _powers(_INVERSE, len(words.hashes))[starts])
        found.append(out)
    return found[0], found[1]


def hash_shingles(texts: pa.Array, n: int) -> Words:
    """Hashes of the ``n``-word shingles of every text, repeats included.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    words = hash_words(texts)
    grams, whole = hash_ngrams(words, n)
    lengths = np.diff(words.bounds)
    for short in np.flatnonzero((lengths > 0) & (lengths < n)):
        start = words.bounds[short]
        whole[start] = True
        grams[start] = hash_texts(Words(words.hashes[start : words.bounds[short + 1]], np.array([0, lengths[short]])))[0][0]
    counts = np.where(lengths < n, np.minimum(lengths, 1), lengths - n + 1)
    return Words(grams[whole], np.concatenate([[0], np.cumsum(counts)]))
