"""Batches of texts as NumPy arrays: words, their hashes and n-grams, without a Python loop per word.

Texts travel as Arrow record batches. A batch's string column is one byte buffer with offsets, so word boundaries
and hashes of all its documents come from a few array operations. Nulls count as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are handled in blocks of about so many bytes, which bounds the memory of the arrays derived from them.
BLOCK_BYTES = 512 << 10

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

#: Bytes of words that end at white space, and of words made of letters and digits (any byte of a non-ASCII
#: character counts as a letter).
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: A random number for each byte; capital and small ASCII letters share theirs.
_PLAIN = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * _U64(2) + _U64(1)
_FOLDED = _PLAIN.copy()
_FOLDED[0x41:0x5B] = _FOLDED[0x61:0x7B]


class Words(NamedTuple):
    """Words of several documents: hash, byte start and byte end of each, and each document's first word (plus the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


def blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts in ``column`` hold about ``limit`` bytes; a longer text comes alone or nearly so."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes.astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:], strict=False):
            yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts behind one another, and the offsets of each text in them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base to the powers 0 to at least n, and the inverses of these, modulo 2**64."""
    return _powers(max(1 << 20, 1 << int(n).bit_length()))


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, _BASE_INVERSE):
        x = np.full(n + 1, base, np.uint64)
        x[0] = 1
        out.append(np.cumprod(x, dtype=np.uint64))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit hashes over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


class ByteHashes:
    """Hashes of any stretches of a byte sequence, each from two of its running sums."""

    def __init__(self, data: np.ndarray, numbers: np.ndarray = _PLAIN):
        up, self._down = powers(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(numbers[data] * up[: len(data)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])

    def rolled(self, size: int) -> np.ndarray:
        """Of all stretches of ``size`` bytes, by start, before the last mixing: only the high bits are random."""
        count = len(self._sums) - size
        return (self._sums[size:] - self._sums[:count]) * self._down[:count] if count > 0 else np.zeros(0, np.uint64)


def words(texts: pa.Array, in_word: np.ndarray = SPACED) -> Words:
    """The words of each text: longest runs of bytes that ``in_word`` marks; A-Z hash as a-z."""
    data, offsets = text_bytes(texts)
    inside = in_word[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(ByteHashes(data, _FOLDED).between(starts, ends), starts, ends, np.searchsorted(starts, offsets))


def ngrams(w: Words, n: int, gap: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every n words, ``gap`` apart, within a document, and the document of each."""
    reach = (n - 1) * gap
    counts = np.diff(w.firsts)
    document = np.repeat(np.arange(len(counts)), np.maximum(counts - reach, 0))
    if not len(document):
        return np.zeros(0, np.uint64), document
    fits = np.ones(len(w.hashes), bool)
    for back in range(1, reach + 1):
        last = w.firsts[1:] - back
        fits[last[last >= w.firsts[:-1]]] = False
    at = np.flatnonzero(fits)
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        total = (total + w.hashes[at + k * gap]) * _U64(_BASE)
    return mix(total ^ _U64(n * 64 + gap)), document


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``size``-word shingles; a shorter text is one shingle, an empty one none."""
    w = words(texts)
    hashes, document = ngrams(w, size)
    cuts = np.searchsorted(document, np.arange(len(texts) + 1))
    out = []
    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        if b > a:
            out.append(np.unique(hashes[a:b]))
            continue
        total = 0
        for h in w.hashes[w.firsts[k] : w.firsts[k + 1]].tolist():
            total = ((total + h) * _BASE + 1) % (1 << 64)
        out.append(np.array([total] if total else [], np.uint64))
    return out
