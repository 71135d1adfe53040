"""Hashed word shingles of whole texts, computed on blocks of UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; A to Z count as lower case. A text's shingles are
its distinct runs of ``width`` words; a text with fewer words has its whole
word sequence as its one shingle, and a text without words has none. Shingles
are 64-bit hashes, so sets can be compared without keeping the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Hashing takes about 25 times as much memory as a block has bytes.
BLOCK_BYTES = 1 << 20

_rng = np.random.default_rng(20240501)
BYTE = _rng.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = BYTE.copy()  # capital letters count as small ones
_FOLDED[65:91] = BYTE[97:123]
_PLACE = _rng.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[32, 9, 10, 11, 12, 13]] = False
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The column's UTF-8 bytes and text offsets, in blocks of whole texts of about ``block_bytes``.

    Nulls are empty texts. A text longer than a block is a block of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1)
        yield data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out, out=out)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash per word of the block, and each text's first word number (one more entry than texts)."""
    inside = _IN_WORD[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    sums = np.cumsum(_FOLDED[data] * powers(BASE, len(data)), dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0)) if len(starts) else np.empty(0, np.uint64)
    shift = powers(pow(BASE, -1, 1 << 64), len(data))[starts]
    return mix((sums[ends] - before) * shift), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int = 5, block_bytes: int = BLOCK_BYTES) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes (uint64) of each text, in order."""
    for data, offsets in text_blocks(texts, block_bytes):
        words, first = word_hashes(data, offsets)
        n = max(0, len(words) - width + 1)
        runs = np.zeros(n, dtype=np.uint64)
        for k in range(width):
            runs += words[k:k + n] * _PLACE[k]
        runs = mix(runs)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            elif b > a:
                whole = np.sum(words[a:b] * _PLACE[:b - a], dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([whole], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)
