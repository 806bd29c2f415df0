"""Hashed words and word shingles of whole texts, computed on byte arrays.

A text is UTF-8 bytes; every byte has a class, class 0 separates, and a word is a run of
bytes of one class. Word hashes are polynomial sums over the bytes, read off a running
sum, so the cost is a few array passes whatever the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

#: Texts are hashed together until they fill so many bytes; longer ones go alone.
BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SAME_CASE = np.arange(256, dtype=np.uint8)

#: Words are runs of anything but blank, tab, line feed, vertical tab, form feed, return.
BLANK_SEPARATED = np.ones(256, dtype=np.uint8)
BLANK_SEPARATED[[9, 10, 11, 12, 13, 32]] = 0

#: Letters (all non-ASCII bytes too), digits and symbols are words of their own.
BY_KIND = np.full(256, 3, dtype=np.uint8)
BY_KIND[[9, 10, 11, 12, 13, 32]] = 0
BY_KIND[48:58] = 2
BY_KIND[65:91] = BY_KIND[97:123] = BY_KIND[128:] = 1

_tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64; the usual length is kept."""
    size = max(n, BLOCK_BYTES)
    if size in _tables:
        return _tables[size]
    made = []
    for base in (_BASE, _INVERSE):
        p = np.full(size, base, dtype=np.uint64)
        p[0] = 1
        made.append(np.multiply.accumulate(p))
    if size == BLOCK_BYTES:
        _tables[size] = (made[0], made[1])
    return made[0], made[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (in place on a fresh array)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def _blocks(texts: Sequence[bytes]) -> Iterator[tuple[int, int]]:
    first, size = 0, 0
    for i, t in enumerate(texts):
        if i > first and size + len(t) + 1 > BLOCK_BYTES:
            yield first, i
            first, size = i, 0
        size += len(t) + 1
    if len(texts) > first:
        yield first, len(texts)


def word_hashes(texts: Sequence[bytes], kinds: np.ndarray = BLANK_SEPARATED,
                fold: np.ndarray = LOWER) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash every word of every text: (index of the first text, hashes, word offsets of its texts)."""
    for first, last in _blocks(texts):
        own = texts[first:last]
        buf = np.frombuffer(b"\n".join(own) + b"\n", dtype=np.uint8)
        power, inverse = _powers(len(buf))
        kind = kinds[buf]
        new = np.empty(len(buf), dtype=bool)
        new[0] = True
        np.not_equal(kind[1:], kind[:-1], out=new[1:])
        edges = np.flatnonzero(new)
        ends = np.append(edges[1:], len(buf))
        word = kind[edges] != 0
        starts, ends = edges[word], ends[word]
        total = np.zeros(len(buf) + 1, dtype=np.uint64)
        np.cumsum((fold[buf].astype(np.uint64) + np.uint64(1)) * power[: len(buf)], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * inverse[starts])
        stops = np.cumsum(np.fromiter((len(t) + 1 for t in own), dtype=np.int64, count=len(own)))
        yield first, hashes, np.append(0, np.searchsorted(starts, stops))


def shingle_sets(texts: Sequence[bytes], width: int) -> Iterator[np.ndarray]:
    """The sorted distinct ``width``-word shingles of each text, as hashes.

    A text of fewer words gives its whole sequence as one shingle, one without words none.
    """
    places = [np.uint64((2 * i + 1) * _BASE % (1 << 64)) for i in range(width)]
    for _, h, at in word_hashes(texts):
        grams = np.zeros(max(0, len(h) - width + 1), dtype=np.uint64)
        for i in range(width):
            grams += mix(h[i: i + len(grams)] + places[i])
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= width:
                yield np.unique(grams[a: b - width + 1])
            elif b > a:
                yield np.array([sum(int(x) * (i + 3) for i, x in enumerate(h[a:b])) + b - a & (1 << 64) - 1], dtype=np.uint64)
            else:
                yield grams[:0]
