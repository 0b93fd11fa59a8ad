"""Vectorised words and shingles of many texts at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. Words are represented by 64-bit
hashes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"  # the same rule as a pattern for Spark's functions
CHUNK_BYTES = 1_000_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(20240607)
_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_PLACE = _RANDOM.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the hash base modulo 2**64, and of its inverse."""
    inverse = pow(_BASE, -1, 2**64)
    out = []
    for base in (_BASE, inverse):
        p = np.full(n, base, dtype=np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def word_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes of all texts with a space after each, starts and ends of all words, index of each text's first word plus the total at the end)."""
    data = np.frombuffer(b" ".join(texts).lower() + b" ", dtype=np.uint8)
    edge = np.flatnonzero(np.diff(_SPACE[data], prepend=True))  # starts and ends alternate
    at = np.cumsum([0] + [len(t) + 1 for t in texts])
    return data, edge[0::2], edge[1::2], np.searchsorted(edge[0::2], at)


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes."""
    n = len(data)
    power, inverse = _powers(1 << max(16, (n - 1).bit_length()))
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE[data] * power[:n], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words of all texts in order, index of each text's first word plus the total at the end)."""
    data, start, end, first = word_spans(texts)
    return hash_spans(data, start, end), first


def in_chunks(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    """The texts as UTF-8, null as empty, in lists of about CHUNK_BYTES; a longer text stands alone."""
    out, size = [], 0
    for t in texts:
        b = (t or "").encode()
        if out and size + len(b) > CHUNK_BYTES:
            yield out
            out, size = [], 0
        out.append(b)
        size += len(b)
    if out:
        yield out


def shingle_sets(texts: Iterable[str | None], size: int = 5) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; the whole text is one shingle if it has fewer words, none if it has no word."""
    for chunk in in_chunks(texts):
        words, first = hashed_words(chunk)
        n = max(0, len(words) - size + 1)
        runs = np.zeros(n, dtype=np.uint64)
        for j in range(size):
            runs += words[j : j + n] * _PLACE[j]
        runs = mix(runs)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            elif b > a:
                few = (words[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
                yield mix(np.array([few], dtype=np.uint64))
            else:
                yield np.zeros(0, dtype=np.uint64)
