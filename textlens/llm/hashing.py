"""Hashes of words and word windows, vectorized over the bytes of one text.

Words are runs of characters other than the ASCII white space ``\\x20`` and
``\\x09`` to ``\\x0D``. A word's hash depends on its bytes alone, so equal words
hash alike in every text, process and run.
"""

from __future__ import annotations

import re

import numpy as np

PIECE_BYTES = 1 << 20
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & _MASK, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWER = _powers(_BASE, PIECE_BYTES + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), PIECE_BYTES + 1)
_BYTE_CODES = np.random.default_rng(20250101).integers(1, _MASK, 256, dtype=np.uint64)
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_SPACES = tuple(bytes([k]) for k in np.flatnonzero(~_IN_WORD))
_SPACE = re.compile(rb"[\x20\x09-\x0D]")
_NEXT_WORD = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _piece_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _IN_WORD.take(data)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[0::2], edges[1::2]
    power, inverse = _POWER, _INVERSE
    if len(data) > PIECE_BYTES:
        power, inverse = (_powers(base, len(data) + 1) for base in (_BASE, pow(_BASE, -1, 1 << 64)))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES.take(data) * power[:len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start]), start, end


def words_of(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word of UTF-8 ``data``.

    Long texts are taken in pieces that end at white space, so the working
    memory does not grow with the text. A piece without white space is extended to
    the end of its word.
    """
    found, at = [], 0
    while at < len(data):
        stop = min(at + PIECE_BYTES, len(data))
        if stop < len(data):
            cut = max(data.rfind(space, at, stop) for space in _SPACES)
            following = None if cut >= at else _SPACE.search(data, stop)
            stop = cut + 1 if cut >= at else following.start() if following else len(data)
        hashes, start, end = _piece_words(np.frombuffer(data, np.uint8, stop - at, at))
        found.append((hashes, start + at, end + at))
        at = stop
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    if len(found) == 1:
        return found[0]
    return tuple(np.concatenate(part) for part in zip(*found))


def windows_of(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter text counts as one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = words[:n] + np.uint64(size)
    for k in range(1, size):
        total *= _NEXT_WORD
        total += words[k:k + n]
    return mix(total)


def long_windows_of(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` of at most a million words, in few steps for any size."""
    n = len(words) - size + 1
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * _POWER[:len(words)], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * _INVERSE[:n])


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for short arrays faster than ``np.unique``."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct word windows of a text, with A-Z in lower case."""
    if not text:
        return np.zeros(0, np.uint64)
    return distinct(windows_of(words_of(text.encode("utf-8", "replace").lower())[0], size))
