"""Character n-grams of words, hashed in numpy, and sums over them.

A text is UTF-8 bytes with A-Z lower-cased and each white-space character a blank. A word's
n-grams include the blank before it and after it, which mark its ends, and never reach into
another word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BLANKS = bytes(32 if c in b" \t\n\v\f\r" else c for c in range(256))
_FACTORS = np.array([2654435761, 2246822519, 3266489917, 668265263, 374761393], np.uint32)
# Bytes of a text handled at once; longer texts are cut between words.
CHUNK = 1 << 20


def chunks(text: str | None) -> Iterator[np.ndarray]:
    """The whole text as byte arrays of bounded size, each starting and ending with a blank.

    Only a single word longer than ``CHUNK`` is cut inside.
    """
    data = (text or "").encode("utf-8", "replace").lower().translate(_BLANKS)
    at = 0
    while at < len(data):
        end = at + CHUNK
        if end < len(data):
            cut = data.rfind(b" ", at, end)
            end = cut if cut > at else end
        yield np.frombuffer(b" " + data[at:end] + b" ", np.uint8)
        at = end


def grams(data: np.ndarray, orders: tuple[int, ...], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the start positions and hashed numbers (below 2**bits) of the n-grams."""
    blank = data == 32
    wide = data.astype(np.uint32)
    for n in orders:
        if len(data) < n:
            continue
        count = len(data) - n + 1
        inside = blank[1:1 + count].copy()
        for k in range(2, n - 1):
            inside |= blank[k:k + count]
        at = np.flatnonzero(~inside)
        mixed = np.full(len(at), n, np.uint32)
        for k in range(n):
            mixed = (mixed ^ wide[at + k]) * _FACTORS[k % len(_FACTORS)]
            mixed ^= mixed >> np.uint32(15)
        yield at, mixed >> np.uint32(32 - bits)


def gram_counts(text: str | None, orders: tuple[int, ...], bits: int) -> np.ndarray:
    """How often each hashed n-gram occurs in the whole text."""
    total = np.zeros(1 << bits, np.int64)
    for data in chunks(text):
        for _, ids in grams(data, orders, bits):
            total += np.bincount(ids, minlength=1 << bits)
    return total


def word_means(data: np.ndarray, values: np.ndarray, orders: tuple[int, ...], bits: int) -> np.ndarray:
    """For each word of a chunk, the mean of its n-grams' ``values``."""
    blank = data == 32
    starts = np.flatnonzero(blank[:-1] & ~blank[1:])
    if not len(starts):
        return np.empty(0)
    sums = np.zeros(len(data))
    counts = np.zeros(len(data), np.int32)
    for at, ids in grams(data, orders, bits):
        sums[at] += values[ids]
        counts[at] += 1
    return np.add.reduceat(sums, starts) / np.maximum(np.add.reduceat(counts, starts), 1)
