"""Sets of word shingles as 64-bit hashes, by array arithmetic on the text's bytes."""

from __future__ import annotations

import re

import numpy as np

PIECE_BYTES = 1_000_000
MULTIPLIER = 0x9E3779B97F4A7C15
_GAP = re.compile(rb"[\x20\x09-\x0D]")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_GAP = np.zeros(256, bool)
_IS_GAP[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of each value; a bijection on 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    powers = np.full(count, MULTIPLIER, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_POWERS = _powers(256)


def _piece_words(data: bytes) -> np.ndarray:
    raw = np.frombuffer(data, np.uint8)
    gap = _IS_GAP[raw]
    edge = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    starts, lengths = edge[::2], edge[1::2] - edge[::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    letters = _LOWER[raw[~gap]].astype(np.uint64) + np.uint64(1)
    return mix(np.add.reduceat(letters * powers[place], first))


def word_hashes(text: str | None) -> np.ndarray:
    """A hash per word of ``text``, with A-Z lower-cased; long texts are read in pieces."""
    data = (text or "").encode("utf-8", "surrogatepass")
    if len(data) <= PIECE_BYTES:
        return _piece_words(data)
    pieces, start = [], 0
    while start < len(data):
        cut = _GAP.search(data, start + PIECE_BYTES)
        end = cut.start() if cut else len(data)
        pieces.append(_piece_words(data[start:end]))
        start = end
    return np.concatenate(pieces)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words, sorted.

    Fewer words are one shingle together; without words the set is empty.
    """
    words = word_hashes(text)
    size = min(size, len(words))
    if not size:
        return words
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        shingles = mix(shingles * np.uint64(MULTIPLIER) + words[i : len(words) - size + 1 + i])
    return np.unique(shingles)
