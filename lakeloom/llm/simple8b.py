"""Simple-8b coding of non-negative integers into 64-bit words.

The top four bits of a word select how many values it holds and how wide they
are; the other 60 bits hold the values, the first in the lowest bits.  A value
wider than 60 bits is escaped: its word holds a position in a side list.
Values are coded in blocks of ``BLOCK`` that start on a word of their own, so a
reader can decode all words at once, or one block alone by its offset.
"""

from __future__ import annotations

import numpy as np

BLOCK = 1024
#: Values per word by selector, widest packing first; each value has 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = 15
PAYLOAD = np.uint64(60)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the first word of each block, and escaped values of ``values`` (uint64)."""
    values = np.asarray(values, np.uint64)
    n = len(values)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.uint64)
    at = np.arange(n, dtype=np.int32)
    block_end = np.minimum((at // BLOCK + 1) * BLOCK, n).astype(np.int32)
    # For each position the selector of the fullest word that can start there.
    selector = np.full(n, ESCAPE, np.uint8)
    widest = int(values.max()).bit_length()
    for s in range(len(COUNTS) - 1, -1, -1):
        count, width = int(COUNTS[s]), int(WIDTHS[s])
        fits = at + count <= block_end
        if width < widest:
            wide = np.where(values >> np.uint64(width) != 0, at, np.int32(n))
            fits &= np.minimum.accumulate(wide[::-1])[::-1] >= at + count
        selector[fits] = s
        if not fits.any():
            break
    step = np.where(selector == ESCAPE, 1, COUNTS[np.minimum(selector, len(COUNTS) - 1)])
    # Walk all blocks side by side, one word at a time.
    first = np.arange(0, n, BLOCK)
    end, starts, cursor = np.minimum(first + BLOCK, n), [], first
    while len(cursor):
        starts.append(cursor)
        cursor = cursor + step[cursor]
        alive = cursor < end
        cursor, end = cursor[alive], end[alive]
    starts = np.sort(np.concatenate(starts))
    chosen = selector[starts]
    words = chosen.astype(np.uint64) << PAYLOAD
    for s, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist(), strict=True)):
        rows = np.flatnonzero(chosen == s)
        if len(rows):
            packed = values[starts[rows, None] + np.arange(count)] << (np.arange(count, dtype=np.uint64) * np.uint64(width))
            words[rows] |= np.bitwise_or.reduce(packed, axis=1)
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(starts, first).astype(np.int32), values[starts[escaped]]


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The values of ``words``: whole blocks, or all of them."""
    chosen = (words >> PAYLOAD).astype(np.int64)
    counts = np.where(chosen == ESCAPE, 1, COUNTS[np.minimum(chosen, len(COUNTS) - 1)])
    starts = np.cumsum(counts) - counts
    out = np.zeros(int(counts.sum()), np.uint64)
    for s, (count, width) in enumerate(zip(COUNTS.tolist(), WIDTHS.tolist(), strict=True)):
        rows = np.flatnonzero(chosen == s)
        if len(rows):
            shifts = np.arange(count, dtype=np.uint64) * np.uint64(width)
            out[starts[rows, None] + np.arange(count)] = (words[rows, None] >> shifts) & np.uint64((1 << width) - 1)
    rows = np.flatnonzero(chosen == ESCAPE)
    out[starts[rows]] = escapes[(words[rows] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out
