"""SetSketch registers: similarity and cardinality in one mergeable sketch.

Each register takes, over the elements of a set, the least of exponentially
distributed hashes and keeps the truncated logarithm of it to a base just above 1.
The register of a union is the larger of two, and registers of two sets agree
about as often as their Jaccard similarity, so groups of registers can serve as
locality-sensitive keys.
"""

from __future__ import annotations

import numpy as np

BASE, RATE, LARGEST = 1.001, 20.0, 65_535
BANDS, ROWS = 30, 5
REGISTERS = BANDS * ROWS
_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, REGISTERS, dtype=np.uint32)
#: Similarities at which the likelihood is evaluated.
GRID = np.linspace(0.0, 1.0, 101)


def least_hashes(elements: np.ndarray) -> np.ndarray:
    """For each register the least hash over ``elements`` (uint64), as 32-bit integers."""
    high = (elements >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for start in range(0, len(high), 1024):
        hashes = high[start : start + 1024, None] * _FACTORS
        hashes += _OFFSETS
        np.minimum(least, hashes.min(axis=0), out=least)
    return least


def registers(least: np.ndarray) -> np.ndarray:
    """Truncated logarithms of the exponential variates behind ``least``."""
    uniform = (least.astype(np.float64) + 0.5) / 2**32
    exponential = -np.log1p(-uniform) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, LARGEST).astype("<u2")


def similarity_likelihood(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Log-likelihood of each similarity in ``GRID`` for pairs of sketches (rows of a and b).

    It follows from how many registers are larger, smaller and equal, and from
    the known sizes of the sets; impossible similarities have minus infinity.
    """
    larger, smaller = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share_a, share_b = (size_a / (size_a + size_b))[:, None], (size_b / (size_a + size_b))[:, None]
    possible = GRID <= np.minimum(share_a / share_b, share_b / share_a) + 1e-9

    def exceeds(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    more, less = exceeds(share_a - share_b * GRID), exceeds(share_b - share_a * GRID)
    same = np.clip(1 - more - less, 1e-12, 1)
    score = larger * np.log(np.clip(more, 1e-12, 1)) + smaller * np.log(np.clip(less, 1e-12, 1)) + (REGISTERS - larger - smaller) * np.log(same)
    return np.where(possible, score, -np.inf)


def may_reach(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float, doubt: float = 12.0) -> np.ndarray:
    """Whether pairs may be as similar as ``similarity``.

    False only if such a similarity is less likely than the best estimate by a factor of
    e to the power ``doubt``, about five standard errors.
    """
    score = similarity_likelihood(a, b, size_a, size_b)
    reaching = score[:, GRID >= similarity - 0.005].max(axis=1)
    return reaching >= score.max(axis=1) - doubt
