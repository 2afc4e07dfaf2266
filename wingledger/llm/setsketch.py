"""SetSketch: a mergeable sketch of small registers for estimating the Jaccard similarity of sets.

See Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021). Each element is hashed to an
exponentially distributed value per register. A register stores the minimum, quantized to a power of ``BASE``:
``floor(1 - log(minimum, BASE))``. The sketch of a union is therefore the element-wise maximum of the sketches.
"""

import math

import numpy as np

from wingledger.llm.shingles import minhash_signature

BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

# Reject a pair if its estimated similarity is e**16 times as likely as the threshold (1 in 10 million false negatives).
_REJECTION_THRESHOLD = 16.0
_SEARCH_STEPS = 10


def compute_registers(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute a set's sketch, with one register per multiplier. An empty set yields all zeros."""
    uniform = (minhash_signature(shingles, multipliers) + 0.5) / 2**32
    exponential = -np.log1p(-uniform) / RATE
    return (
        np.floor(1 - np.log(exponential) / math.log(BASE))
        .clip(0, np.iinfo(REGISTER_DTYPE).max)
        .astype(REGISTER_DTYPE)
    )


def merge(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their sets' union."""
    return np.maximum(one, other)


def compare_sketches(
    one: np.ndarray, other: np.ndarray, one_size: np.ndarray, other_size: np.ndarray
) -> np.ndarray:
    """Return a column per pair: greater, less and equal register counts, and the first set's fraction of total size."""
    greater = np.count_nonzero(one > other, axis=1)
    less = np.count_nonzero(one < other, axis=1)
    return np.stack(
        [
            greater,
            less,
            one.shape[1] - greater - less,
            one_size / (one_size + other_size),
        ]
    )


def estimate_jaccard(stats: np.ndarray) -> np.ndarray:
    """Estimate each pair's Jaccard similarity from ``compare_sketches`` output by maximizing the unimodal likelihood."""
    low = np.zeros(stats.shape[1])
    high = _jaccard_upper_bound(stats)
    for _ in range(_SEARCH_STEPS):
        mid = (low + high) / 2
        is_increasing = _log_likelihood(stats, mid * (1 + 1e-6)) > _log_likelihood(
            stats, mid
        )
        low = np.where(is_increasing, mid, low)
        high = np.where(is_increasing, high, mid)
    return (low + high) / 2


def may_reach(
    one: np.ndarray,
    other: np.ndarray,
    one_size: np.ndarray,
    other_size: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the sketch pairs, given as rows of bytes, whose similarity may be at least ``threshold``."""
    stats = compare_sketches(
        one.view(REGISTER_DTYPE), other.view(REGISTER_DTYPE), one_size, other_size
    )
    is_candidate = _jaccard_upper_bound(stats) >= threshold - 1e-9
    cutoff = _log_likelihood(stats, threshold) + _REJECTION_THRESHOLD
    # The empirical frequencies give an upper bound on the likelihood, so most pairs can skip the search.
    counts = stats[:3]
    ambiguous = is_candidate & (
        (counts * np.log(np.maximum(counts, 1) / counts.sum(axis=0))).sum(axis=0)
        > cutoff
    )
    estimate = estimate_jaccard(stats[:, ambiguous])
    is_candidate[ambiguous] = (estimate >= threshold) | (
        _log_likelihood(stats[:, ambiguous], estimate) <= cutoff[ambiguous]
    )
    return is_candidate


def _jaccard_upper_bound(stats: np.ndarray) -> np.ndarray:
    return np.minimum(stats[3], 1 - stats[3]) / np.maximum(stats[3], 1 - stats[3])


def _log_likelihood(stats: np.ndarray, jaccard: np.ndarray | float) -> np.ndarray:
    greater, less, equal, size_fraction = stats
    first_only = size_fraction - (1 - size_fraction) * jaccard
    second_only = 1 - size_fraction - size_fraction * jaccard
    p_greater, p_less = (
        -np.log1p(-fraction * (BASE - 1) / BASE) / math.log(BASE)
        for fraction in (first_only, second_only)
    )
    outcomes = ((greater, p_greater), (less, p_less), (equal, 1 - p_greater - p_less))
    return sum(
        count * np.log(np.maximum(probability, 1e-12))
        for count, probability in outcomes
    )
