"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The top bits of a hash select a bucket. A 16-bit register stores the leading zero count and the mantissa (the
bits after the first 1) of each bucket's minimum hash. Sketches are densified: an empty bucket copies another's
register, following its own fixed random probe order, so LSH bands are as selective for small sets as for
large ones.

    register = densified flag (1 bit) | leading zeros (5 bits) | mantissa (10 bits)
"""

from __future__ import annotations

import math

import numpy as np

from numeraire.llm.ragged import Ragged
from numeraire.llm.words import GOLDEN_RATIO, mix64

BUCKET_BITS, MANTISSA_BITS, MAX_ZEROS = 8, 10, 31
BUCKETS = 2**BUCKET_BITS
DENSIFIED_FLAG = 2**15
REGISTER_BYTES = 2

# False negative probability for a pair exactly at the threshold, applied separately to banding and estimation.
MAX_MISS_PROBABILITY = 3e-6

# Entry (i, j) is rank * BUCKETS + i, where rank is the position of bucket i in bucket j's probe order.
_DENSIFICATION_ORDER = (
    mix64(np.arange(BUCKETS**2, dtype=np.uint64) * GOLDEN_RATIO)
    .reshape(BUCKETS, BUCKETS)
    .argsort(axis=0)
    * BUCKETS
    + np.arange(BUCKETS)[:, None]
).astype(np.uint16)


def compute_sketches(hash_sets: Ragged) -> np.ndarray:
    """Compute a row of registers for each row of sorted, distinct hashes."""
    register_indices = hash_sets.owners() * BUCKETS + (
        hash_sets.values >> (64 - BUCKET_BITS)
    ).view(np.int64)
    min_indices = np.flatnonzero(np.diff(register_indices, prepend=-1))
    suffixes = hash_sets.values[min_indices] << BUCKET_BITS
    zeros = MAX_ZEROS - np.frexp(suffixes >> (64 - MAX_ZEROS))[1].astype(np.uint64)
    registers = np.full((len(hash_sets), BUCKETS), DENSIFIED_FLAG, np.uint16)
    registers.put(
        register_indices[min_indices],
        zeros << MANTISSA_BITS | suffixes << (zeros + 1) >> (64 - MANTISSA_BITS),
    )

    is_filled = registers < DENSIFIED_FLAG
    for row in np.flatnonzero(is_filled.any(axis=1) & ~is_filled.all(axis=1)):
        source_buckets = _DENSIFICATION_ORDER[is_filled[row]].min(axis=0) % BUCKETS
        np.copyto(
            registers[row],
            registers[row].take(source_buckets) | DENSIFIED_FLAG,
            where=~is_filled[row],
        )
    return registers


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity as the fraction of non-empty buckets that match, corrected for collisions."""
    num_matches = np.count_nonzero((left == right) & (left < DENSIFIED_FLAG), axis=-1)
    num_filled = np.count_nonzero(left & right < DENSIFIED_FLAG, axis=-1)
    # Only buckets whose minimum hashes actually differ can collide by chance.
    collisions = expected_collisions(left_size, right_size)
    return (num_matches - collisions) / np.maximum(num_filled - collisions, 1e-9)


def expected_collisions(left_size: np.ndarray, right_size: np.ndarray) -> np.ndarray:
    """Return the expected number of matching registers between two disjoint sets of the given sizes.

    A bucket's minimum hash is exponentially distributed. For each leading zero count, this integrates the
    product of the two densities over that hash range and multiplies it by the width of one mantissa step.
    """
    left_rate = np.asarray(left_size) / BUCKETS
    right_rate = np.asarray(right_size) / BUCKETS
    lower_bounds = 0.5 ** np.arange(1, MAX_ZEROS + 2)
    total_rate = np.maximum(left_rate + right_rate, 1e-9)
    survival = np.exp(-total_rate[..., None] * lower_bounds)
    return (
        BUCKETS
        * left_rate
        * right_rate
        / total_rate
        * ((survival - survival**2) @ lower_bounds)
        / 2**MANTISSA_BITS
    )


def band_width(threshold: float) -> int:
    """Return the widest band, in registers, that meets ``MAX_MISS_PROBABILITY`` at the threshold, or 1 if none does."""
    valid_widths = [
        width
        for width in range(1, BUCKETS + 1)
        if (1 - threshold**width) ** (BUCKETS // width) <= MAX_MISS_PROBABILITY
    ]
    return max(valid_widths, default=1)


def lowest_estimate(threshold: float) -> float:
    """Return a high-probability lower bound on the Jaccard estimate of a pair at the threshold."""
    binomial_pmf = [
        math.comb(BUCKETS, n) * threshold**n * (1 - threshold) ** (BUCKETS - n)
        for n in range(BUCKETS)
    ]
    return (
        int(np.searchsorted(np.cumsum(binomial_pmf), MAX_MISS_PROBABILITY)) - 1
    ) / BUCKETS
