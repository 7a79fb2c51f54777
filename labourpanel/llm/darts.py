"""DartMinHash (Christiani, 2020): weighted minwise hashing in time roughly linear in signature size plus set size.

Each element's hash seeds a Poisson process of points ("darts") in the weight-rank plane. A dart hits a set if it lies
below that element's weight. Each dart is assigned to one signature coordinate, which keeps its lowest-ranked hit.
The probability that two sets agree in a coordinate equals their weighted Jaccard similarity. Darts are generated
in batches of increasing rank, stopping once every coordinate has a hit.
"""

import math
from itertools import count

import numpy as np

from labourpanel.llm.text import concat_ranges, splitmix64

# Odd multipliers that separate hash inputs along the weight and rank axes and between bands.
_WEIGHT_STEP = np.uint64(0x9E3779B97F4A7C15)
_TIME_STEP = np.uint64(0xD1B54A32D192ED03)

# Poisson(1) inverse CDF lookup table: maps 16 random bits to the number of darts in a unit cell.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.int8)

_NO_HIT_TIME = np.iinfo(np.int64).max


def split_into_unit_strips(
    elements: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split each weight into unit-height strips. Return each strip's hash and the weight remaining above its base."""
    strip_counts = np.ceil(weights).astype(np.int64)
    strip_indices = concat_ranges(strip_counts)
    hashes = splitmix64(
        np.repeat(elements, strip_counts) + strip_indices.view(np.uint64) * _WEIGHT_STEP
    )
    return hashes, np.repeat(weights, strip_counts) - strip_indices


def compute_minhash_signature(
    elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Return the minimum hit rank for each of ``num_hashes`` coordinates, given a non-empty set of positive weights.

    A dart's 64 random bits encode its height (12), its coordinate (16) and its rank within its unit cell (36).
    """
    strip_hashes, heights = split_into_unit_strips(elements, weights)
    has_fractional_weights = heights.min() < 1
    signature = np.full(num_hashes, _NO_HIT_TIME)
    # By the coupon collector's bound, one batch of this size hits every coordinate with about 70% probability.
    batch_size = math.ceil(num_hashes * (math.log(num_hashes) + 1) / weights.sum())
    for start in count(step=batch_size):
        cell_ranks = np.arange(start, start + batch_size, dtype=np.uint64)
        cell_hashes = splitmix64(
            cell_ranks[:, None] * _TIME_STEP + strip_hashes
        ).ravel()
        dart_counts = _POISSON_DART_COUNTS[cell_hashes.view(np.int64) & 0xFFFF].astype(
            np.int64
        )
        darts = splitmix64(
            np.repeat(cell_hashes, dart_counts)
            + concat_ranges(dart_counts).view(np.uint64)
        )
        darts_per_rank = dart_counts.reshape(batch_size, -1).sum(axis=1)
        ranks = (
            np.repeat(cell_ranks << np.uint64(36), darts_per_rank)
            | darts >> np.uint64(28)
        ).view(np.int64)
        bits = darts.view(np.int64)
        if has_fractional_weights:
            ranks[
                (bits & 0xFFF)
                >= np.repeat(np.tile(heights, batch_size), dart_counts) * 0x1000
            ] = _NO_HIT_TIME
        np.minimum.at(signature, (bits >> 12 & 0xFFFF) * num_hashes >> 16, ranks)
        if signature.max() < _NO_HIT_TIME:
            return signature


def compute_lsh_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return one LSH key per row and band. Two rows share a key when they agree in all coordinates of that band."""
    coordinates = (
        signatures.view(np.uint64)
        + np.arange(signatures.shape[1], dtype=np.uint64) * _TIME_STEP
    )
    return (
        splitmix64(coordinates)
        .reshape(len(signatures), bands, signatures.shape[1] // bands)
        .sum(axis=2)
        .view(np.int64)
    )
