"""DartMinHash (Christiani, 2020): weighted MinHash signatures in about `k log k + size` time instead of `k * size`.

Each element has a *weight* by *rank* plane with a unit-density Poisson process of points, called darts.
Darts are derived from hashes, so they are identical for all sets. A dart hits a set if it falls within
the element's weight, and each dart is assigned to one signature coordinate. Each coordinate keeps its
minimum-rank dart, and the probability that two sets keep the same dart equals their weighted Jaccard
similarity.

The weight axis is split into regions of doubling width, and each region into cells of unit area. Darts
are only generated for cells below a rank limit, which decreases as the set's total weight grows.
"""

import math

import numpy as np

from latewatch.llm.arrays import hash_pairs, expand_counts

# Inverse CDF lookup table that maps a uniform 16-bit value to a cell's dart count, which is Poisson with mean 1.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)])
_DART_COUNT_TABLE = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)


def _generate_darts(
    elements: np.ndarray,
    weights: np.ndarray,
    rank_limits: np.ndarray,
    n_coordinates: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, coordinate and rank of each dart within its element's weight and rank limit."""
    element_idx, region = expand_counts(np.ceil(np.log2(1 + weights)).astype(np.int64))
    width = np.exp2(region)
    coverage = (weights[element_idx] + 1) / width - 1
    rank_limit = rank_limits[element_idx]

    region_idx, cell = expand_counts(np.ceil(rank_limit * width).astype(np.int64))
    cell_hashes = hash_pairs(
        hash_pairs(elements[element_idx], region)[region_idx], cell
    )
    cell_idx, dart = expand_counts(
        _DART_COUNT_TABLE.take((cell_hashes >> 48).view(np.int64)).astype(np.int64)
    )
    bits = hash_pairs(cell_hashes[cell_idx], dart).view(np.int64)
    region_idx = region_idx[cell_idx]

    ranks = (cell[cell_idx] + (bits & 0x3FFFFFFF) / 2**30) / width[region_idx]
    hits = np.flatnonzero(
        (ranks < rank_limit[region_idx])
        & ((bits >> 30 & 0x3FFF) < 2**14 * coverage[region_idx])
    )
    return (
        element_idx[region_idx[hits]],
        (bits[hits] >> 44 & 0xFFFFF) * n_coordinates >> 20,
        ranks[hits],
    )


def signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    n_sets: int,
    n_coordinates: int,
) -> np.ndarray:
    """Return one signature per weighted set: the minimum dart rank of each coordinate, or infinity for an empty set.

    Elements must be unique within a set. Any positive weights are valid, but those of about 1 or more are fastest.
    """
    ranks = np.full((n_sets, n_coordinates), np.inf)
    total_weights = np.bincount(set_ids, weights, n_sets)
    n_darts = n_coordinates * (math.log(n_coordinates) + 2)
    while len(set_ids):
        element_idx, coordinate, rank = _generate_darts(
            elements, weights, n_darts / total_weights[set_ids], n_coordinates
        )
        np.minimum.at(
            ranks.ravel(), set_ids[element_idx] * n_coordinates + coordinate, rank
        )
        needs_retry = np.isinf(ranks).any(axis=1)[set_ids]
        set_ids = set_ids[needs_retry]
        elements = elements[needs_retry]
        weights = weights[needs_retry]
        n_darts = 1.5 * n_darts
    return ranks


def compute_band_hashes(ranks: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one hash per set and LSH band, computed from the band's index and its signature values."""
    bands = ranks.view(np.uint64).reshape(len(ranks), n_bands, -1)
    band_hashes = np.broadcast_to(np.arange(n_bands, dtype=np.uint64), bands.shape[:2])
    for row in range(bands.shape[2]):
        band_hashes = hash_pairs(band_hashes, bands[:, :, row])
    return band_hashes.view(np.int64)
