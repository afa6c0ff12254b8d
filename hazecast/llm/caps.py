"""Spherical-cap filters from random product codes, based on Becker, Ducas, Gama and Laarhoven, "New
Directions in Nearest Neighbor Searching with Applications to Lattice Sieving" (2016).

A filter is a direction, and a vector passes it if their inner product exceeds a threshold. A code's
directions are all concatenations of one codeword per block of coordinates. There are millions, but
those that a vector passes can be listed from its few hundred inner products with the codewords.
"""

import math
from dataclasses import dataclass

import numpy as np

from hazecast.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# Fewer blocks make the filters more independent, but need more codewords for the same filter count.
_LEAST_BLOCKS, _MOST_CODEWORDS = 3, 512
_MIN_DIMENSIONS = 64
_FILTERS_PER_VECTOR = 512
_TRIAL_PAIRS = 4000


@dataclass(frozen=True)
class SphericalCapFilters:
    """A set of product codes. ``codewords`` has shape (codes, blocks, block size, codewords).

    After the ``rotation``, each code permutes the coordinates by its own row of ``orders``. With a
    shared permutation, a vector spread unevenly across blocks would pass few filters of any code.
    """

    rotation: np.ndarray
    orders: np.ndarray
    codewords: np.ndarray
    threshold: float

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter ids of every filter that each unit vector passes."""
        num_blocks, block_size, num_codewords = self.codewords.shape[1:]
        rotated = (vectors @ self.rotation).astype(np.float32)
        decoded = []
        for permutation, code in zip(self.orders, self.codewords):
            subvectors = rotated.take(permutation, axis=1).reshape(
                len(vectors), num_blocks, block_size
            )
            decoded.append(
                list_decode(subvectors.transpose(1, 0, 2) @ code, self.threshold)
            )
        rows, filter_ids = (np.concatenate(parts) for parts in zip(*decoded))
        return rows, filter_ids + num_codewords**num_blocks * lengths_to_segment_ids(
            [len(part) for part, _ in decoded]
        )


def design_filters(
    dimensions: int, population: int, cosine: float, recall: float, seed: int
) -> SphericalCapFilters:
    """Build filters so that a pair at similarity ``cosine`` shares one with probability ``recall``.

    The code size scales with ``population``, so unrelated vectors rarely collide at any scale, and
    a vector passes one filter per code on average. The number of codes is derived from a single
    code's estimated recall on random pairs at that similarity.
    """
    rng = np.random.default_rng([seed, dimensions])
    num_directions = max(population, 1) * _FILTERS_PER_VECTOR
    num_blocks = max(
        _LEAST_BLOCKS, math.ceil(math.log(num_directions, _MOST_CODEWORDS))
    )
    block_size = math.ceil(max(dimensions, _MIN_DIMENSIONS) / num_blocks)
    padded_dims = block_size * num_blocks
    num_codewords = math.ceil(num_directions ** (1 / num_blocks))
    threshold = _cap_threshold(padded_dims, 1 / num_codewords**num_blocks)

    def sample_filters(num_codes: int, rotation: np.ndarray) -> SphericalCapFilters:
        codewords = rng.standard_normal(
            (num_codes, num_blocks, block_size, num_codewords), np.float32
        )
        codewords /= np.linalg.norm(codewords, axis=2, keepdims=True) * math.sqrt(
            num_blocks
        )
        return SphericalCapFilters(
            rotation,
            rng.random((num_codes, padded_dims)).argsort(),
            codewords,
            threshold,
        )

    recall_per_code = _estimate_recall_lower_bound(
        sample_filters(1, np.eye(padded_dims)), cosine, rng
    )
    rotation = np.linalg.qr(rng.standard_normal((padded_dims, dimensions)))[0].T
    return sample_filters(
        math.ceil(math.log(1 - recall) / math.log(1 - recall_per_code)), rotation
    )


def list_decode(scores: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Find all combinations of one codeword per block whose scores sum to at least ``threshold``.

    ``scores`` has shape (blocks, vectors, codewords). A partial combination is pruned as soon as
    the best codewords of the remaining blocks can no longer bring it to the threshold.
    """
    max_scores = scores.max(axis=2)
    slack = max_scores.sum(axis=0) - threshold
    feasible = np.flatnonzero(slack >= 0)
    rows = np.arange(len(feasible))
    filter_ids = np.zeros(len(feasible), np.int64)
    remaining = slack[feasible]
    for score_gaps in max_scores[:, feasible, None] - scores[:, feasible]:
        candidate_rows, codeword_ids = np.nonzero(score_gaps <= slack[feasible, None])
        counts = np.bincount(candidate_rows, minlength=len(feasible))
        parents = lengths_to_segment_ids(counts[rows])
        codeword_ids = codeword_ids[
            concat_ranges(lengths_to_offsets(counts)[rows], counts[rows])
        ]
        remaining = remaining[parents] - score_gaps[rows[parents], codeword_ids]
        rows = rows[parents]
        filter_ids = filter_ids[parents] * scores.shape[2] + codeword_ids
        rows = rows[remaining >= 0]
        filter_ids = filter_ids[remaining >= 0]
        remaining = remaining[remaining >= 0]
    return feasible[rows], filter_ids


def _cap_threshold(dimensions: int, area_fraction: float) -> float:
    """Return the inner-product threshold of a cap covering ``area_fraction`` of the unit sphere."""
    cosines = np.linspace(1, -1, 200_001)
    cumulative_mass = np.cumsum((1 - cosines**2) ** ((dimensions - 3) / 2))
    return float(
        cosines[np.searchsorted(cumulative_mass, area_fraction * cumulative_mass[-1])]
    )


def _estimate_recall_lower_bound(
    filters: SphericalCapFilters, cosine: float, rng: np.random.Generator
) -> float:
    anchors, orthogonal = rng.standard_normal((2, _TRIAL_PAIRS, len(filters.rotation)))
    anchors /= np.linalg.norm(anchors, axis=1, keepdims=True)
    orthogonal -= (orthogonal * anchors).sum(axis=1, keepdims=True) * anchors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    neighbours = cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal
    match_keys = (
        rows + _TRIAL_PAIRS * filter_ids
        for rows, filter_ids in map(filters.passed, (anchors, neighbours))
    )
    num_matched = len(np.unique(np.intersect1d(*match_keys) % _TRIAL_PAIRS))
    if num_matched < 20:
        raise ValueError(
            f"a cosine of {cosine} is too low to be found with cap filters"
        )
    # Subtract two standard errors to meet the target recall with confidence, not just on average.
    return (num_matched - 2 * math.sqrt(num_matched)) / _TRIAL_PAIRS
