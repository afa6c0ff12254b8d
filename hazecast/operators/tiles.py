"""Task-local search within a single tile for the grouped nearest-neighbour join."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

# Maximum number of pairwise distances to compute at a time.
_MAX_PAIRS = 1 << 15


def find_nearest_indices(
    tile: pa.Table, axes: Sequence[str], miles: float, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of points and their nearest in-range targets in the same ``_group``.

    A target counts as nearest if its squared distance is within ``tolerance`` of the minimum.
    """
    coords = np.array([tile[axis].to_numpy() for axis in axes])
    is_point = tile["_is_point"].to_numpy()
    group_ids = tile["_group"].combine_chunks().dictionary_encode().indices.to_numpy()
    pairs = [np.empty((2, 0), np.intp)]
    for indices in np.split(
        np.argsort(group_ids), np.cumsum(np.bincount(group_ids))[:-1]
    ):
        pairs += _iter_nearest_pairs(
            coords,
            indices[is_point[indices]],
            indices[~is_point[indices]],
            miles,
            tolerance,
        )
    return tuple(np.hstack(pairs))


def _iter_nearest_pairs(
    coords: np.ndarray,
    point_indices: np.ndarray,
    target_indices: np.ndarray,
    miles: float,
    tolerance: float,
) -> Iterator[np.ndarray]:
    """Yield nearest pairs, bisecting points and pruning targets until brute force is cheap."""
    if not (len(point_indices) and len(target_indices)):
        return
    point_coords = coords.take(point_indices, axis=1)
    target_coords = coords.take(target_indices, axis=1)
    if (
        len(point_indices) == 1
        or len(point_indices) * len(target_indices) <= _MAX_PAIRS
    ):
        sq_distances = sum(
            (p[:, None] - t) ** 2 for p, t in zip(point_coords, target_coords)
        )
        upper_bound = np.minimum(
            sq_distances.min(axis=1, keepdims=True) + tolerance, miles**2
        )
        rows, cols = np.divmod(
            np.flatnonzero(sq_distances <= upper_bound), len(target_indices)
        )
        yield np.array([point_indices[rows], target_indices[cols]])
        return
    for half in np.array_split(
        np.argsort(point_coords[np.ptp(point_coords, axis=1).argmax()]), 2
    ):
        is_candidate = _candidate_target_mask(
            point_coords[:, half], target_coords, miles, tolerance
        )
        yield from _iter_nearest_pairs(
            coords, point_indices[half], target_indices[is_candidate], miles, tolerance
        )


def _candidate_target_mask(
    point_coords: np.ndarray, target_coords: np.ndarray, miles: float, tolerance: float
) -> np.ndarray:
    """Return a mask of targets that are in range of the points' bounding box and not dominated.

    The target nearest the box centre dominates another throughout the box if it is closer even at
    the corner most favourable to the other target (Kanungo et al., 2002).
    """
    low = point_coords.min(axis=1, keepdims=True)
    high = point_coords.max(axis=1, keepdims=True)
    central_target = target_coords[
        :, [_squared_norm(target_coords - (low + high) / 2).argmin()]
    ]
    corner = np.where(target_coords > central_target, high, low)
    not_dominated = (
        _squared_norm(target_coords - corner)
        <= _squared_norm(central_target - corner) + tolerance
    )
    return not_dominated & (
        _squared_norm(target_coords - target_coords.clip(low, high)) <= miles**2
    )


def _squared_norm(vectors: np.ndarray) -> np.ndarray:
    return (vectors * vectors).sum(axis=0)
