"""Executor-side NumPy helpers for ragged arrays and hashing."""

from collections.abc import Callable, Iterator

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each element in the concatenated segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def group_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal rows. Return one representative row index per group and each row's group id."""
    order = np.lexsort(columns[::-1])
    is_group_start = row_change_mask(*(column[order] for column in columns))
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return order[is_group_start], group_ids


def min_by_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    minima = np.full(
        group_ids.max(initial=-1) + 1, np.iinfo(values.dtype).max, values.dtype
    )
    np.minimum.at(minima, group_ids, values)
    return minima


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split into consecutive slices with weight below ``limit``, excluding their last element."""
    starts = np.flatnonzero(
        row_change_mask(lengths_to_offsets(weights)[:-1] // limit)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(weights)])


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the window size.

    The last two subwindows may overlap, so ``combine`` can be a minimum or a hash but not a sum.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix64(first) + second


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    return reduce_sliding_windows(hashes, width, hash_pairs)
