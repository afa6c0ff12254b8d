"""Gradient-boosted regression trees, one ensemble per horizon.

The algorithm matches MLlib's ``GBTRegressor``, but that estimator is single-output, so each horizon
would need its own copy of the samples and its own passes over them. Here the features are binned
once, and each Spark job aggregates the histograms for one tree level across all horizons.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.layout import CHANNELS, HORIZON, INPUT_HOURS
from hazecast.models.samples import Samples
from hazecast.models.scaler import IncompatibleModelError
from hazecast.models.sums import KeyedVectors, sum_vectors
from hazecast.operators.sequences import completeness_mask, map_sample_anchors
from hazecast.operators.splits import TRAIN, SplitFn
from hazecast.session import cached, create_small_df
from hazecast.sources.files import Folder
from hazecast.sources.storage import load_table, store_table

# Input features: every channel at the anchor hour, and the lagged target for each earlier hour.
_INPUT_FEATURES = {
    **{
        name: (INPUT_HOURS - 1, channel_idx)
        for channel_idx, name in enumerate(CHANNELS)
    },
    **{
        f"value_{INPUT_HOURS - 1 - hour}h_ago": (hour, 0)
        for hour in range(INPUT_HOURS - 1)
    },
}
_INPUT_HOUR, _INPUT_CHANNEL = np.array(list(_INPUT_FEATURES.values())).T

_BINS = 32
# Approximate number of training samples used to estimate the quantile bin edges.
_EDGE_SAMPLES = 10_000
# Gains within this relative tolerance count as ties, so summation order does not affect splits.
_TIE_TOLERANCE = 1e-9

_TREE_SCHEMA = (
    "tree int, horizon int, inputs array<int>, cuts array<double>, leaves array<double>"
)
_BINNED_SCHEMA = "bins binary, target binary, starts binary"


@dataclass(frozen=True)
class BoostedForecaster:
    """Full binary trees stored as arrays of shape (tree, horizon, node), with nodes in level order.

    A sample goes right if the node's split feature (``inputs``) exceeds its threshold (``cuts``).
    """

    inputs: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Map (sample, hour, channel) inputs to (sample, horizon) predictions in original units."""
        features = x[:, _INPUT_HOUR, _INPUT_CHANNEL].ravel()
        sample_offsets = np.arange(len(x))[:, None, None] * len(_INPUT_FEATURES)
        num_trees, num_horizons, num_splits = self.cuts.shape
        tree_idx = np.arange(num_trees * num_horizons).reshape(num_trees, num_horizons)
        node = 0
        for _ in range(num_splits.bit_length()):
            flat_idx = tree_idx * num_splits + node
            is_right = features.take(
                sample_offsets + self.inputs.take(flat_idx)
            ) > self.cuts.take(flat_idx)
            node = 2 * node + 1 + is_right
        return self.leaves.take(tree_idx * (num_splits + 1) - num_splits + node).sum(
            axis=1
        )

    def save(self, folder: Folder) -> None:
        """Write the trees and their feature names to a new folder."""
        arrays = self.inputs, self.cuts, self.leaves
        rows = (
            (tree, horizon + 1, *(array[tree, horizon].tolist() for array in arrays))
            for tree, horizon in np.ndindex(self.cuts.shape[:2])
        )
        store_table(create_small_df(folder.spark, rows, _TREE_SCHEMA), folder, "trees")
        folder.publish_json("model.json", {"inputs": list(_INPUT_FEATURES)})

    @classmethod
    def load(cls, folder: Folder) -> "BoostedForecaster":
        metadata = folder.read_json("model.json")
        if metadata["inputs"] != list(_INPUT_FEATURES):
            raise IncompatibleModelError(
                f"the trees read other inputs: {metadata['inputs']}"
            )
        _, _, *arrays = zip(
            *sorted(load_table(folder, "trees", _TREE_SCHEMA).collect())
        )
        return cls(
            *(np.reshape(array, (-1, HORIZON, len(array[0]))) for array in arrays)
        )


def fit_boosted(
    stretches_df: DataFrame,
    split_fn: SplitFn,
    num_trees: int = 5,
    depth: int = 5,
    step_size: float = 0.4,
    seed: int = 0,
) -> BoostedForecaster | None:
    """Fit on all complete training samples using squared loss. Return None if there are none.

    ``stretches_df`` is scanned three times, so it should be a materialized table.
    """
    edges = _bin_edges(stretches_df, split_fn, seed)
    if edges is None:
        return None
    split_features = np.zeros((num_trees, HORIZON, 2**depth - 1), np.intp)
    # During training, split thresholds are stored as bin indices.
    thresholds = np.zeros(split_features.shape, np.uint8)
    leaves = np.zeros((num_trees, HORIZON, 2**depth))
    model = BoostedForecaster(split_features, thresholds, leaves)
    train_df = _mark_selected_samples(
        stretches_df, lambda time: split_fn(time) == TRAIN
    )
    with cached(
        train_df.mapInArrow(partial(_bin_samples, edges), _BINNED_SCHEMA)
    ) as binned_df:
        for tree in range(num_trees):
            # Trees after the first fit the negative loss gradient, which is twice the residual.
            leaves[tree] = _grow_trees(binned_df, model, tree, depth) * (
                2 * step_size if tree else 1
            )
    return BoostedForecaster(split_features, edges[split_features, thresholds], leaves)


def _grow_trees(
    binned_df: DataFrame, model: BoostedForecaster, tree: int, depth: int
) -> np.ndarray:
    """Fit the splits of one tree per horizon in place, and return each leaf's mean residual.

    Histograms have shape (horizon, node, feature, bin). Each entry is a complex number holding the
    residual sum (real part) and sample count (imaginary part), so one addition updates both. Only
    the smaller of two siblings is aggregated; the other is derived by subtraction from the parent.
    """
    summed, parent_histograms = np.ones((HORIZON, 1), bool), None
    for level in range(depth):
        sums = sum_vectors(binned_df, partial(_build_histograms, model, tree, summed))[
            "histograms"
        ]
        histograms = (
            sums.view(complex)
            .reshape(HORIZON, len(_INPUT_FEATURES), -1, _BINS)
            .swapaxes(1, 2)
        )
        if level:
            aggregated, derived = (
                hist.repeat(2, axis=1)
                for hist in (histograms, parent_histograms - histograms)
            )
            histograms = np.where(summed[..., None, None], aggregated, derived)
        nodes = tree, slice(None), _level_nodes(level)
        model.inputs[nodes], model.cuts[nodes], child_sums = _best_splits(histograms)
        smaller_child = child_sums.imag.argmin(axis=-1, keepdims=True)
        summed, parent_histograms = (np.arange(2) == smaller_child).reshape(
            HORIZON, -1
        ), histograms
    return _mean_residual(child_sums).reshape(HORIZON, -1)


def _best_splits(histograms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's best split feature, threshold bin and child sums.

    If no split has a positive gain, all samples go to the left child.
    """
    left = histograms.cumsum(axis=-1)
    left, right = (
        side.reshape(*side.shape[:2], -1) for side in (left, left[..., -1:] - left)
    )
    gains = left.imag * right.imag * (_mean_residual(left) - _mean_residual(right)) ** 2
    max_gain = gains.max(axis=-1, keepdims=True)
    best_idx = np.where(
        max_gain > 0,
        (gains >= max_gain * (1 - _TIE_TOLERANCE)).argmax(-1, keepdims=True),
        _BINS - 1,
    )
    child_sums = np.dstack(
        [np.take_along_axis(side, best_idx, -1) for side in (left, right)]
    )
    return *np.divmod(best_idx[..., 0], _BINS), child_sums


def _mean_residual(sums: np.ndarray) -> np.ndarray:
    return sums.real / np.maximum(sums.imag, 1)


def _build_histograms(
    model: BoostedForecaster,
    tree: int,
    summed: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> KeyedVectors:
    """Build a partition's histograms for the nodes in the ``summed`` mask, one per sibling pair."""
    level, depth = (
        (nodes.shape[-1] - 1).bit_length() for nodes in (summed, model.leaves)
    )
    sums = np.zeros((HORIZON, len(_INPUT_FEATURES), summed[0].sum() * _BINS), complex)
    for bins, target, starts in _unpack_binned_batches(batches):
        for horizon in range(HORIZON):
            split_features = model.inputs[:, horizon]
            thresholds = model.cuts[:, horizon]
            node = _route_to_nodes(bins, split_features[tree], thresholds[tree], level)
            rows = np.flatnonzero(summed[horizon].take(node))
            residual = target.take(starts.take(rows) + INPUT_HOURS + horizon)
            for prev_tree in range(tree):
                leaf = _route_to_nodes(
                    bins, split_features[prev_tree], thresholds[prev_tree], depth
                )
                residual -= model.leaves[prev_tree, horizon].take(leaf.take(rows))
            bin_offsets = node.take(rows).astype(np.intp) // 2 * _BINS
            updates = residual + 1j
            for histogram, feature_bins in zip(sums[horizon], bins):
                np.add.at(
                    histogram,
                    bin_offsets + feature_bins.take(rows) if level else feature_bins,
                    updates,
                )
    yield "histograms", sums.view(float).ravel()


def _route_to_nodes(
    bins: np.ndarray, split_features: np.ndarray, thresholds: np.ndarray, depth: int
) -> np.ndarray:
    """Return each sample's node index within the level at ``depth``.

    Comparing bytes at every node is faster than looking up each sample's node.
    """
    node = np.zeros(bins.shape[1], np.min_scalar_type(2**depth - 1))
    for level in range(depth):
        nodes = _level_nodes(level)
        node_mask = node == np.arange(2**level, dtype=node.dtype)[:, None]
        node += node + (
            node_mask & (bins[split_features[nodes]] > thresholds[nodes, None])
        ).any(axis=0)
    return node


def _level_nodes(level: int) -> slice:
    return slice(2**level - 1, 2 ** (level + 1) - 1)


def _bin_edges(
    stretches_df: DataFrame, split_fn: SplitFn, seed: int
) -> np.ndarray | None:
    """Return upper bin edges with shape (feature, bin), or None if there are no training samples."""
    usable_mask = F.zip_with(
        map_sample_anchors(split_fn),
        completeness_mask(),
        lambda split, is_complete: is_complete & (split == TRAIN),
    )
    num_samples = (
        stretches_df.select(F.explode(usable_mask).alias("usable"))
        .filter("usable")
        .count()
    )
    if not num_samples:
        return None

    def is_sampled(time: Column) -> Column:
        hash_bucket = F.pmod(
            F.xxhash64(F.lit(seed), time, "location"), F.lit(num_samples)
        )
        return (hash_bucket < _EDGE_SAMPLES) & (split_fn(time) == TRAIN)

    def serialize_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for samples in _iter_selected_samples(batches):
            yield pa.record_batch({"entries": [_entries(samples).tobytes()]})

    sampled_rows = (
        _mark_selected_samples(stretches_df, is_sampled)
        .mapInArrow(serialize_features, "entries binary")
        .collect()
    )
    features = np.hstack(
        [
            np.frombuffer(row.entries).reshape(len(_INPUT_FEATURES), -1)
            for row in sampled_rows
        ]
    )
    return np.array([_quantile_edges(values) for values in features])


def _quantile_edges(feature_values: np.ndarray) -> list[float]:
    """Return roughly equal-frequency bin edges at midpoints between values, padded with infinity."""
    values, counts = np.unique(feature_values, return_counts=True)
    cum_counts = counts.cumsum()
    samples_per_bin = len(feature_values) / _BINS
    edges = []
    for edge, count, next_count in zip(
        (values[:-1] + values[1:]) / 2, cum_counts, cum_counts[1:]
    ):
        target_count = samples_per_bin * (len(edges) + 1)
        if len(values) <= _BINS or abs(count - target_count) < abs(
            next_count - target_count
        ):
            edges.append(edge)
    return edges + [np.inf] * (_BINS - len(edges))


def _mark_selected_samples(stretches_df: DataFrame, predicate: SplitFn) -> DataFrame:
    return stretches_df.select("hours", map_sample_anchors(predicate).alias("chosen"))


def _iter_selected_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[Samples]:
    """Yield the selected, complete samples in each batch from `_mark_selected_samples`."""
    for batch in batches:
        samples, _ = Samples.unpack(batch["hours"])
        is_selected = batch["chosen"].flatten().to_numpy(zero_copy_only=False)
        if selected := samples[samples.complete & is_selected]:
            yield selected


def _entries(samples: Samples) -> np.ndarray:
    """Return the feature matrix with shape (feature, sample)."""
    return samples.hours[_INPUT_HOUR[:, None] + samples.starts, _INPUT_CHANNEL[:, None]]


def _bin_samples(
    edges: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per batch with uint8 bin indices, the target series and sample offsets."""
    for samples in _iter_selected_samples(batches):
        arrays = {
            "bins": np.array(
                list(map(np.searchsorted, edges, _entries(samples))), np.uint8
            ),
            "target": samples.hours[:, 0],
            "starts": samples.starts.astype(np.int32),
        }
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def _unpack_binned_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, ...]]:
    for batch in batches:
        for row in batch.to_pylist():
            bins = np.frombuffer(row["bins"], np.uint8).reshape(
                len(_INPUT_FEATURES), -1
            )
            yield bins, np.frombuffer(row["target"]), np.frombuffer(
                row["starts"], np.int32
            )
