"""Find near-duplicate embeddings by cosine similarity, using spherical-cap filters."""

from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import (
    lengths_to_offsets,
    row_change_mask,
    lengths_to_segment_ids,
)
from hazecast.llm.caps import design_filters
from hazecast.llm.frames import fingerprint
from hazecast.llm.linking import (
    ROUNDING_MARGIN,
    Tile,
    deduplicate_items,
    cluster_linked_items,
)
from hazecast.operators.joins import join_lookup
from hazecast.sources.storage import materialize, drop_scratch_tables


def find_near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.93,
    recall: float = 0.999,
    part_vectors: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` similarity is at least ``cosine``.

    Similarity is computed in double precision. A pair exactly at the threshold is found with
    probability ``recall``, and closer pairs with higher probability. Pairs below it are never
    linked. ``part_vectors`` bounds task memory and does not affect the result.

    Returns one row per input row: ``vec_id``, ``n_links`` (links to other rows), ``component_id``
    (the smallest id in its connected component) and ``kept`` (whether the row has that id).

    A row has no links if its label is null, or its vector is null, empty, zero, or has a null or
    non-finite element. Vectors of different lengths are not compared. Repeated rows count as exact
    duplicates, and rows that share an id are separate vectors. Null ids sort last, and a component
    with only null ids has a null id. Empty input gives empty output. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    keyed_vectors = vectors.select(
        F.col("vec_id").cast("long").alias("id"),
        F.when(is_valid, fingerprint("label", vector)).alias("key"),
        F.xxhash64("label", F.size(vector)).alias("space"),
        F.col("embedding").alias("vector"),
    )
    valid_vectors = keyed_vectors.filter("key IS NOT NULL")

    settings = {
        "population": vectors.count(),
        "cosine": cosine,
        "recall": recall,
        "seed": seed,
    }
    items = deduplicate_items(valid_vectors, "space", "vector")
    items = items.mapInArrow(
        partial(_assign_filters, **settings),
        f"{items.schema.toDDL()}, filters array<long>",
    )
    buckets = F.transform("filters", lambda filter_id: F.xxhash64("space", filter_id))
    items = items.withColumns({"buckets": buckets, "weight": F.lit(1)}).drop("filters")
    items = materialize(items, "filtered_vectors")

    payloads = items.select("key", "space", "vector", "buckets")
    half_angle_cosine = ((1 + cosine) / 2) ** 0.5 + ROUNDING_MARGIN
    find_links = partial(_find_linked_pairs, cosine=cosine)
    is_near_host = partial(_is_similar, cosine=half_angle_cosine)
    clusters = cluster_linked_items(
        items, payloads, find_links, is_near_host, part_vectors
    )
    drop_scratch_tables(items)
    component_id = F.coalesce("class_id", "id")
    return join_lookup(
        keyed_vectors.select("id", "key"), clusters, ["key"], "left"
    ).select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def _assign_filters(
    batches: Iterable[pa.RecordBatch], **settings: float
) -> Iterator[pa.RecordBatch]:
    """Add each vector's ``filters``. Every task derives the same codes from the seed."""
    get_filters = cache(partial(design_filters, **settings))
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        row_ids, filter_ids = [], []
        for length in np.unique(lengths).tolist():
            indices = np.flatnonzero(lengths == length)
            rows, passed_ids = get_filters(length).passed(
                _normalize_rows(batch["vector"].take(indices))
            )
            row_ids.append(indices[rows])
            filter_ids.append(passed_ids)
        row_ids = np.concatenate(row_ids)
        filter_ids = np.concatenate(filter_ids)
        offsets = lengths_to_offsets(np.bincount(row_ids, minlength=len(batch))).astype(
            np.int32
        )
        filter_lists = pa.ListArray.from_arrays(
            offsets, filter_ids[np.argsort(row_ids)]
        )
        yield batch.append_column("filters", filter_lists)


def _find_linked_pairs(tile: Tile, cosine: float) -> np.ndarray:
    """Return a mask of the similar pairs owned by this tile.

    Each pair is assigned to its shared bucket with the highest id.
    """
    is_similar = _is_similar(tile, cosine)
    return is_similar & _owns_pair(tile) if is_similar.any() else is_similar


def _is_similar(tile: Tile, cosine: float) -> np.ndarray:
    spaces = tile.members["space"].to_numpy()
    is_similar = np.zeros((len(spaces), len(spaces)), bool)
    # A tile only mixes labels or vector lengths when bucket hashes collide.
    for space in np.unique(spaces):
        indices = np.flatnonzero(spaces == space)
        unit_vectors = _normalize_rows(tile.members["vector"].take(indices))
        left = indices < tile.left.stop
        right = indices >= tile.right.start
        is_similar[np.ix_(indices[left], indices[right])] = (
            unit_vectors[left] @ unit_vectors[right].T >= cosine
        )
    np.fill_diagonal(is_similar, False)
    return is_similar[tile.left, tile.right]


def _owns_pair(tile: Tile) -> np.ndarray:
    bucket_lists = tile.members["buckets"]
    buckets = pc.list_flatten(bucket_lists).to_numpy()
    row_ids = lengths_to_segment_ids(pc.list_value_length(bucket_lists))
    order = np.argsort(buckets)
    buckets, row_ids = buckets[order], row_ids[order]
    is_hosted = np.isin(buckets, pc.list_flatten(tile.members["hosted"]).to_numpy())
    offsets = np.append(np.flatnonzero(row_change_mask(buckets)), len(buckets))

    is_owned = np.zeros((len(bucket_lists), len(bucket_lists)), bool)
    for bucket in np.flatnonzero(np.diff(offsets) > 1):
        rows = row_ids[offsets[bucket] : offsets[bucket + 1]]
        in_bucket = np.zeros(len(bucket_lists), bool)
        in_bucket[rows] = True
        if is_hosted[offsets[bucket]]:
            is_owned[rows] |= in_bucket
        else:
            is_owned[rows] &= ~in_bucket
    return is_owned[tile.left, tile.right]


def _normalize_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    matrix = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    # Scale first to avoid overflow or underflow when squaring very large or small values.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
