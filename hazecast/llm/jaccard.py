"""Find near-duplicate documents by the Jaccard similarity of their word shingles.

Spark groups the documents by their subtrees in an LSH forest. Tasks then traverse those subtrees
bottom-up and verify every candidate pair against its full shingle sets.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import row_change_mask, lengths_to_segment_ids
from hazecast.llm.forest import LshForest
from hazecast.llm.frames import FINGERPRINT_TYPE, fingerprint, unique_column_name
from hazecast.llm.linking import (
    ROUNDING_MARGIN,
    Tile,
    deduplicate_items,
    cluster_linked_items,
)
from hazecast.llm.texts import hash_shingles, text_slices
from hazecast.operators.joins import join_lookup
from hazecast.sources.storage import materialize, drop_scratch_tables

_SIGNATURE_BATCH_BYTES = 400_000
_MATRIX_CELLS = 1 << 20
# A text's weight is its shingle count, clipped to these bounds. This limits each side of a tile
# to about a thousand short texts or a few very long ones.
_LIGHTEST, _HEAVIEST = 256, 65_536


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their shingles (``width`` lowercased words each)
    is at least ``threshold``. ``recall`` is the probability of finding a pair exactly at the
    threshold; it is higher for more similar pairs. ``part_shingles`` bounds task memory and does
    not affect the result.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.99999
    forest: LshForest = LshForest()
    part_shingles: int = 1 << 18


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``class_id``, ``n_links`` and ``kept`` for each row.

    A cluster is a connected component of linked rows, and ``class_id`` is its smallest ``doc_id``.
    ``n_links`` counts the other directly linked rows, including exact duplicates. ``kept`` marks
    the row with the cluster's id; if different texts share that id, a hash breaks the tie.

    Text of any length is split into words on ASCII whitespace. A text shorter than the shingle
    width is one shingle, so null, empty and blank texts form one cluster. Repeated rows count as
    exact duplicates. Null ids sort last, and a cluster with only null ids has a null id. Empty
    input gives empty output. Other columns are ignored.
    """
    half_distance_threshold = (1 + similarity.threshold) / 2 + ROUNDING_MARGIN
    doc_keys, clusters = _cluster_documents(
        docs, similarity, circle_from=half_distance_threshold
    )
    is_representative = F.col("leads") & F.col("id").eqNullSafe(F.col("class_id"))
    return join_lookup(doc_keys, clusters, ["key"]).select(
        F.col("id").alias("doc_id"),
        "class_id",
        "n_links",
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one representative row per cluster of `cluster_near_duplicates`, with all its columns.

    Link counts are not needed here, so texts linked to the same host skip pairwise comparison.
    """
    _, clusters = _cluster_documents(docs, similarity, circle_from=similarity.threshold)
    key_col = unique_column_name(docs, "key")
    representatives = clusters.filter("leads").select(
        fingerprint("class_id", "key").alias(key_col)
    )
    keyed_docs = docs.withColumn(
        key_col, fingerprint(F.col("doc_id").cast("long"), fingerprint("text"))
    )
    return (
        keyed_docs.dropDuplicates([key_col])
        .join(representatives, key_col, "semi")
        .drop(key_col)
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilaritySettings, circle_from: float
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``id`` and text ``key``, and each key's cluster assignment."""
    keyed_docs = docs.select(
        F.col("doc_id").cast("long").alias("id"),
        fingerprint("text").alias("key"),
        F.make_valid_utf8("text").alias("text"),
    )
    prefixes = similarity.forest.prefixes(similarity.threshold, similarity.recall)
    schema = f"id long, key {FINGERPRINT_TYPE}, weight long, buckets array<long>"
    hashed_docs = keyed_docs.mapInArrow(
        partial(_compute_signatures, similarity=similarity, prefix=prefixes[-1]), schema
    )
    hashed_docs = materialize(hashed_docs, "signed_documents")
    items = materialize(
        deduplicate_items(hashed_docs, "weight", "buckets"), "distinct_texts"
    )
    texts = keyed_docs.select("key", "text").dropDuplicates(["key"])
    find_links = partial(_find_linked_pairs, similarity=similarity, prefixes=prefixes)
    is_near_host = partial(_is_similar, width=similarity.width, least=circle_from)
    clusters = cluster_linked_items(
        items, texts, find_links, is_near_host, similarity.part_shingles
    )
    drop_scratch_tables(items)
    return hashed_docs.select("id", "key"), clusters


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], similarity: SimilaritySettings, prefix: int
) -> Iterator[pa.RecordBatch]:
    forest = similarity.forest
    for batch in batches:
        weights, subtrees = [], []
        for texts in text_slices(batch["text"], _SIGNATURE_BATCH_BYTES):
            hashes, counts = hash_shingles(texts, similarity.width)
            weights.append(counts.clip(_LIGHTEST, _HEAVIEST))
            subtrees.append(
                forest.subtrees(forest.sign(hashes, counts), prefix).ravel()
            )
        offsets = forest.trees * np.arange(len(batch) + 1, dtype=np.int32)
        buckets = pa.ListArray.from_arrays(offsets, np.concatenate(subtrees))
        weighted_batch = batch.select(["id", "key"]).append_column(
            "weight", np.concatenate(weights)
        )
        yield weighted_batch.append_column("buckets", buckets)


def _find_linked_pairs(
    tile: Tile, similarity: SimilaritySettings, prefixes: list[int]
) -> np.ndarray:
    """Return a mask of the similar pairs owned by this tile.

    Each pair is assigned to the first tree in which it shares its longest prefix.
    """
    forest = similarity.forest
    hashes, counts = hash_shingles(tile.members["text"], similarity.width)
    signatures = forest.sign(hashes, counts)
    subtrees = forest.subtrees(signatures, prefixes[-1]).T
    is_hosted = np.isin(subtrees, pc.list_flatten(tile.members["hosted"]).to_numpy())
    # Earlier trees get higher priority. The low bit is set if the subtree is assigned to this host.
    priorities = (2 * np.arange(forest.trees, 0, -1)[:, None] + is_hosted).astype(
        np.int16
    )

    pair_priorities = np.zeros(
        (len(counts[tile.left]), len(counts[tile.right])), np.int16
    )
    batch_size = max(1, _MATRIX_CELLS // pair_priorities.size)
    for node_ids in forest.ascend(signatures, prefixes):
        is_unassigned = pair_priorities == 0
        for start in range(0, forest.trees, batch_size):
            trees = slice(start, start + batch_size)
            shares_node = (
                node_ids[trees, tile.left, None] == node_ids[trees, None, tile.right]
            )
            max_priority = (shares_node * priorities[trees, tile.left, None]).max(
                axis=0
            )
            np.maximum(
                pair_priorities, max_priority * is_unassigned, out=pair_priorities
            )
        if pair_priorities.all():
            break
    is_candidate = pair_priorities % 2 == 1
    if not is_candidate.any():
        return is_candidate
    return is_candidate & (_jaccard(hashes, counts, tile) >= similarity.threshold)


def _is_similar(tile: Tile, width: int, least: float) -> np.ndarray:
    return _jaccard(*hash_shingles(tile.members["text"], width), tile) >= least


def _jaccard(hashes: np.ndarray, counts: np.ndarray, tile: Tile) -> np.ndarray:
    """Compute exact Jaccard similarities by multiplying incidence matrices of shared shingles."""
    _, shingle_ids = np.unique(hashes, return_inverse=True)
    entries = np.sort(shingle_ids * len(counts) + lengths_to_segment_ids(counts))
    shingle_ids, row_ids = np.divmod(entries[row_change_mask(entries)], len(counts))
    set_sizes = np.bincount(row_ids)
    is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
    column_ids = np.cumsum(row_change_mask(shingle_ids[is_shared])) - 1
    row_ids = row_ids[is_shared]

    intersections = np.zeros((len(set_sizes[tile.left]), len(set_sizes[tile.right])))
    num_columns = column_ids.max(initial=-1) + 1
    batch_size = max(1, _MATRIX_CELLS // len(counts))
    for start in range(0, num_columns, batch_size):
        batch = slice(*np.searchsorted(column_ids, [start, start + batch_size]))
        incidence = np.zeros(
            (len(counts), min(batch_size, num_columns - start)), np.float32
        )
        incidence[row_ids[batch], column_ids[batch] - start] = 1
        intersections += incidence[tile.left] @ incidence[tile.right].T
    return intersections / (
        set_sizes[tile.left, None] + set_sizes[tile.right] - intersections
    )
