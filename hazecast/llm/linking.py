"""Cluster items that share buckets, without materializing a row per candidate pair.

A bucket's ``host`` is its smallest item id. Near-duplicates' buckets mostly have the same host, so
an item is shuffled once per host instead of once per bucket. A host's candidates are split into
partitions of bounded weight, and each pair of partitions is a *tile* that one task compares in
memory. A tile emits only a link count and one spanning edge per member.

For a skewed host, whose candidates span several partitions, the number of tiles would grow
quadratically. Its candidates are therefore first compared with the host alone. Those close to it
form a *precluster* (the ``circle`` column), whose members are treated as linked to each other. Only
the remaining candidates need to be compared with all the others.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.arrays import row_change_mask
from hazecast.operators.components import connected_components
from hazecast.operators.joins import join_lookup
from hazecast.session import get_shuffle_partitions
from hazecast.sources.storage import materialize, drop_scratch_tables

# Tighten the precluster threshold by this margin so that rounding cannot add a false link.
ROUNDING_MARGIN = 1e-9

_TILE_KEY = ("host", "low", "high")
_TILES_PER_BATCH = 256


@dataclass(frozen=True)
class Tile:
    """A block of comparisons between the ``left`` and ``right`` members, which may be the same.

    Each member has its content columns and ``hosted``, its buckets that are assigned to this host.
    """

    members: pa.Table
    left: slice
    right: slice


# Returns a left-by-right adjacency matrix. A pair may be compared at several hosts, so the function
# must pick one shared bucket, based only on the pair, and link it only at that bucket's host.
Comparison = Callable[[Tile], np.ndarray]


def deduplicate_items(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate by ``key``, adding an ``item`` id, a ``copies`` count and ``first_id``."""
    items = df.groupBy("key").agg(
        F.count("*").alias("copies"),
        F.min("id").alias("first_id"),
        *(F.first(name).alias(name) for name in extra_cols),
    )
    return items.withColumn("item", F.monotonically_increasing_id())


def cluster_linked_items(
    items: DataFrame,
    contents: DataFrame,
    compare: Comparison,
    is_in_precluster: Callable[[Tile], np.ndarray],
    part_weight: int,
) -> DataFrame:
    """Compare items that share a bucket and group the linked ones into clusters.

    ``items`` is the materialized output of `deduplicate_items` with ``buckets`` and ``weight``, and
    ``contents`` has one row per ``key``. Returns one row per ``key`` with ``n_links`` (links from
    each of its rows to other rows), ``class_id`` (the smallest id in its cluster) and ``leads``
    (whether it is the cluster's representative).

    ``is_in_precluster`` receives a host on the left and candidates on the right. Clusters are exact
    if it accepts only candidates linked to the host. Link counts are also exact if it accepts only
    those within half the linking distance: by the triangle inequality, any two of them are linked.
    """
    candidates = _assign_to_hosts(items)
    skewed_hosts = candidates.groupBy("host").agg(
        F.ceil(F.sum("weight") / part_weight).alias("parts")
    )
    skewed_hosts = materialize(skewed_hosts.filter("parts > 1"), "crowded_hosts")
    skewed_candidates = join_lookup(candidates.drop("hosted"), skewed_hosts, ["host"])
    skewed_candidates = materialize(
        skewed_candidates.join(items.select("item", "key", "copies"), "item"), "crowded"
    )
    items = _with_preclusters(items, skewed_candidates, contents, is_in_precluster)

    def compare_across_preclusters(tile: Tile) -> np.ndarray:
        preclusters = tile.members["circle"].to_numpy()
        needs_comparison = preclusters[tile.left, None] != preclusters[tile.right]
        return (
            needs_comparison & compare(tile)
            if needs_comparison.any()
            else needs_comparison
        )

    tile_rows = _assign_to_tiles(
        items, candidates, skewed_candidates, contents, part_weight
    )
    links = materialize(_compare_tiles(tile_rows, compare_across_preclusters), "links")
    edges = links.select("item", "root").union(items.select("item", "circle"))
    roots = connected_components(edges).withColumnRenamed("node", "item")
    degrees = links.groupBy("item").agg(F.sum("links").alias("links"))
    members = items.join(degrees, "item", "left").join(roots, "item", "left")
    members = members.select(
        "key",
        "first_id",
        (F.coalesce("links", F.lit(0)) + F.col("circle_rows") - 1).alias("n_links"),
        F.coalesce("root", "item").alias("root"),
    )
    members = materialize(members, "class_members")
    representative = F.min(F.struct(F.isnull("first_id"), "first_id", "key")).alias(
        "leader"
    )
    representatives = materialize(
        members.groupBy("root").agg(representative), "class_leaders"
    )
    clusters = join_lookup(members, representatives, ["root"]).select(
        "key",
        "n_links",
        F.col("leader.first_id").alias("class_id"),
        (F.col("key") == F.col("leader.key")).alias("leads"),
    )
    clusters = materialize(clusters, "classes")
    drop_scratch_tables(
        candidates,
        skewed_hosts,
        skewed_candidates,
        items,
        links,
        members,
        representatives,
    )
    return clusters


def _assign_to_hosts(items: DataFrame) -> DataFrame:
    """Return one row per ``host`` and ``item``, with its buckets at that host as ``hosted``."""
    item_buckets = items.select("item", "weight", F.explode("buckets").alias("bucket"))
    hosts = item_buckets.groupBy("bucket").agg(
        F.min("item").alias("host"), F.count("*").alias("size")
    )
    hosts = materialize(hosts.filter("size > 1").drop("size"), "bucket_hosts")
    candidates = join_lookup(item_buckets, hosts, ["bucket"]).groupBy(
        "host", "item", "weight"
    )
    candidates = materialize(
        candidates.agg(F.collect_list("bucket").alias("hosted")), "guests"
    )
    drop_scratch_tables(hosts)
    return candidates


def _with_preclusters(
    items: DataFrame,
    skewed_candidates: DataFrame,
    contents: DataFrame,
    is_in_precluster: Callable[[Tile], np.ndarray],
) -> DataFrame:
    """Add each item's precluster id (``circle``) and that precluster's size (``circle_rows``).

    An unassigned item forms its own precluster.
    """
    is_host = F.col("item") == F.col("host")
    partition_ids = F.when(is_host, F.sequence(F.lit(1), "parts")).otherwise(
        F.array(1 + _hash_partition_id("parts"))
    )
    # The semi join avoids shuffling the contents of all other items.
    tile_rows = skewed_candidates.join(
        contents.join(skewed_candidates.select("key"), "key", "semi").hint("merge"),
        "key",
    )
    tile_rows = tile_rows.withColumn("high", F.explode(partition_ids))
    tile_rows = tile_rows.withColumns(
        {"low": F.lit(0), "part": F.when(is_host, 0).otherwise(tile_rows.high)}
    )

    members = _compare_tiles(tile_rows, is_in_precluster).groupBy("item")
    members = materialize(members.agg(F.min("root").alias("circle")), "circle_members")
    sizes = (
        items.join(members, "item").groupBy("circle").agg(F.sum("copies").alias("rows"))
    )
    sizes = materialize(sizes, "circle_sizes")
    preclustered = items.join(
        join_lookup(members, sizes, ["circle"]), "item", "left"
    ).select(
        "item",
        "key",
        "copies",
        "first_id",
        F.coalesce("circle", "item").alias("circle"),
        F.coalesce("rows", "copies").alias("circle_rows"),
    )
    preclustered = materialize(preclustered, "circled_items")
    drop_scratch_tables(members, sizes)
    return preclustered


def _assign_to_tiles(
    items: DataFrame,
    candidates: DataFrame,
    skewed_candidates: DataFrame,
    contents: DataFrame,
    part_weight: int,
) -> DataFrame:
    """Replicate each candidate to the tiles in which it must be compared.

    A skewed host's largest precluster by weight fills the ``inner`` partitions, which are compared
    only with the ``outer`` ones.
    """
    items = items.select("item", "key", "copies", "circle")
    preclusters = skewed_candidates.join(items, "item").groupBy("host", "circle")
    preclusters = preclusters.agg(F.sum("weight").alias("weight"))
    layouts = preclusters.groupBy("host").agg(
        F.max(F.struct("weight", "circle")).circle.alias("heaviest"),
        F.ceil(F.max("weight") / part_weight).alias("inner"),
        F.ceil((F.sum("weight") - F.max("weight")) / part_weight).alias("outer"),
    )
    assignments = join_lookup(
        candidates, materialize(layouts, "crowd_layouts"), ["host"], "left"
    )
    assignments = assignments.fillna({"inner": 0, "outer": 1}).filter(
        F.col("outer") > 0
    )
    assignments = assignments.join(items, "item").join(contents, "key")

    is_inner = F.col("circle").eqNullSafe(F.col("heaviest"))
    n_outer = F.col("outer")
    n_tiles = F.when(is_inner, n_outer).otherwise(n_outer + F.col("inner"))
    tile_rows = assignments.select(
        "*",
        F.when(is_inner, n_outer + _hash_partition_id("inner"))
        .otherwise(_hash_partition_id("outer"))
        .alias("part"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("other"),
    )
    tile_cols = {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    return tile_rows.withColumns(tile_cols).drop(
        "key", "weight", "heaviest", "inner", "outer", "other"
    )


def _hash_partition_id(n_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("item"), n_partitions_col)


def _compare_tiles(tile_rows: DataFrame, compare: Comparison) -> DataFrame:
    """Return each linked ``item`` per tile, with its local component ``root`` and link count."""
    tiles = tile_rows.repartition(
        get_shuffle_partitions(tile_rows.sparkSession), *_TILE_KEY
    )
    tiles = tiles.sortWithinPartitions(*_TILE_KEY, "part")

    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (
            _summarize_links(tile, compare(tile)) for tile in _iter_tiles(batches)
        )
        for summary_batch in batched(summaries, _TILES_PER_BATCH):
            yield pa.record_batch(
                list(np.hstack(summary_batch)), ["item", "root", "links"]
            )

    return tiles.mapInArrow(compare_partition, "item long, root long, links long")


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[Tile]:
    for members in _consecutive_groups(batches):
        low = members["low"][0].as_py()
        high = members["high"][0].as_py()
        split = int(np.searchsorted(members["part"].to_numpy(), high))
        end = len(members)
        if low == high and end > 1:
            yield Tile(members, slice(0, end), slice(0, end))
        elif 0 < split < end:
            yield Tile(members, slice(0, split), slice(split, end))


def _consecutive_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield one table per run of rows with the same tile key.

    Most tiles have only two rows, and a grouped map would cost a round trip for each.
    """
    current_key, chunks = None, []
    for batch in batches:
        keys = [batch[name].to_numpy() for name in _TILE_KEY]
        group_starts = np.flatnonzero(row_change_mask(*keys)).tolist()
        for start, end in zip(group_starts, [*group_starts[1:], len(batch)]):
            key = [column[start] for column in keys]
            if chunks and key != current_key:
                yield pa.Table.from_batches(chunks)
                chunks = []
            current_key = key
            chunks.append(batch[start:end])
    if chunks:
        yield pa.Table.from_batches(chunks)


def _summarize_links(tile: Tile, is_linked: np.ndarray) -> np.ndarray:
    """Return a three-row array of the linked items, their component roots and their link counts."""
    items, copies = (tile.members[name].to_numpy() for name in ("item", "copies"))
    if tile.left == tile.right:
        is_linked = np.triu(is_linked, 1)
    directions = (
        (tile.left, is_linked, tile.right),
        (tile.right, is_linked.T, tile.left),
    )

    def aggregate_neighbours(
        values: np.ndarray, reducer: np.ufunc, identity: int
    ) -> np.ndarray:
        """Reduce the values of each member's neighbours without building an edge list."""
        result = np.full(len(values), identity)
        for nodes, adjacency, neighbours in directions:
            neighbour_values = np.broadcast_to(values[neighbours], adjacency.shape)
            reduced = reducer.reduce(
                neighbour_values, axis=1, where=adjacency, initial=identity
            )
            result[nodes] = reducer(result[nodes], reduced)
        return result

    item_order = np.argsort(items)
    labels = np.argsort(item_order)
    while (
        (neighbour_labels := aggregate_neighbours(labels, np.minimum, len(items)))
        < labels
    ).any():
        labels = np.minimum(labels, neighbour_labels)
        labels = labels[item_order[labels]]
    link_counts = aggregate_neighbours(copies, np.add, 0)
    return np.stack([items, items[item_order[labels]], link_counts])[:, link_counts > 0]
