"""Connected components, used to group related station IDs."""

from itertools import cycle

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hazecast.operators.cleaning import POSITION_COLUMNS
from hazecast.operators.joins import join_lookup
from hazecast.sources.storage import materialize, drop_scratch_tables


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, the minimum node ID in its component.

    ``edge_list`` has two columns of node IDs. Roots have no row of their own in the result.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (2014). Long chains converge in a logarithmic number
    of steps, and a high-degree node's neighbours are only aggregated and joined, never collected.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("high"),
        F.least(*edge_list.columns).alias("low"),
    )
    edges = materialize(edges.filter("high != low").distinct(), "edges")
    for step in cycle([_large_star_step, _small_star_step]):
        lowest, has_converged = _min_neighbours(edges)
        if has_converged:
            break
        previous_edges = edges
        edges = materialize(step(edges, lowest), "edges")
        drop_scratch_tables(previous_edges, lowest)
    drop_scratch_tables(lowest)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbours(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Return the minimum of each node's smaller neighbours and whether all components are stars."""
    endpoints = edges.select(F.col("high").alias("node"), "low").unionByName(
        edges.select(F.col("low").alias("node")), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("lowest"), F.count("*").alias("degree")
    )
    observation = Observation()
    lowest = materialize(
        nodes.filter("lowest IS NOT NULL")
        .observe(observation, F.count_if(F.col("degree") > 1).alias("unsettled"))
        .select("node", "lowest"),
        "lowest_neighbours",
    )
    return lowest, observation.get["unsettled"] == 0


def _large_star_step(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = lowest.withColumnRenamed("node", "low")
    joined = join_lookup(edges, min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star_step(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(edges, lowest.withColumnRenamed("node", "high"), ["high"])
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low")).distinct()


def find_identity_groups(named_readings: DataFrame, centroids: DataFrame) -> DataFrame:
    """Group IDs that are transitively connected by a shared name or position.

    Return one row per ``location_id``, with its group's minimum ID, ID count and name count.
    """
    has_position = F.col("aq_lat").isNotNull() & F.col("aq_lon").isNotNull()
    # Each name has one position, so matching on position also covers matching on name.
    site_key = F.struct(
        *POSITION_COLUMNS, F.when(~has_position, F.col("location")).alias("name")
    )
    id_name_pairs = named_readings.select("location_id", "location").distinct()
    id_positions = join_lookup(id_name_pairs, centroids, ["location"])
    id_sites = materialize(
        id_positions.select("location_id", "location", site_key.alias("site")),
        "name_uses",
    )
    # Connect each site's IDs to its minimum ID to avoid generating all pairs.
    sites = materialize(
        id_sites.groupBy("site").agg(
            F.min("location_id").alias("first_id"),
            F.count_distinct("location").alias("names"),
        ),
        "sites",
    )
    edges = join_lookup(id_sites, sites, ["site"])
    roots = connected_components(edges.select("location_id", "first_id"))

    name_counts = (
        id_sites.select("location_id", F.lit(0).alias("names"))
        .union(sites.select("first_id", "names"))
        .groupBy("location_id")
        .agg(F.sum("names").alias("names"))
    )
    members = materialize(
        name_counts.join(
            roots.withColumnRenamed("node", "location_id"), "location_id", "left"
        ).select(
            "location_id", "names", F.coalesce("root", "location_id").alias("group_id")
        ),
        "members",
    )
    totals = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("names").alias("group_names")
    )
    groups = materialize(totals, "groups")
    return join_lookup(members, groups, ["group_id"]).select(
        "location_id", "group_id", "group_size", "group_names"
    )
