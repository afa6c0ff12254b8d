"""Skew-aware joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.session import (
    get_broadcast_fraction,
    fits_broadcast,
    get_shuffle_partitions,
)

# Any key beyond this limit has under 0.1% of the rows and is left to AQE skew handling.
_MAX_HOT_KEYS = 1000
_SAMPLE_FRACTION = 0.01


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left or semi join against a materialized lookup table with one row per key.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise only its hot
    keys are broadcast, to avoid shuffling their matching rows, and the rest use a shuffle join.
    """
    join_keys = list(keys)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_keys, how)

    key_hash = F.xxhash64(*keys)
    hot_keys = _find_hot_keys(df, key_hash)
    if not hot_keys:
        return df.join(lookup, join_keys, how)
    is_hot = key_hash.isin(hot_keys)
    hot_joined = df.filter(is_hot).join(
        F.broadcast(lookup.filter(is_hot)), join_keys, how
    )
    return df.filter(~is_hot).join(lookup, join_keys, how).union(hot_joined)


def join_counted_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Run an inner `join_lookup` against a table whose ``count_col`` holds each key's row count.

    If the lookup exceeds the broadcast threshold, as many of the most frequent keys as fit are
    broadcast and only the rest are shuffled. The counts affect the join strategy, never the result.
    """
    join_keys = list(keys)
    broadcast_fraction = get_broadcast_fraction(lookup)
    if not 0 < broadcast_fraction < 1:
        return join_lookup(df, lookup, keys)

    [hot_threshold] = lookup.approxQuantile(
        count_col, [1 - broadcast_fraction], broadcast_fraction / 10
    ) or [0]
    is_hot = F.coalesce(F.col(count_col) > hot_threshold, F.lit(False))
    hot_lookup = F.broadcast(lookup.filter(is_hot))
    cold_joined = df.join(hot_lookup, join_keys, "left_anti").join(
        lookup.filter(~is_hot), join_keys
    )
    return df.join(hot_lookup, join_keys).unionByName(cold_joined)


def _find_hot_keys(df: DataFrame, key_hash: Column) -> list[int]:
    """Return the hashes of keys that have more rows than the average shuffle partition.

    Counts come from a sample, which can affect the join strategy but never the join result.
    """
    sampled = df.sample(_SAMPLE_FRACTION, seed=0).select(key_hash.alias("key"))
    counts = dict(
        sampled.rollup("key").count().orderBy(F.desc("count")).take(_MAX_HOT_KEYS + 1)
    )
    rows_per_partition = counts.pop(None, 0) / get_shuffle_partitions(df.sparkSession)
    return [
        hash_value for hash_value, count in counts.items() if count > rows_per_partition
    ]
