"""Spark session configuration and helpers for partitioning, caching and concurrent jobs."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Performance tuning for this workload. These settings do not affect results.
_RUNTIME_DEFAULTS = {
    # Readings and payloads compress about 20x, so small files are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # For the same reason, sorting a partition of the default size would spill.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # A weather payload is up to 0.5 MB, so the default batch of 4,096 overflows a column vector.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Scoring can be expensive even on small inputs, so small shuffles should still use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A row holding a stretch of hourly data is up to 41 kB, so this caps a batch at about 20 MB.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    # Split skewed joins even if the next aggregation then has to shuffle its partial results.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# A task needs about 200 MB to sort this many narrow rows, such as readings or hourly records.
_ROWS_PER_SORT = 1_000_000

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    app_name: str = "hazecast",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the library's tuning defaults without overriding existing session settings."""
    # By default, Spark lists an archive with one task per station folder, up to 10,000 tasks.
    listing_conf = {
        _LISTING_PARALLELISM_KEY: str(4 * spark.sparkContext.defaultParallelism)
    }
    for key, value in (_RUNTIME_DEFAULTS | listing_conf).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shuffle_to_sort(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition about ``size`` narrow rows by ``keys`` so partitions sort without spilling."""
    num_partitions = _get_sort_partitions(rows.sparkSession, size)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )


def order_rows(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Globally sort about ``size`` narrow rows, using enough partitions to avoid spilling."""
    if num_partitions := _get_sort_partitions(rows.sparkSession, size):
        return rows.repartitionByRange(num_partitions, *keys).sortWithinPartitions(
            *keys
        )
    return rows.orderBy(*keys)


def coalesce_to_cores(rows: DataFrame) -> DataFrame:
    """Coalesce to at most one partition per core, for steps with high per-task overhead."""
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a written table's size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return _get_size_in_bytes(df) <= _get_broadcast_threshold(df.sparkSession)


def get_broadcast_fraction(df: DataFrame) -> float:
    """Return the fraction (0 to 1) of a materialized table that fits the broadcast threshold."""
    if fits_broadcast(df):
        return 1.0
    threshold = _get_broadcast_threshold(df.sparkSession)
    return threshold / _get_size_in_bytes(df) if threshold > 0 else 0.0


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps that launch Spark jobs concurrently and return their results in order.

    This lets one step use the cores left idle while another finishes its last tasks.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from small local data, such as weights or losses.

    Passing the rows as an Arrow table avoids running a Python worker on every read.
    """
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    arrow_table = pa.table(
        [pa.array(column) for column in columns], names=struct_type.names
    )
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def _get_sort_partitions(spark: SparkSession, size: int) -> int | None:
    """Return the partition count needed to sort ``size`` rows, or None if the default suffices.

    Adaptive query execution coalesces shuffle partitions by compressed size, down to one per
    core, so highly compressible data is not guaranteed more partitions than that.
    """
    required = math.ceil(size / _ROWS_PER_SORT)
    guaranteed = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return required if required > guaranteed else None


def _get_size_in_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jconf.autoBroadcastJoinThreshold()
