"""Row ranking and indexing that avoid sending a large group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.sources.storage import materialize


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group. Null keys are treated as equal.

    Spark applies the window group limit before and after the shuffle, so a skewed group
    shuffles only one row per input partition.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def index_distinct_values(df: DataFrame, column: str, index_col: str) -> DataFrame:
    """Assign a zero-based index to a column's distinct values in ascending order.

    Each range partition is indexed by its own task, then offset by the sizes of the preceding
    partitions. Range boundaries come from sampling, so the partitions are materialized before
    being read twice.
    """
    partitioned = materialize(
        df.select(column)
        .distinct()
        .repartitionByRange(column)
        .withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    ordered_sizes = (
        sizes.get(partition_id, 0) for partition_id in range(max(sizes, default=0))
    )
    offset = F.lit(np.fromiter(accumulate(ordered_sizes, initial=0), np.int64))[
        F.col("_range")
    ]
    local_rank = F.row_number().over(Window.partitionBy("_range").orderBy(column))
    return partitioned.select(column, (offset + local_rank - 1).alias(index_col))
