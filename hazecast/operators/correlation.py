"""Correlation between each channel and the target at each forecast horizon."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.layout import CHANNELS, HORIZON
from hazecast.models.samples import Samples

_PARTIAL_SUMS_SCHEMA = """
    channel_no int, horizon int, n bigint, x double, y double, xx double, yy double, xy double,
    x_min double, x_max double, y_min double, y_max double"""

_CORRELATION_SQL = """
    CASE WHEN min(x_min) < max(x_max) AND min(y_min) < max(y_max) THEN try_divide(
        sum(n) * sum(xy) - sum(x) * sum(y),
        sqrt(sum(n) * sum(xx) - pow(sum(x), 2)) * sqrt(sum(n) * sum(yy) - pow(sum(y), 2)))
    END"""


def compute_lead_correlations(segments: DataFrame) -> DataFrame:
    """Compute Pearson correlations between channels at the anchor hour and the target per horizon.

    Tasks emit partial sums to avoid exploding each sample into 576 channel-horizon rows. The
    segments should be standardized to avoid catastrophic cancellation in those sums. Nulls are
    skipped, and the correlation is null if either variable is constant.
    """
    all_pairs = segments.sparkSession.range(len(CHANNELS), numPartitions=1).select(
        F.col("id").cast("int").alias("channel_no"),
        F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("horizon"),
        F.lit(0).alias("n"),
    )
    return (
        segments.select("hours")
        .mapInArrow(_compute_partial_sums, _PARTIAL_SUMS_SCHEMA)
        .unionByName(all_pairs, allowMissingColumns=True)
        .groupBy("channel_no", "horizon")
        .agg(F.sum("n").alias("n"), F.expr(_CORRELATION_SQL).alias("correlation"))
    )


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        samples, _ = Samples.unpack(batch["hours"])
        targets = samples.y
        for channel_no, values in enumerate(samples.at_anchor.T):
            valid_mask = ~np.isnan(values)
            if valid_mask.any():
                yield _build_sums_batch(
                    channel_no, values[valid_mask], targets[valid_mask]
                )


def _build_sums_batch(channel_no: int, x: np.ndarray, y: np.ndarray) -> pa.RecordBatch:
    columns = {
        "channel_no": np.int32(channel_no),
        "horizon": np.arange(1, HORIZON + 1, dtype=np.int32),
        "n": len(x),
        "x": x.sum(),
        "y": y.sum(axis=0),
        "xx": x @ x,
        "yy": np.einsum("ij,ij->j", y, y),
        "xy": x @ y,
        "x_min": x.min(),
        "x_max": x.max(),
        "y_min": y.min(axis=0),
        "y_max": y.max(axis=0),
    }
    return pa.record_batch(
        {name: np.full(HORIZON, value) for name, value in columns.items()}
    )
