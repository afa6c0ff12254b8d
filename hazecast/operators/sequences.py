"""Build sliding-window samples for supervised learning from hourly series.

A sample is a window of consecutive hours: input channels up to its *anchor* hour, and target
values after it. Adjacent samples overlap in all but one hour, so materializing them at the model
shape takes 25 times the space of the series. Jobs therefore shuffle, store and exchange
*segments*: rows holding consecutive ``hours`` from a ``start`` time, in which every window is
one sample. Segments must be read with the same shape they were built with.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.arrays import evaluate_once, has_missing
from hazecast.functions.clock import add_hours, from_hour_no, to_hour_no
from hazecast.layout import CHANNELS, MODEL_SHAPE, SampleShape
from hazecast.operators.spans import clip_spans, unpack_spans
from hazecast.session import shuffle_to_sort

SEGMENT_SCHEMA = "location string, start timestamp_ntz, hours array<array<double>>"
# Segments repeat whole runs of channel values, which dictionary encoding would hide from zstd.
SEGMENT_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}

_BLOCK_HOURS = 168


def build_segments(
    features: DataFrame,
    channels: Sequence[str] = CHANNELS,
    shape: SampleShape = MODEL_SHAPE,
    block_hours: int = _BLOCK_HOURS,
) -> DataFrame:
    """Split each station's series into segments. Every sample belongs to exactly one segment.

    Partitioning time into blocks bounds the row size and distributes long series across tasks.
    Each block overlaps the next by enough hours to complete its last sample, but too few to fit
    another. Blocks are then split into segments at gaps.
    """
    blocks = partition_hours_by_block(features, "location", shape, block_hours)
    return _series_to_segments(_collect_series(blocks, ["location"], channels), shape)


def partition_hours_by_block(
    hourly_df: DataFrame,
    key: str,
    shape: SampleShape = MODEL_SHAPE,
    block_hours: int = _BLOCK_HOURS,
    size: int = 0,
) -> DataFrame:
    """Replicate each hour to every ``block`` that needs it and repartition by key and block.

    Partial aggregation does not shrink lists, so shuffling before ``collect_list`` adds no cost.
    ``size`` is the expected number of hourly rows, if known, and is used to size the shuffle.
    """
    hour_no = F.col("hour_no")
    overlap = shape.hours - 1
    blocks = F.sequence(
        F.floor((hour_no - overlap) / block_hours), F.floor(hour_no / block_hours)
    )
    return (
        hourly_df.withColumn("hour_no", to_hour_no(F.col("time")))
        .withColumn("block", F.explode(blocks))
        .transform(shuffle_to_sort, size + size * overlap // block_hours, key, "block")
        .withColumn("time", from_hour_no(hour_no))
    )


def partition_spans_by_block(
    spans: DataFrame, key: str, values: Sequence[str], size: int = 0
) -> DataFrame:
    """Partition spans like `partition_hours_by_block`, unpacking them only after the shuffle."""
    overlap = MODEL_SHAPE.hours - 1
    block_start = F.col("block") * _BLOCK_HOURS
    bounds = F.col("first_hour") - overlap, F.col("last_hour")
    blocks = F.sequence(*(F.floor(hour_no / _BLOCK_HOURS) for hour_no in bounds))
    return (
        spans.withColumn("block", F.explode(blocks))
        .transform(
            clip_spans, values, block_start, block_start + _BLOCK_HOURS + overlap - 1
        )
        .transform(shuffle_to_sort, size + size * overlap // _BLOCK_HOURS, key, "block")
        .transform(unpack_spans, values)
    )


def build_copartitioned_segments(
    station_df: DataFrame, shared_df: DataFrame, key: str
) -> DataFrame:
    """Build segments from the inner join of two tables on key and hour, without a shuffle.

    Both inputs must come from `partition_hours_by_block` or `partition_spans_by_block`.
    ``station_df`` holds each station's leading channels, and ``shared_df`` holds the remaining
    channels, which are common to all stations with the same key. See `build_segments`.
    """

    def collect_channels(df: DataFrame, *keys: str) -> DataFrame:
        return _collect_series(
            df, keys, [name for name in CHANNELS if name in df.columns]
        )

    def append_shared_channels(hour: Column) -> Column:
        channels = F.concat(hour["channels"], F.try_element_at("by_hour", hour["no"]))
        return F.struct(hour["no"].alias("no"), channels.alias("channels"))

    lookup = collect_channels(shared_df, key).selectExpr(
        key, "block", "map_from_entries(series) AS by_hour"
    )
    joined = collect_channels(station_df, key, "location").join(
        lookup.hint("shuffle_hash"), [key, "block"]
    )
    series = F.filter(
        F.transform("series", append_shared_channels),
        lambda hour: hour["channels"].isNotNull(),
    )
    return _series_to_segments(
        joined.select("location", series.alias("series")), MODEL_SHAPE
    )


def get_sample_keys(segments: DataFrame, shape: SampleShape = MODEL_SHAPE) -> DataFrame:
    """Return the ``location`` and anchor ``time`` of every sample."""
    anchors = segments.select(
        "location", "start", F.explode(_anchor_indices(shape)).alias("anchor")
    )
    return anchors.select("location", _time_at(F.col("anchor")).alias("time"))


def expand_samples(segments: DataFrame, shape: SampleShape = MODEL_SHAPE) -> DataFrame:
    """Explode segments into one row per sample, without a shuffle.

    ``x`` holds the channels up to the anchor ``time``, oldest hour first, and ``y`` holds the first
    channel for the hours after it. ``complete`` is true if ``x`` contains no nulls.
    """

    def build_sample(anchor: Column, is_complete: Column, targets: Column) -> Column:
        # F.slice uses 1-based indices.
        target_start = anchor + 2
        return F.struct(
            _time_at(anchor).alias("time"),
            F.slice("hours", target_start - shape.input_hours, shape.input_hours).alias(
                "x"
            ),
            F.slice(targets, target_start, shape.horizon).alias("y"),
            is_complete.alias("complete"),
        )

    samples = evaluate_once(
        F.transform("hours", lambda hour: hour[0]),
        lambda targets: F.zip_with(
            _anchor_indices(shape),
            completeness_mask(shape),
            lambda anchor, is_complete: build_sample(anchor, is_complete, targets),
        ),
    )
    return segments.select("location", F.inline(samples))


def map_sample_anchors(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the anchor time of each sample in a segment, returning an array."""
    return F.transform(
        _anchor_indices(MODEL_SHAPE), lambda anchor: func(_time_at(anchor))
    )


def completeness_mask(shape: SampleShape = MODEL_SHAPE) -> Column:
    """Return a boolean array marking the samples in a segment whose input has no nulls."""

    def is_complete(anchor: Column, null_indices: Column) -> Column:
        return ~F.exists(
            null_indices, lambda i: (anchor - i).between(0, shape.input_hours - 1)
        )

    return evaluate_once(
        F.array_compact(
            F.transform("hours", lambda hour, i: F.when(has_missing(hour), i))
        ),
        lambda null_indices: F.transform(
            _anchor_indices(shape), lambda anchor: is_complete(anchor, null_indices)
        ),
    )


def count_samples(segments: DataFrame) -> tuple[int, int]:
    """Return the total sample count and the number of samples with nulls in their input."""
    samples = segments.select(F.explode(completeness_mask()).alias("complete"))
    return tuple(samples.agg(F.count("*"), F.count_if(~F.col("complete"))).first())


def count_samples_in_run(
    run_length: Column, shape: SampleShape = MODEL_SHAPE
) -> Column:
    """Return the number of samples in a run of ``run_length`` consecutive hours."""
    return F.greatest(run_length - (shape.hours - 1), F.lit(0))


def _collect_series(
    blocks: DataFrame, keys: Sequence[str], channels: Sequence[str]
) -> DataFrame:
    hour = F.expr(f"struct(hour_no AS no, array({', '.join(channels)}) AS channels)")
    # A leading hash key sorts faster than station names and interleaves stations for training.
    grouped = blocks.groupBy(F.xxhash64("block", *keys), *keys, "block")
    return grouped.agg(F.sort_array(F.collect_list(hour)).alias("series"))


def _series_to_segments(series: DataFrame, shape: SampleShape) -> DataFrame:
    return series.select(
        "location", F.inline(_split_at_gaps(F.col("series"), shape.hours))
    )


def _split_at_gaps(series: Column, min_hours: int) -> Column:
    """Split a sorted hourly array at gaps, dropping segments shorter than ``min_hours``."""

    def index_if_after_gap(hour: Column, index: Column) -> Column:
        return F.when(hour["no"] > F.get(series, index - 1)["no"] + 1, index)

    def build_segment(start: Column, end: Column) -> Column:
        return F.when(
            end - start >= min_hours,
            F.struct(
                from_hour_no(series[start]["no"]).alias("start"),
                F.slice(series, start + 1, end - start)["channels"].alias("hours"),
            ),
        )

    segments = evaluate_once(
        F.array_compact(F.transform(series, index_if_after_gap)),
        lambda boundaries: F.zip_with(
            F.array_prepend(boundaries, 0),
            F.array_append(boundaries, F.size(series)),
            build_segment,
        ),
    )
    return F.array_compact(segments)


def _anchor_indices(shape: SampleShape) -> Column:
    """Return the zero-based indices of the anchors in a segment's ``hours`` array."""
    return F.sequence(
        F.lit(shape.input_hours - 1), F.size("hours") - (shape.horizon + 1)
    )


def _time_at(index: Column) -> Column:
    return add_hours(F.col("start"), index)
