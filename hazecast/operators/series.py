"""Gaps-and-islands analysis, interpolation and summaries for hourly series.

Inputs have one row per ``location`` and hour, so a station's window partition holds at most
8,784 rows per year, regardless of how many readings it reported.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.aqi import MODERATE_LIMIT, aqi_columns, aqi_label
from hazecast.functions.clock import add_hours, hours_between, to_hour_no
from hazecast.operators.sequences import count_samples_in_run
from hazecast.session import get_shuffle_partitions

# Gaps are filled in chunks of this many hours to distribute long gaps across tasks.
_FILL_PIECE_HOURS = 4096


def find_runs(hourly_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per maximal run of consecutive hours, with any additional aggregates."""
    row_number = F.row_number().over(Window.partitionBy("location").orderBy("time"))
    return (
        hourly_df.withColumn("_run", to_hour_no(F.col("time")) - row_number)
        .groupBy("location", "_run")
        .agg(
            F.min("time").alias("run_start"),
            F.max("time").alias("run_end"),
            F.count("*").alias("hours"),
            *aggregates,
        )
        .drop("_run")
    )


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs per ``location`` into ``run_start``, ``run_end`` rows."""
    window = Window.partitionBy("location").orderBy("run_start", "run_end")
    max_previous_end = F.max("run_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "_after_gap", hours_between(max_previous_end, F.col("run_start")) > 1
        )
        .withColumn("_run", F.count_if("_after_gap").over(window))
        .groupBy("location", "_run")
        .agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"))
        .drop("_run")
    )


def summarize_runs_and_gaps(hourly_df: DataFrame) -> DataFrame:
    """Return each run with its sample count and the hours since the previous run ended."""
    previous_end = F.lag("run_end").over(
        Window.partitionBy("location").orderBy("run_start")
    )
    return find_runs(hourly_df).withColumns(
        {
            "gap_hours": hours_between(previous_end, F.col("run_start")),
            "anchors": count_samples_in_run(F.col("hours")),
        }
    )


def interpolate_series(hourly_df: DataFrame) -> DataFrame:
    """Fill gaps in each series by linear interpolation.

    ``hole_hours`` is the gap length for interpolated rows and 0 for observed values.
    """
    window = Window.partitionBy("location").orderBy("time")
    hours_to_next = hours_between(F.col("time"), F.lead("time").over(window))
    step, chunk_start, interval, value = map(F.col, ("step", "piece", "span", "value"))
    interpolated = value + (F.col("next_value") - value) * step / interval
    return (
        hourly_df.select(
            "location",
            "time",
            "value",
            F.lead("value").over(window).alias("next_value"),
            F.coalesce(hours_to_next, F.lit(1)).alias("span"),
        )
        .withColumn(
            "piece",
            F.explode(F.sequence(F.lit(0), interval - 1, F.lit(_FILL_PIECE_HOURS))),
        )
        .repartition(
            get_shuffle_partitions(hourly_df.sparkSession), "location", "piece"
        )
        .withColumn(
            "step",
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + _FILL_PIECE_HOURS, interval) - 1
                )
            ),
        )
        .select(
            "location",
            add_hours(F.col("time"), step).alias("time"),
            F.when(step == 0, value).otherwise(interpolated).alias("value"),
            F.when(step == 0, 0).otherwise(interval - 1).alias("hole_hours"),
        )
    )


def summarize_daily(hourly_df: DataFrame) -> DataFrame:
    """Compute each station's daily mean, peak, earliest peak time and AQI of the mean."""
    # The rounded mean determines the AQI band, so use an exact, order-independent decimal sum.
    total = F.sum(F.col("value").cast("decimal(24,12)"))
    peak = F.min(F.struct(-F.col("value"), "time"))
    daily_df = hourly_df.groupBy(
        "location", F.col("time").cast("date").alias("day")
    ).agg(
        F.count("*").alias("hours"),
        F.round(total / F.count("*"), 6).cast("double").alias("mean_value"),
        F.max("value").alias("peak_value"),
        peak["time"].alias("peak_time"),
    )
    return daily_df.select("*", *aqi_columns(F.col("mean_value")))


def find_episodes_above(
    hourly_df: DataFrame, threshold: float = MODERATE_LIMIT
) -> DataFrame:
    """Return runs of consecutive hours in which a station's value exceeded the threshold."""
    episodes = find_runs(
        hourly_df.filter(F.col("value") > threshold),
        F.avg("value").alias("mean_value"),
        F.max("value").alias("peak_value"),
    )
    return episodes.withColumnsRenamed(
        {"run_start": "start_time", "run_end": "end_time"}
    ).withColumn("peak_label", aqi_label(F.col("peak_value")))
