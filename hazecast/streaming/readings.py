"""Per-station streaming views of raw readings that handle late and duplicate records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.aqi import aqi_columns
from hazecast.functions.clock import (
    add_hours,
    hours_between,
    parse_reading_epoch_seconds,
)
from hazecast.operators import cleaning
from hazecast.operators.ranking import first_per_group
from hazecast.operators.sequences import count_samples_in_run
from hazecast.operators.series import find_runs, merge_runs
from hazecast.streaming.job import StreamJob


class HourlyUpsert(StreamJob):
    """Upserts the reading closest to each hour per location, regardless of arrival time."""

    inputs = ("readings",)
    schema = """
        location string, time timestamp_ntz, ingest_seq bigint, value double,
        seconds_off bigint, location_id bigint, datetime string"""

    def part(self) -> Column:
        return self._period(F.col("time"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        hourly_df = cleaning.with_nearest_hour(
            cleaning.filter_named_readings(batch, self.rules), self.rules
        )
        clamped_df = hourly_df.withColumn("value", cleaning.clamped_value(self.rules))
        self._upsert(clamped_df, ["time", "location"], cleaning.HOUR_ORDER)

    def result(self) -> DataFrame:
        return self.table.read().select("location", "time", "ingest_seq", "value")


class StationState(StreamJob):
    """Maintains the centroid, latest reading and AQI for each location.

    Spark's state store holds the running sums, one fixed-size entry per location. Locations
    updated by a batch are appended to the table, and reads select the latest row for each.
    """

    inputs = ("readings",)
    schema = """
        location string, aq_lat double, aq_lon double, readings bigint,
        latest_datetime string, value double, aqi int, label string"""
    output_mode = "update"

    def part(self) -> Column:
        return self._name_bucket()

    def prepare(self, *streams: DataFrame) -> DataFrame:
        readings_df = cleaning.filter_named_readings(
            super().prepare(*streams), self.rules
        )
        age = -parse_reading_epoch_seconds(F.col("datetime"), self.rules.utc_offsets)
        reading = F.struct(
            "age", *cleaning.DEDUP_ORDER, "datetime", cleaning.clamped_value(self.rules)
        )
        latest = F.min(F.when(F.col("age").isNotNull(), reading)).alias("latest")
        return (
            readings_df.withColumn("age", age)
            .groupBy("location")
            .agg(*cleaning.centroid_aggregates(self.rules), latest)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        updates_df = batch.select(
            "*",
            F.col("latest.datetime").alias("latest_datetime"),
            "latest.value",
            *aqi_columns(F.col("latest.value")),
        )
        self.table.append(updates_df.select(*self.table.columns), self._newest)

    def result(self) -> DataFrame:
        return self._newest(self.table.read())

    @staticmethod
    def _newest(states_df: DataFrame) -> DataFrame:
        """Return the latest state per location, using its monotonically increasing count."""
        return first_per_group(states_df, ["location"], [F.desc("readings")])


class StationRuns(StreamJob):
    """Maintains runs of consecutive hours per location. Late readings merge adjacent runs.

    The runs are the only state. They are split at period boundaries on write and merged on read,
    so a batch touches only the partitions containing its hours, regardless of run length.
    """

    inputs = ("readings",)
    schema = "location string, run_start timestamp_ntz, run_end timestamp_ntz"

    def part(self) -> Column:
        return self._period(F.col("run_start"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        hourly_df = cleaning.with_nearest_hour(
            cleaning.filter_named_readings(batch, self.rules), self.rules
        )
        runs_df = self._cut(find_runs(hourly_df.select("location", "time").distinct()))
        self.table.merge(
            runs_df,
            lambda stored_df, new_df: self._cut(
                merge_runs(stored_df.unionByName(new_df))
            ),
        )

    def result(self) -> DataFrame:
        hours = hours_between(F.col("run_start"), F.col("run_end")) + 1
        runs_df = merge_runs(self.table.read())
        return runs_df.withColumns(
            {"hours": hours, "anchors": count_samples_in_run(hours)}
        )

    def _cut(self, runs_df: DataFrame) -> DataFrame:
        start = F.col("run_start")
        end = F.col("run_end")
        period = F.col("period")
        periods = F.explode(F.sequence(self._period(start), self._period(end)))
        return runs_df.withColumn("period", periods).select(
            "location",
            F.greatest(start, self._period_start(period)).alias("run_start"),
            F.least(end, add_hours(self._period_start(period + 1), -1)).alias(
                "run_end"
            ),
        )
