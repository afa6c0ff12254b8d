"""Streaming ingestion of archive files and weather payloads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import month_no
from hazecast.layout import WEATHER_VARIABLES
from hazecast.operators.weather import prune_superseded_entries
from hazecast.session import cached
from hazecast.sources import archive, weather
from hazecast.streaming.job import StreamJob


class ArchiveIngest(StreamJob):
    """Maintains the records from the latest version of each archive file.

    The table has one row per file path, with that version's records nested inside. A newer version
    replaces the row and removes the old records, even if it has no valid records of its own.
    """

    inputs = ("archive_files",)
    schema = f"""
        location_id bigint, folder_year int, folder_month int, file_name string, file_id bigint,
        landed_at timestamp_ntz, status string, records {archive.RECORDS_TYPE}"""

    def part(self) -> Column:
        return month_no(F.col("folder_year"), F.col("folder_month"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_rejected = F.col("status").isin("unreadable", "malformed")
        parsed_df = archive.parse_files(
            batch.withColumn("text", F.col("content"))
        ).withColumns(
            {
                "text": F.when(is_rejected, F.col("text")),
                "records": F.when(~is_rejected, F.col("records")),
            }
        )
        with cached(parsed_df) as files:
            self._quarantine(files.filter(is_rejected).drop("records"), batch_id)
            self._upsert(files, archive.FILE_PATH, [archive.issue_order().desc()])

    def result(self) -> DataFrame:
        return archive.file_records(self.table.read(), "file_id")


class WeatherUpsert(StreamJob):
    """Upserts one row per weather grid cell and hour, from the latest fetch that covers it."""

    inputs = ("weather_archive",)
    schema = f"""
        w_lat double, w_lon double, time timestamp_ntz, w_elevation double,
        {", ".join(f"{name} double" for name in WEATHER_VARIABLES)},
        fetched_at timestamp_ntz, payload_id bigint, entry_no int"""

    def part(self) -> Column:
        return self._period(F.col("time"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_rejected = F.col("status") != "ok"
        parsed_df = weather.parse_payloads(batch, batch.columns)
        with cached(
            parsed_df.withColumn("body", F.when(is_rejected, F.col("body")))
        ) as payloads:
            self._quarantine(
                payloads.filter(is_rejected).select(*batch.columns, "status"), batch_id
            )
            entries = prune_superseded_entries(payloads)
            self._upsert(entries, weather.WEATHER_KEY, weather.entry_precedence())

    def result(self) -> DataFrame:
        return self.table.read().select(*weather.WEATHER_COLUMNS)
