"""Queries that ingest and audit the station catalog, archive files and weather payloads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.operators import catalog, quality, weather
from hazecast.plans import ingest
from hazecast.queries import AS_OF
from hazecast.sources import archive
from hazecast.sources.storage import resolve_output_folder, store_table
from hazecast.sources.tables import Tables
from hazecast.sources.weather import audit_payloads


def select_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog stations in the target area that have a PM2.5 sensor."""
    return catalog.select_stations(Tables(spark, data_dir)["station_catalog"])


def archive_file_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each archive file's validation status and quarantine bad records."""
    folder = resolve_output_folder(spark, output)
    parsed = ingest.parse_delivery(Tables(spark, data_dir)["archive_files"])
    audit = store_table(archive.audit_files(parsed), folder, "file_audit")
    bad_records = audit.select("file_id", F.explode("bad_lines").alias("raw_text"))
    store_table(bad_records, folder, "quarantined_records")
    return audit.drop("bad_lines")


def archive_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all valid archive files into one typed table, matching columns by header name."""
    parsed = ingest.parse_delivery(Tables(spark, data_dir)["archive_files"])
    records = archive.file_records(parsed, "file_id")
    return store_table(records, resolve_output_folder(spark, output), "archive_records")


def merge_archive_delivery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new and corrected archive files into the readings table and return the result."""
    tables = Tables(spark, data_dir)
    target_table = ingest.readings_table(resolve_output_folder(spark, output))
    ingest.start_readings_table(tables["readings"], target_table)
    ingest.merge_delivery(tables["archive_files"], target_table)
    return target_table.read()


def archive_month_coverage(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report which training months are present, missing or late for each selected station."""
    tables = Tables(spark, data_dir)
    stations = catalog.select_stations(tables["station_catalog"])
    return quality.compute_monthly_coverage(tables["readings"], stations, as_of)


def weather_payload_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report each weather payload's status and missing data in valid ones. Quarantine the rest."""
    folder = resolve_output_folder(spark, output)
    payloads = Tables(spark, data_dir)["weather_archive"]
    audit = store_table(audit_payloads(payloads), folder, "payload_audit")
    rejected = audit.filter("status != 'ok'").select(
        "payload_id", "status", "rejected_body"
    )
    store_table(rejected, folder, "quarantined_payloads")
    return audit.drop("rejected_body")


def weather_hours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the weather table, with one row per grid cell and local hour."""
    hourly_weather = weather.build_hourly_weather(
        Tables(spark, data_dir)["weather_archive"]
    )
    return store_table(
        hourly_weather, resolve_output_folder(spark, output), "weather_hours"
    )
