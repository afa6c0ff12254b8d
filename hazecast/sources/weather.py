"""Weather payloads: JSON bodies with parallel hourly arrays for one grid cell."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.arrays import zip_padded
from hazecast.functions.clock import parse_weather_time
from hazecast.functions.text import parse_document
from hazecast.layout import WEATHER_VARIABLES

CELL_KEY = ("w_lat", "w_lon")
WEATHER_KEY = (*CELL_KEY, "time")
WEATHER_COLUMNS = (*WEATHER_KEY, "w_elevation", *WEATHER_VARIABLES)

_ARRAY_FIELDS = ("time", *WEATHER_VARIABLES)
_PAYLOAD_COLUMNS = ("payload_id", "fetched_at", *CELL_KEY, "w_elevation")
_ENTRIES_PER_DAY = 24

# Parse elevation as a variant so that a type mismatch does not invalidate the payload.
_BODY_FIELDS = f"""
    latitude double, longitude double, elevation variant,
    hourly struct<
        time array<string>, {", ".join(f"{name} array<double>" for name in WEATHER_VARIABLES)}>"""


def parse_payloads(payloads: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Parse and validate each payload, preserving ``passthrough_cols``.

    ``status`` is the first that applies: ``refused`` (not HTTP 200), ``malformed`` (not a single
    complete JSON object matching the schema), ``ragged`` (arrays of unequal length), ``ok``.
    Only ``ok`` payloads have ``w_lat``, ``w_lon``, ``w_elevation`` and ``hourly`` populated.
    """
    is_http_ok = F.col("http_status").eqNullSafe(200)
    # Use a generator to parse once; a plain column would be reparsed by every filter on it.
    parsed_df = payloads.select(
        *passthrough_cols,
        is_http_ok.alias("answered"),
        F.inline_outer(
            F.array(parse_document(F.when(is_http_ok, F.col("body")), _BODY_FIELDS))
        ),
    )
    hourly = F.col("document.hourly")
    is_well_formed = F.expr("""complete AND fits AND document.hourly.time IS NOT NULL
           AND document.latitude IS NOT NULL AND document.longitude IS NOT NULL""")
    lengths = [F.array_size(hourly[name]) for name in _ARRAY_FIELDS]
    status = (
        F.when(~F.col("answered"), "refused")
        .when(~is_well_formed, "malformed")
        .when(F.least(*lengths) != F.greatest(*lengths), "ragged")
        .otherwise("ok")
    )
    body = F.when(F.col("status") == "ok", F.col("document"))
    return parsed_df.withColumn("status", status).select(
        *passthrough_cols,
        "status",
        body["latitude"].alias("w_lat"),
        body["longitude"].alias("w_lon"),
        F.to_json(body["elevation"]).try_cast("double").alias("w_elevation"),
        body["hourly"].alias("hourly"),
    )


def audit_payloads(payloads: DataFrame) -> DataFrame:
    """Return each payload's status and, if valid, its cell, entry count and missing value count.

    ``rejected_body`` holds the raw body of invalid payloads so that they can be quarantined.
    """
    hourly = F.col("hourly")
    entry_count = F.array_size(hourly["time"]).cast("long")
    non_null_count = sum(
        F.coalesce(F.array_size(F.array_compact(hourly[name])), F.lit(0))
        for name in WEATHER_VARIABLES
    )
    return parse_payloads(payloads, ["payload_id", "body"]).select(
        "payload_id",
        "status",
        *CELL_KEY,
        entry_count.alias("entries"),
        (entry_count * len(WEATHER_VARIABLES) - non_null_count).alias("missing_values"),
        F.when(F.col("status") != "ok", F.col("body")).alias("rejected_body"),
    )


def zip_entries(hourly: Column) -> Column:
    """Zip the parallel arrays into one array of entries, filling missing variables with null."""
    return zip_padded({name: hourly[name] for name in _ARRAY_FIELDS})


def split_into_days(parsed_df: DataFrame) -> DataFrame:
    """Split each valid payload into rows of up to 24 entries, starting at offset ``entry_no``."""
    entry_count = F.array_size("hourly.time")
    offset = F.col("entry_no")
    offsets = F.when(
        entry_count > 0, F.sequence(F.lit(0), entry_count - 1, F.lit(_ENTRIES_PER_DAY))
    )
    slices = (
        F.slice(f"hourly.{name}", offset + 1, _ENTRIES_PER_DAY).alias(name)
        for name in _ARRAY_FIELDS
    )
    return parsed_df.withColumn("entry_no", F.explode(offsets)).select(
        *_PAYLOAD_COLUMNS, offset, F.struct(*slices).alias("hourly")
    )


def explode_weather_entries(daily_df: DataFrame) -> DataFrame:
    """Explode `split_into_days` output to one row per entry, dropping unparseable timestamps."""
    entries = F.posexplode(zip_entries(F.col("hourly"))).alias("position", "entry")
    return (
        daily_df.select("*", entries)
        .select(
            *_PAYLOAD_COLUMNS,
            (F.col("entry_no") + F.col("position")).alias("entry_no"),
            "entry.*",
        )
        .withColumn("time", parse_weather_time(F.col("time")))
        .filter(F.col("time").isNotNull())
    )


def entry_precedence() -> list[Column]:
    """Return the deduplication order for a cell and hour: latest fetch, then its first entry."""
    return [F.desc("fetched_at"), F.desc("payload_id"), F.asc("entry_no")]
