"""Data quality reports on issues that cleaning corrects, drops or masks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.config import DEFAULT_RULES, Months, Rules
from hazecast.functions.clock import in_months, month_no, parse_reading_time, to_hour_no
from hazecast.functions.geodesy import with_distance
from hazecast.functions.numbers import is_finite, nan_to_null
from hazecast.functions.text import has_text
from hazecast.operators.cleaning import (
    DEDUP_KEY,
    DEDUP_ORDER,
    POSITION_COLUMNS,
    filter_pollutant_readings,
    select_station_hours,
    with_nearest_hour,
)
from hazecast.operators.joins import join_lookup
from hazecast.operators.sequences import count_samples_in_run
from hazecast.operators.series import find_runs
from hazecast.operators.weather import attach_weather, has_long_history, has_near_cell


def compute_monthly_coverage(
    readings: DataFrame, stations: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count total and late-arriving readings per station and training month."""
    months = Months.before(as_of, rules.training_months)
    counts = (
        filter_pollutant_readings(readings, rules)
        .filter(in_months(F.col("folder_year"), F.col("folder_month"), months))
        .withColumn("month_no", month_no(F.col("folder_year"), F.col("folder_month")))
        .groupBy("location_id", "month_no")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("landed_at").cast("date") >= as_of).alias("late_readings"),
        )
    )
    month_spine = F.explode(F.sequence(F.lit(months.first), F.lit(months.last)))
    month_start = F.add_months(
        F.lit(months.date_from), F.col("month_no") - months.first
    )
    return (
        stations.select("location_id", month_spine.alias("month_no"))
        .join(counts, ["location_id", "month_no"], "left")
        .select(
            "location_id", month_start.alias("month_start"), "readings", "late_readings"
        )
        .fillna(0, ["readings", "late_readings"])
    )


def count_reading_faults(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count pollutant readings that fail each quality check, per station ID and archive month."""
    value, lat, lon = (nan_to_null(F.col(name)) for name in ("value", "lat", "lon"))
    conditions = {
        "readings": F.lit(True),
        "missing_values": value.isNull(),
        "below_zero": value < rules.min_value,
        "above_100": value > rules.max_value,
        "wrong_sign": (lat * rules.lat_sign < 0) | (lon * rules.lon_sign < 0),
        "nameless": ~has_text(F.col("location")),
    }
    partition_cols = ("location_id", "folder_year", "folder_month")
    per_timestamp = (
        filter_pollutant_readings(readings, rules)
        .groupBy(*partition_cols, "datetime")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    raw_time = F.col("datetime")
    row_count = F.col("readings")
    is_invalid_time = parse_reading_time(raw_time, rules.utc_offsets).isNull()
    return per_timestamp.groupBy(*partition_cols).agg(
        *(F.sum(name).alias(name) for name in conditions),
        F.sum(F.when(is_invalid_time, row_count).otherwise(0)).alias("bad_time"),
        F.sum(F.when(raw_time.isNotNull(), row_count - 1).otherwise(0)).alias(
            "repeats"
        ),
    )


def conflicting_duplicates(positioned_readings: DataFrame) -> DataFrame:
    """Return duplicate groups with conflicting values and the reading that deduplication keeps."""
    first_reading = F.min(F.struct(*DEDUP_ORDER, "location", "value"))
    groups = positioned_readings.groupBy(*DEDUP_KEY).agg(
        first_reading.alias("kept"),
        F.count("*").alias("candidates"),
        F.count_distinct("location_id").alias("location_ids"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return groups.filter("low < high").select(
        "kept.ingest_seq",
        "kept.location",
        "datetime",
        F.col("kept.value").alias("kept_value"),
        "candidates",
        "location_ids",
        "low",
        "high",
    )


def compute_position_spread(
    named_readings: DataFrame, centroids: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure how far each station name's reported positions are from their centroid.

    Distance is computed once per distinct position and weighted by its reading count.
    """
    has_position = is_finite(F.col("lat")) & is_finite(F.col("lon"))
    position_counts = named_readings.groupBy(
        "location",
        "location_id",
        F.when(has_position, F.abs("lat") * rules.lat_sign).alias("lat"),
        F.when(has_position, F.abs("lon") * rules.lon_sign).alias("lon"),
    ).count()
    valid_centroids = centroids.select("location", *POSITION_COLUMNS).dropna()
    joined = join_lookup(position_counts, valid_centroids, ["location"])
    miles = F.col("distance_mi")
    weight = F.when(F.col("lat").isNotNull(), F.col("count"))
    return (
        with_distance(joined, ("lat", "lon"), POSITION_COLUMNS)
        .groupBy("location")
        .agg(
            F.count_distinct("location_id").alias("location_ids"),
            F.count_distinct("lat", "lon").alias("positions"),
            F.max(miles).alias("max_miles"),
            (F.sum(miles * weight) / F.sum(weight)).alias("mean_miles"),
        )
    )


def summarize_station_history(
    named_readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count readings and distinct hours per station name in a single pass over raw readings.

    Hours are tracked in a bitmap of 64-bit words, partially aggregated before the shuffle. For
    calendar-bounded series this is smaller than a HyperLogLog sketch, and it is exact. It only
    estimates the outcome of the minimum-history rule, because cleaning merges station names.
    """
    hour_no = to_hour_no(F.col("time"))
    bitmap_words = (
        with_nearest_hour(named_readings, rules)
        .select(
            "location",
            F.floor(hour_no / 64).alias("word"),
            F.pmod(hour_no, 64).alias("bit"),
        )
        .groupBy("location", "word")
        .agg(
            F.count("*").alias("readings"),
            F.expr("bit_or(shiftleft(1L, int(bit))) AS bits"),
        )
    )
    distinct_hours = F.sum(F.bit_count("bits"))
    return bitmap_words.groupBy("location").agg(
        F.sum("readings").alias("readings"),
        distinct_hours.alias("hours_estimate"),
        (distinct_hours > rules.min_history_hours).alias("likely_enough"),
    )


def check_station_eligibility(
    hourly_df: DataFrame,
    sites: DataFrame,
    weather: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Report whether each station contributes samples and, if not, the first rule it fails.

    Sample counts are derived from run lengths without building the samples.
    """
    runs = find_runs(attach_weather(select_station_hours(hourly_df, sites), weather))
    totals = runs.groupBy("location").agg(
        F.sum("hours").alias("matched_hours"),
        F.sum(count_samples_in_run(F.col("hours"))).alias("anchors"),
    )
    status = (
        F.when(~has_long_history(rules), "short_history")
        .when(~has_near_cell(rules), "no_near_cell")
        .when(F.col("anchors") == 0, "no_unbroken_run")
        .otherwise("used")
    )
    return (
        sites.join(totals, "location", "left")
        .fillna(0, ["matched_hours", "anchors"])
        .select(
            "location",
            "hours",
            "matched_hours",
            "distance_mi",
            F.when(status == "used", F.col("anchors")).otherwise(0).alias("samples"),
            status.alias("verdict"),
        )
    )
