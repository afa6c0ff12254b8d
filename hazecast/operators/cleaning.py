"""Clean raw readings and reduce them to one value per station and hour.

IDs are unreliable because devices are swapped and renamed. Each location *name* is assigned the
centroid of its reported positions, and names with the same centroid form a *station*.

To limit skew from hot names or heavy duplication, readings first go through aggregations and
top-1 selections, which Spark partially evaluates before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.config import DEFAULT_RULES, Rules
from hazecast.functions import clock
from hazecast.functions.numbers import clamp, mean_degrees
from hazecast.functions.text import has_text, strip
from hazecast.operators.joins import join_counted_lookup, join_lookup
from hazecast.operators.ranking import first_per_group
from hazecast.session import get_shuffle_partitions, shuffle_to_sort

POSITION_COLUMNS = ("aq_lat", "aq_lon")

# Readings with the same DEDUP_KEY are duplicates; the first in DEDUP_ORDER is kept.
DEDUP_KEY = (*POSITION_COLUMNS, "datetime")
DEDUP_ORDER = ("location_id", "ingest_seq")

# Sort order for selecting the reading that represents each hour.
HOUR_ORDER = ("seconds_off", "location_id", "datetime", "ingest_seq")

# Stations with more readings than this (over two per hour for a year) are treated as skewed.
_SKEW_THRESHOLD_READINGS = 20_000
# A station's readings are partitioned into periods of this many hours for the shuffle.
_PERIOD_HOURS = 720
# Bit offsets of `seconds_off` and the hour number in the result of `_encode_timestamp`.
_SECONDS_BIT, _HOUR_BIT = 13, 24


def is_pollutant(rules: Rules = DEFAULT_RULES) -> Column:
    """Match readings of the configured pollutant. The match is case- and whitespace-sensitive."""
    return F.col("parameter") == rules.parameter


def filter_pollutant_readings(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    return readings.filter(is_pollutant(rules))


def filter_named_readings(
    readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep pollutant readings with a non-blank location name, and trim the name."""
    name = F.col("location")
    return (
        filter_pollutant_readings(readings, rules)
        .filter(has_text(name))
        .withColumn("location", strip(name))
    )


def centroid_aggregates(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Return aggregates for a name's centroid, in the configured hemisphere, and its row count."""
    return [
        (mean_degrees(F.abs("lat")) * rules.lat_sign).alias("aq_lat"),
        (mean_degrees(F.abs("lon")) * rules.lon_sign).alias("aq_lon"),
        F.count("*").alias("readings"),
    ]


def compute_station_centroids(
    named_readings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per name with ``location``, ``aq_lat``, ``aq_lon`` and ``readings``."""
    return named_readings.groupBy("location").agg(*centroid_aggregates(rules))


def build_site_lookup(centroids: DataFrame) -> DataFrame:
    """Return the names that have a position, flagging those that share it with ``is_shared``.

    ``readings`` is the reading count per name, and ``station_readings`` the total per position.
    """
    valid_centroids = centroids.select(
        "location", *POSITION_COLUMNS, "readings"
    ).dropna()
    station_window = Window.partitionBy(*POSITION_COLUMNS)
    return valid_centroids.withColumns(
        {
            "is_shared": F.count("*").over(station_window) > 1,
            "station_readings": F.sum("readings").over(station_window),
        }
    )


def clamped_value(rules: Rules = DEFAULT_RULES) -> Column:
    return clamp(F.col("value"), rules.min_value, rules.max_value).alias("value")


def join_station_positions(
    named_readings: DataFrame, centroids: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join readings to their name's centroid and clamp values. Drop names without a position."""
    valid_centroids = centroids.select("location", *POSITION_COLUMNS).dropna()
    return join_lookup(named_readings, valid_centroids, ["location"]).select(
        "ingest_seq",
        "location_id",
        "location",
        "datetime",
        *POSITION_COLUMNS,
        clamped_value(rules),
    )


def located_readings(readings: DataFrame) -> DataFrame:
    """Keep one reading per position and timestamp string.

    The lowest ``location_id`` is kept, then the earliest ingested, so corrections are ignored.
    """
    return first_per_group(readings, DEDUP_KEY, DEDUP_ORDER)


def with_nearest_hour(readings: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep readings with local timestamps; add their nearest hour ``time`` and ``seconds_off``."""
    wall_clock = clock.parse_reading_time(F.col("datetime"), rules.utc_offsets)
    seconds = F.col("_seconds")
    hour_no = clock.nearest_hour_no(seconds)
    # Use explode to parse only once; Spark would re-evaluate a plain column in the filter.
    return (
        readings.withColumn(
            "_seconds", F.explode(F.array(clock.to_seconds(wall_clock)))
        )
        .filter(seconds.isNotNull())
        .withColumns(
            {
                "time": clock.from_hour_no(hour_no),
                "seconds_off": F.abs(seconds - hour_no * clock.HOUR_SECONDS),
            }
        )
        .drop("_seconds")
    )


def select_hourly_readings_by_name(
    named_readings: DataFrame, sites: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Select the reading nearest each hour for each name (``own_name``), without averaging.

    ``sites`` is the materialized output of `build_site_lookup`. ``preferred`` flags the name that
    sorts first per position and hour, so filtering on it gives one value per station and hour.

    Where names share a position, duplicates can span names, so deduplication must run first.
    Other readings are reduced directly to one per hour.

    Readings are shuffled once, by station and period. This colocates rows with the same name and
    position, so they compress well in the shuffle and downstream. Only skewed stations (above the
    skew threshold or the average partition size) are reduced beforehand, on both the map and
    reduce sides of a separate shuffle.
    """

    def deduplicate(df: DataFrame, *hour_cols: str) -> DataFrame:
        keyed_df = df.withColumn(
            "_stamp", F.when(F.col("is_shared"), F.col("datetime"))
        )
        return first_per_group(
            keyed_df, [*hour_cols, *POSITION_COLUMNS, "_stamp"], HOUR_ORDER
        ).drop("_stamp")

    total_readings = sites.agg(F.sum("readings")).first()[0] or 0
    skew_threshold = min(
        _SKEW_THRESHOLD_READINGS,
        total_readings // get_shuffle_partitions(sites.sparkSession),
    )
    site_readings = join_counted_lookup(named_readings, sites, ["location"], "readings")
    candidates = with_nearest_hour(site_readings, rules).select(
        "location",
        "time",
        *POSITION_COLUMNS,
        *HOUR_ORDER,
        clamped_value(rules),
        "is_shared",
        (F.col("station_readings") > skew_threshold).alias("_is_crowded"),
    )
    partition_key = F.xxhash64(
        *POSITION_COLUMNS, F.floor(clock.to_hour_no(F.col("time")) / _PERIOD_HOURS)
    )
    decoded_cols = {
        "_hour_no": F.shiftright("datetime", _HOUR_BIT),
        "seconds_off": F.shiftright(
            F.pmod("datetime", F.lit(1 << _HOUR_BIT)), _SECONDS_BIT
        ),
    }
    hour_window = Window.partitionBy("_period", "_hour_no", *POSITION_COLUMNS).orderBy(
        "location", *HOUR_ORDER
    )
    previous_name = F.col("_previous_name")
    return (
        candidates.filter(~F.col("_is_crowded"))
        .union(deduplicate(candidates.filter("_is_crowded"), "time"))
        .withColumns({"_period": partition_key, "datetime": _encode_timestamp(rules)})
        .transform(shuffle_to_sort, total_readings, "_period")
        .withColumns(decoded_cols)
        .transform(deduplicate, "_period", "_hour_no")
        .withColumn("_previous_name", F.lag("location").over(hour_window))
        .filter(~previous_name.eqNullSafe(F.col("location")))
        .select(
            F.col("location").alias("own_name"),
            clock.from_hour_no(F.col("_hour_no")).alias("time"),
            "ingest_seq",
            "location_id",
            *POSITION_COLUMNS,
            "value",
            previous_name.isNull().alias("preferred"),
        )
    )


def _encode_timestamp(rules: Rules) -> Column:
    """Bit-pack ``time``, ``seconds_off`` and ``datetime`` into one integer for the shuffle.

    Distinct ``datetime`` strings get distinct codes. Readings equally far from the same hour sort
    as their strings would: those before the hour first, then by UTC offset.
    """
    is_rounded_down = F.substring("datetime", 12, 2).try_cast("int") == F.hour("time")
    utc_offset = F.substr("datetime", F.lit(20))
    return (
        F.shiftleft(clock.to_hour_no(F.col("time")), _HOUR_BIT)
        + F.shiftleft("seconds_off", _SECONDS_BIT)
        + F.shiftleft(is_rounded_down.cast("int"), _SECONDS_BIT - 1)
        + sum((utc_offset > other).cast("int") for other in rules.utc_offsets)
    )


def build_station_directory(hourly_readings: DataFrame) -> DataFrame:
    """Return one row per station with its canonical name, aliases and time range.

    The input comes from `select_hourly_readings_by_name`. The canonical name, ``location``, is the
    one with the most hours; ties go to the name that sorts first.
    """
    name_stats = hourly_readings.groupBy(*POSITION_COLUMNS, "own_name").agg(
        F.count("*").alias("rows"),
        F.count_if("preferred").alias("hours"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    )
    stations = name_stats.groupBy(*POSITION_COLUMNS).agg(
        F.min(F.struct(-F.col("rows"), "own_name"))["own_name"].alias("location"),
        F.sort_array(F.collect_list("own_name")).alias("names"),
        F.count("*").alias("name_count"),
        F.sum("hours").alias("hours"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    return stations.select(
        "location",
        *POSITION_COLUMNS,
        "names",
        "name_count",
        "hours",
        "first_time",
        "last_time",
    )


def with_canonical_name(hourly_readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the canonical station name to the output of `select_hourly_readings_by_name`.

    ``stations`` is the materialized output of `build_station_directory`.
    """
    canonical_names = stations.select("location", *POSITION_COLUMNS, "hours")
    return join_counted_lookup(
        hourly_readings, canonical_names, POSITION_COLUMNS, "hours"
    ).select(
        "own_name",
        "time",
        "location",
        "location_id",
        *POSITION_COLUMNS,
        "value",
        "preferred",
    )


def select_station_hours(hourly_readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one ``value`` per hour for each given station, with all of the station's columns.

    A station has at most one row per hour here, so this join has no hot keys.
    """
    preferred = hourly_readings.filter("preferred").select(
        *POSITION_COLUMNS, "time", "value"
    )
    return preferred.join(stations, list(POSITION_COLUMNS))
