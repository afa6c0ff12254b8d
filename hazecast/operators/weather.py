"""The weather table, and joining station hours to it."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.config import DEFAULT_RULES, Rules
from hazecast.functions.clock import from_hour_no, to_hour_no
from hazecast.layout import CHANNELS, WEATHER_VARIABLES
from hazecast.models.scaler import Scaler
from hazecast.operators.cleaning import POSITION_COLUMNS
from hazecast.operators.features import build_channels, standardize
from hazecast.operators.nearest import NearestIndex
from hazecast.operators.ranking import first_per_group
from hazecast.operators.sequences import (
    build_copartitioned_segments,
    partition_hours_by_block,
    partition_spans_by_block,
)
from hazecast.operators.spans import pack_spans, value_at, week_no
from hazecast.sources import weather as payload
from hazecast.sources.weather import CELL_KEY, WEATHER_COLUMNS, WEATHER_KEY

# What an hour holds once it is joined to its weather.
HOUR_COLUMNS = (
    "time",
    "value",
    *POSITION_COLUMNS,
    "lat_diff",
    "lon_diff",
    "distance_mi",
    "w_elevation",
    *WEATHER_VARIABLES,
)

# The channels from this one on depend only on the cell and the hour.
_FIRST_CELL_CHANNEL = CHANNELS.index(WEATHER_VARIABLES[0])
_CELL_WEEK_KEY = [*CELL_KEY, "week"]


def build_hourly_weather(payloads: DataFrame) -> DataFrame:
    """One row per grid cell and hour. Where payloads overlap, the latest supplies the row.

    A cell's hours stay together by the week, so they compress well here and in every later step.
    """
    entries = prune_superseded_entries(
        payload.parse_payloads(payloads, ["payload_id", "fetched_at"])
    )
    period = F.xxhash64(*CELL_KEY, week_no(to_hour_no(F.col("time"))))
    by_period = entries.withColumn("_period", period).repartition("_period")
    latest = first_per_group(
        by_period, ["_period", *WEATHER_KEY], payload.entry_precedence()
    )
    return latest.select(*WEATHER_COLUMNS)


def prune_superseded_entries(parsed: DataFrame) -> DataFrame:
    """The entries of parsed payloads, without most of those that a later fetch supersedes.

    The more stations there are, the more often a cell's days are fetched. Days that list the
    same times are therefore settled whole, and only the winners are taken apart into hours.
    """
    days = payload.split_into_days(parsed)
    latest = first_per_group(
        days, [*CELL_KEY, "hourly.time"], payload.entry_precedence()
    )
    return payload.explode_weather_entries(latest)


def build_cell_index(weather: DataFrame, rules: Rules = DEFAULT_RULES) -> NearestIndex:
    """The weather cells, whatever hours they cover, ready to be matched to stations."""
    return NearestIndex(
        weather.select(*CELL_KEY).distinct(), CELL_KEY, rules.cell_search_miles
    )


def has_long_history(rules: Rules = DEFAULT_RULES) -> Column:
    """The history rule. It counts all of a station's hours, with weather or without."""
    return F.col("hours") > rules.min_history_hours


def has_near_cell(rules: Rules = DEFAULT_RULES) -> Column:
    return F.col("distance_mi").isNotNull() & (
        F.col("distance_mi") < rules.max_cell_miles
    )


def filter_eligible_sites(sites: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return sites.filter(has_long_history(rules) & has_near_cell(rules))


def cell_offsets(has_weather: Column) -> dict[str, Column]:
    """Where a place lies relative to its cell. An hour without weather has no cell either."""
    return {
        "lat_diff": F.when(has_weather, F.col("aq_lat") - F.col("w_lat")),
        "lon_diff": F.when(has_weather, F.col("aq_lon") - F.col("w_lon")),
        "distance_mi": F.when(has_weather, F.col("distance_mi")),
    }


def attach_weather(
    hours: DataFrame, weather: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join hours that know their cell to its weather at exactly that time; add ``has_weather``.

    The hour is part of the key, which spreads a cell that serves many stations.
    """
    # Weather compresses so well that its size on disk would invite too large a broadcast.
    marked = weather.withColumn("has_weather", F.lit(True)).hint("shuffle_hash")
    has_weather = F.col("has_weather").isNotNull()
    return hours.join(marked, list(WEATHER_KEY), how).withColumns(
        {**cell_offsets(has_weather), "has_weather": has_weather}
    )


def build_station_spans(hours: DataFrame) -> DataFrame:
    """The rows of `name_hours` as spans with one ``value`` per position and hour."""
    return pack_spans(hours.filter("preferred"), POSITION_COLUMNS, ["value"])


def build_joined_hours(
    spans: DataFrame, sites: DataFrame, weather: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The hours that train the model: those with weather, of long-lived stations near a cell.

    ``sites`` are stations that have been matched to a `cell_index`. Both rules are
    applied to them before any hour is shuffled. The hours travel as `station_spans`, which
    the join to their cell's week of weather takes apart.
    """
    hour_no = F.col("hour_no")
    first = F.col("first_hour")
    own = spans.join(filter_eligible_sites(sites, rules), list(POSITION_COLUMNS))
    hourly = _filter_whole_hours(weather).withColumn(
        "hour_no", to_hour_no(F.col("time"))
    )
    return (
        own.withColumn("week", week_no(first))
        .join(
            hourly.drop("time")
            .withColumn("week", week_no(hour_no))
            .hint("shuffle_hash"),
            _CELL_WEEK_KEY,
        )
        .filter(hour_no.between(first, F.col("last_hour")))
        .withColumns(
            {"time": from_hour_no(hour_no), "value": value_at("value", hour_no)}
        )
        .withColumns(cell_offsets(F.lit(True)))
        .select("location", *HOUR_COLUMNS)
    )


def build_joined_segments(
    spans: DataFrame,
    sites: DataFrame,
    weather: DataFrame,
    rules: Rules = DEFAULT_RULES,
    scaler: Scaler | None = None,
    channels: Collection[str] = CHANNELS,
) -> DataFrame:
    """The channels of `joined_hours` cut into stretches, standardized if a scaler is given.

    Joining first would shuffle a cell's weather again with every station that it serves. Here one
    shuffle of each side serves both the join and the cut, and channels are built only after it.
    """
    # Keys of floating-point numbers would be normalized and shuffled anew. Adding 0 merges -0.
    cell = F.concat_ws(" ", *(F.col(name) + 0.0 for name in CELL_KEY))
    eligible = filter_eligible_sites(sites, rules)
    # One size for both sides keeps their partitions paired.
    size = (eligible.agg(F.sum("hours")).first()[0] or 0) + weather.count()

    def channels_of(
        blocks: DataFrame, offered: tuple[str, ...], *keys: str
    ) -> DataFrame:
        wanted = [name for name in offered if name in channels]
        built = build_channels(blocks, [*keys, "cell", "block", "hour_no"], wanted)
        return standardize(built, scaler) if scaler else built

    at_sites = spans.join(eligible, list(POSITION_COLUMNS)).withColumn("cell", cell)
    own = partition_spans_by_block(at_sites, "cell", ["value"], size).withColumns(
        cell_offsets(F.lit(True))
    )
    shared = partition_hours_by_block(
        _filter_whole_hours(weather).withColumn("cell", cell), "cell", size=size
    )
    return build_copartitioned_segments(
        channels_of(own, CHANNELS[:_FIRST_CELL_CHANNEL], "location"),
        channels_of(shared, CHANNELS[_FIRST_CELL_CHANNEL:]),
        "cell",
    )


def _filter_whole_hours(weather: DataFrame) -> DataFrame:
    return weather.filter(F.col("time") == from_hour_no(to_hour_no(F.col("time"))))
