"""Column expressions for local wall-clock timestamps.

Time series are keyed by local time as ``timestamp_ntz``. Several Spark datetime functions convert
through the session time zone and shift timestamps that fall in the spring DST gap. These
expressions avoid those functions, so results are independent of the session time zone.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazecast.config import Months

HOUR_SECONDS = 3600

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ISO_MINUTE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d"


def to_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to wall-clock seconds since 1970-01-01 00:00."""
    return (timestamp - F.expr(_EPOCH)).cast("long")


def from_seconds(seconds: Column) -> Column:
    return F.expr(_EPOCH) + seconds.cast("interval second")


def to_hour_no(timestamp: Column) -> Column:
    """Convert a timestamp to whole wall-clock hours since 1970-01-01 00:00."""
    return F.floor(to_seconds(timestamp) / HOUR_SECONDS)


def from_hour_no(hour_no: Column) -> Column:
    return add_hours(F.expr(_EPOCH), hour_no)


def add_hours(timestamp: Column, hours: Column | int) -> Column:
    """Add hours to a local timestamp, ignoring DST transitions."""
    return timestamp + F.lit(hours).cast("interval hour")


def hours_between(start: Column, end: Column) -> Column:
    return (end - start).cast("interval hour").cast("long")


def month_no(year: Column, month: Column) -> Column:
    """Return the month index as defined by `hazecast.config.Months`."""
    return year.cast("long") * 12 + month - 1


def in_months(year: Column, month: Column, months: Months) -> Column:
    """Check whether a year and month fall within ``months``.

    Uses simple comparisons to allow partition pruning and row group skipping.
    """
    start, end = months.date_from, months.date_to
    on_or_after_start = (year > start.year) | (
        (year == start.year) & (month >= start.month)
    )
    on_or_before_end = (year < end.year) | ((year == end.year) & (month <= end.month))
    return month.between(1, 12) & on_or_after_start & on_or_before_end


def nearest_hour_no(seconds: Column) -> Column:
    """Round to the nearest hour, with ties to even: 00:30 rounds down and 01:30 rounds up."""
    return F.rint(seconds / HOUR_SECONDS).cast("long")


def parse_reading_time(text: Column, utc_offsets: Sequence[str]) -> Column:
    """The wall-clock part of text such as ``2024-01-01T05:00:00-08:00``.

    The offset is cut off, not applied. Other offsets, other forms and impossible dates
    give null.
    """
    offset_pattern = "|".join(map(re.escape, utc_offsets))
    well_formed = text.rlike(rf"{_ISO_MINUTE_PATTERN}:\d\d(?:{offset_pattern})\z")
    return F.when(well_formed, F.substring(text, 1, 19).try_cast("timestamp_ntz"))


def parse_reading_epoch_seconds(text: Column, utc_offsets: Sequence[str]) -> Column:
    """Parse a string accepted by `parse_reading_time` into epoch seconds, applying its offset."""
    offset = F.substring(text, 20, 6).try_cast("interval hour to minute")
    return to_seconds(parse_reading_time(text, utc_offsets) - offset)


def parse_weather_time(text: Column) -> Column:
    """Parse a timestamp such as ``2024-01-01T05:00``, returning null for any other format."""
    return F.when(
        text.rlike(rf"{_ISO_MINUTE_PATTERN}\z"), text.try_cast("timestamp_ntz")
    )


def utc_to_local(utc_time: Column, zone: str) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)


def iso_with_offset(local_time: Column, epoch_seconds: Column) -> Column:
    """Text such as ``2024-11-03T01:00:00-07:00`` for a clock reading and its instant."""
    offset = to_seconds(local_time) - epoch_seconds
    hours_and_minutes = F.substring(from_seconds(F.abs(offset)).cast("string"), 12, 5)
    return F.concat(
        F.replace(local_time.cast("string"), F.lit(" "), F.lit("T")),
        F.when(offset < 0, "-").otherwise("+"),
        hours_and_minutes,
    )
