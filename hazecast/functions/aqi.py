"""Air quality index (AQI) values and health category labels."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class AqiBand(NamedTuple):
    low: float
    high: float
    aqi_low: int
    aqi_high: int
    label: str


# PM2.5 breakpoints in micrograms per cubic metre, with each band's AQI range and label.
PM25_BANDS = (
    AqiBand(0.0, 9.0, 0, 50, "Good"),
    AqiBand(9.0, 35.4, 50, 100, "Moderate"),
    AqiBand(35.4, 55.4, 100, 150, "Unhealthy for Sensitive Groups"),
    AqiBand(55.4, 125.4, 150, 200, "Unhealthy"),
    AqiBand(125.4, 225.4, 200, 300, "Very Unhealthy"),
    AqiBand(225.4, 10000.0, 300, 10000, "Hazardous"),
)

MODERATE_LIMIT = PM25_BANDS[1].high


def aqi_index(concentration: Column, bands: Sequence[AqiBand] = PM25_BANDS) -> Column:
    """Linearly interpolate the AQI within its band and round half to even. Negatives count as 0."""
    clamped = F.greatest(concentration, F.lit(0.0))

    def interpolate(band: AqiBand) -> Column:
        slope = (band.aqi_high - band.aqi_low) / (band.high - band.low)
        return (clamped - band.low) * slope + band.aqi_low

    return F.rint(_map_by_band(concentration, bands, interpolate)).cast("int")


def aqi_label(concentration: Column, bands: Sequence[AqiBand] = PM25_BANDS) -> Column:
    """Return the health category, based on the concentration rather than the rounded AQI."""
    return _map_by_band(concentration, bands, lambda band: F.lit(band.label))


def aqi_columns(concentration: Column) -> list[Column]:
    """Return ``aqi`` and ``label`` columns. Both are null for null, NaN or above-scale input."""
    return [
        aqi_index(concentration).alias("aqi"),
        aqi_label(concentration).alias("label"),
    ]


def _map_by_band(
    concentration: Column, bands: Sequence[AqiBand], func: Callable[[AqiBand], Column]
) -> Column:
    """Apply ``func`` to the lowest band whose upper bound is at least the concentration."""
    return F.coalesce(
        *(F.when(concentration <= band.high, func(band)) for band in bands)
    )
