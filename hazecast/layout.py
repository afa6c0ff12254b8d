"""Model input and output shapes, shared by training and serving."""

from typing import NamedTuple


class SampleShape(NamedTuple):
    """A sample's lookback window (including the anchor hour) and forecast horizon, in hours."""

    input_hours: int
    horizon: int

    @property
    def hours(self) -> int:
        return self.input_hours + self.horizon


INPUT_HOURS = 24
HORIZON = 24
MODEL_SHAPE = SampleShape(INPUT_HOURS, HORIZON)
SAMPLE_HOURS = MODEL_SHAPE.hours

# Hourly variables in a weather payload.
WEATHER_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "rain",
    "snowfall",
    "cloud_cover",
    "wind_speed_10m",
    "wind_direction_10m",
)

# Feature channels for each input hour. Models read them by position; channel 0 is the target.
CHANNELS = (
    "value",
    "aq_lat",
    "aq_lon",
    "lat_diff",
    "lon_diff",
    "distance_mi",
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "rain",
    "snowfall",
    "cloud_cover",
    "w_elevation",
    "wind_speed_10m",
    "month_sin",
    "month_cos",
    "hour_sin",
    "hour_cos",
    "dayofweek_sin",
    "dayofweek_cos",
    "dayofyear_sin",
    "dayofyear_cos",
    "wind_direction_10m_cos",
    "wind_direction_10m_sin",
)

# Length of the flattened input vector, indexed as ``len(CHANNELS) * hour + channel``.
INPUT_SIZE = INPUT_HOURS * len(CHANNELS)
