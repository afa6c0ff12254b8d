"""Single-machine reference implementations of computations that cannot be expressed in SQL."""

import math
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from hazecast.layout import CHANNELS
from tests.comparing import stated_result

AQI_BANDS = (
    (0.0, 9.0, 0, 50, "Good"),
    (9.0, 35.4, 50, 100, "Moderate"),
    (35.4, 55.4, 100, 150, "Unhealthy for Sensitive Groups"),
    (55.4, 125.4, 150, 200, "Unhealthy"),
    (125.4, 225.4, 200, 300, "Very Unhealthy"),
    (225.4, 10000.0, 300, 10000, "Hazardous"),
)


def compute_aqi_and_label(values: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Return the AQI, interpolated between breakpoints, and its label. NaN maps to null."""
    _, upper_bounds, _, aqi_upper_bounds, labels = zip(*AQI_BANDS)
    filled = np.nan_to_num(values)
    is_missing = np.isnan(values)
    aqi = np.rint(np.interp(filled, [0, *upper_bounds], [0, *aqi_upper_bounds])).astype(
        int
    )
    label = np.array(labels)[np.searchsorted(upper_bounds, filled)]
    return pa.array(aqi, mask=is_missing), pa.array(label, mask=is_missing)


def vincenty_miles(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """Return the WGS-84 distance in miles using Vincenty's inverse formula (1975)."""
    a, f = 6378137.0, 1 / 298.257223563
    b = a * (1 - f)
    u1, u2 = (math.atan((1 - f) * math.tan(math.radians(lat))) for lat in (lat1, lat2))
    s1 = math.sin(u1)
    c1 = math.cos(u1)
    s2 = math.sin(u2)
    c2 = math.cos(u2)
    lam = delta_lon = math.radians(lon2 - lon1)
    for _ in range(20):
        sin_arc = math.hypot(c2 * math.sin(lam), c1 * s2 - s1 * c2 * math.cos(lam))
        if sin_arc == 0:
            return 0.0
        cos_arc = s1 * s2 + c1 * c2 * math.cos(lam)
        arc = math.atan2(sin_arc, cos_arc)
        sin_azimuth = c1 * c2 * math.sin(lam) / sin_arc
        cos_sq_azimuth = 1 - sin_azimuth**2
        cos_2mid = cos_arc - 2 * s1 * s2 / cos_sq_azimuth if cos_sq_azimuth else 0.0
        c = f / 16 * cos_sq_azimuth * (4 + f * (4 - 3 * cos_sq_azimuth))
        lon_term = arc + c * sin_arc * (cos_2mid + c * cos_arc * (2 * cos_2mid**2 - 1))
        lam = delta_lon + (1 - c) * f * sin_azimuth * lon_term
    u_sq = cos_sq_azimuth * (a * a - b * b) / (b * b)
    coef_a = 1 + u_sq / 16384 * (4096 + u_sq * (u_sq * (320 - 175 * u_sq) - 768))
    coef_b = u_sq / 1024 * (256 + u_sq * (u_sq * (74 - 47 * u_sq) - 128))
    inner = cos_arc * (2 * cos_2mid**2 - 1) - coef_b / 6 * cos_2mid * (
        4 * sin_arc**2 - 3
    ) * (4 * cos_2mid**2 - 3)
    return (
        b
        * coef_a
        * (arc - coef_b * sin_arc * (cos_2mid + coef_b / 4 * inner))
        / 1609.344
    )


def tensor(column: pa.ChunkedArray, *shape: int) -> np.ndarray:
    """Convert a nested list column to a NumPy array, replacing nulls with NaN."""
    values = column.combine_chunks()
    for _ in shape:
        values = values.flatten()
    return values.to_numpy(zero_copy_only=False).reshape(-1, *shape)


def root_mean_square(errors: np.ndarray, axis: int | None = None):
    return np.sqrt(np.mean(errors**2, axis=axis))


def build_latest_input(
    station: tuple, hourly: pd.DataFrame, weather: pd.DataFrame
) -> np.ndarray:
    """Return a station's last 24 hours as an (hour, channel) array, imputed but not scaled."""
    grid = pd.date_range(end=station.last_time, periods=48, freq="h")
    readings = hourly[
        (hourly.location == station.location) & hourly.preferred
    ].set_index("time")
    cell_weather = weather[
        (weather.w_lat == station.w_lat) & (weather.w_lon == station.w_lon)
    ].assign(
        lat_diff=station.aq_lat - station.w_lat,
        lon_diff=station.aq_lon - station.w_lon,
        distance_mi=station.distance_mi,
    )
    features = (
        cell_weather.set_index("time")
        .reindex(grid)
        .assign(aq_lat=station.aq_lat, aq_lon=station.aq_lon)
    )
    features["value"] = readings.value.reindex(grid).interpolate(limit_direction="both")
    phases = {
        "month": grid.month / 12,
        "hour": grid.hour / 24,
        "dayofweek": grid.dayofweek / 7,
        "dayofyear": grid.dayofyear / 365,
        "wind_direction_10m": features.wind_direction_10m / 360,
    }
    for name, phase in phases.items():
        features[f"{name}_sin"] = np.sin(math.tau * phase)
        features[f"{name}_cos"] = np.cos(math.tau * phase)
    return (
        features[list(CHANNELS)]
        .iloc[24:]
        .interpolate(limit_direction="both")
        .to_numpy()
    )


def load_stored_scaler(data_dir: Path | str, name: str) -> np.ndarray:
    """Load a stored model's per-channel means and scales."""
    rows = pd.read_parquet(
        f"{data_dir}/model_scalers.parquet", filters=[("model_name", "=", name)]
    )
    return rows.sort_values("channel_no")[["mean", "scale"]].to_numpy().T


def predict_with_stored_model(
    data_dir: Path | str, name: str, x: np.ndarray, scaled=False
) -> np.ndarray:
    """Return a stored model's predictions in original units, using a reference forward pass."""
    weights = pd.read_parquet(f"{data_dir}/model_weights.parquet").query(
        "model_name == @name"
    )
    mean, scale = load_stored_scaler(data_dir, name)

    def sigmoid(values):
        return 1 / (1 + np.exp(-values))

    sequence = x if scaled else (x - mean) / scale
    hidden = sequence.reshape(len(x), -1)
    for _, layer in weights.sort_values("row_no").groupby("layer_no"):
        params = {
            tensor_name: np.stack(rows.weights)
            for tensor_name, rows in layer.groupby("tensor")
        }
        if "recurrent" not in params:
            return (hidden @ params["kernel"] + params["bias"]) * scale[0] + mean[0]
        hidden = cell = np.zeros((len(x), len(params["recurrent"])))
        outputs = []
        for step in range(24):
            gates = (
                sequence[:, step] @ params["kernel"]
                + hidden @ params["recurrent"]
                + params["bias"]
            )
            i, f, g, o = np.split(gates, 4, axis=1)
            cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
            hidden = sigmoid(o) * np.tanh(cell)
            outputs.append(hidden)
        sequence = np.stack(outputs, axis=1)
    raise AssertionError(f"{name} has no dense layer")


def fit_ridge_weights(
    x: np.ndarray, y: np.ndarray, penalty: float = 0.01
) -> np.ndarray:
    """Fit ridge regression as OLS with one penalty row per weight. The intercept comes last."""
    design = add_intercept_column(x)
    n_features = design.shape[1] - 1
    penalty_rows = math.sqrt(penalty * len(x)) * np.eye(n_features, n_features + 1)
    targets = np.vstack([y, np.zeros((n_features, y.shape[1]))])
    return np.linalg.lstsq(np.vstack([design, penalty_rows]), targets)[0]


def add_intercept_column(x: np.ndarray) -> np.ndarray:
    return np.hstack([x.reshape(len(x), -1), np.ones((len(x), 1))])


@dataclass(frozen=True)
class SampleSet:
    """A dataset's complete samples in memory: keys, time splits, raw and standardized arrays."""

    keys: pd.DataFrame
    x: np.ndarray
    y: np.ndarray
    zx: np.ndarray
    zy: np.ndarray
    target_scale: float
    incomplete: int


@cache
def sample_set(data_dir: Path) -> SampleSet:
    all_samples = stated_result("training_sequences", data_dir)
    samples = all_samples.filter(all_samples["complete"])
    splits = stated_result("split_samples_by_time", data_dir).to_pandas()
    keys = samples.select(["location", "time"]).to_pandas().merge(splits, how="left")
    scaler = stated_result("fit_scaler", data_dir).sort_by("channel_no")
    mean = scaler["mean"].to_numpy()
    scale = scaler["scale"].to_numpy()
    x = tensor(samples["x"], 24, 24)
    y = tensor(samples["y"], 24)
    zx = (x - mean) / scale
    zy = (y - mean[0]) / scale[0]
    return SampleSet(keys, x, y, zx, zy, scale[0], len(all_samples) - len(samples))


def load_standardized_samples(data_dir: Path) -> pa.Table:
    """Load a dataset's samples, standardized with the scaler fitted on that dataset."""
    raw = stated_result("training_sequences", data_dir)
    scaler = stated_result("fit_scaler", data_dir).sort_by("channel_no")
    mean = scaler["mean"].to_numpy()
    scale = scaler["scale"].to_numpy()
    x = (tensor(raw["x"], 24, 24) - mean) / scale
    y = (tensor(raw["y"], 24) - mean[0]) / scale[0]
    expected = raw.set_column(2, "x", pa.array(x.tolist(), from_pandas=True))
    return expected.set_column(3, "y", pa.array(y.tolist()))
