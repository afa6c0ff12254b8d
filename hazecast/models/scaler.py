"""Per-channel statistics for feature standardization."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession

from hazecast.layout import CHANNELS
from hazecast.session import create_small_df

SCALER_SCHEMA = "channel_no int, channel string, n bigint, mean double, scale double"


class IncompatibleModelError(ValueError):
    """Raised when a model's channels or shapes do not match the features."""


@dataclass(frozen=True)
class Scaler:
    """Per-channel mean, scale and value count, in the order of `CHANNELS`."""

    means: tuple[float | None, ...]
    scales: tuple[float, ...]
    counts: tuple[int | None, ...] = (None,) * len(CHANNELS)

    @classmethod
    def from_rows(cls, rows: Iterable[Row]) -> "Scaler":
        """Build a scaler from stored rows, validating that it was fitted on `CHANNELS`."""
        sorted_rows = sorted(rows, key=lambda row: row.channel_no)
        channels = [(row.channel_no, row.channel) for row in sorted_rows]
        if channels != list(enumerate(CHANNELS)):
            raise IncompatibleModelError(
                f"expected the channels {CHANNELS}, found {channels}"
            )
        if not all(row.scale and row.scale > 0 for row in sorted_rows):
            raise IncompatibleModelError("every channel needs a positive scale")
        return cls(
            *zip(*((row.mean, row.scale, row.asDict().get("n")) for row in sorted_rows))
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = zip(range(len(CHANNELS)), CHANNELS, self.counts, self.means, self.scales)
        return create_small_df(spark, rows, SCALER_SCHEMA)

    def standardize(self, x: np.ndarray) -> np.ndarray:
        """Center and scale an array whose last axis holds the channels."""
        return (x - np.array(self.means, dtype=float)) / np.array(self.scales)

    @property
    def target_scale(self) -> float:
        return self.scales[0]

    def restore_target[Values: (np.ndarray, Column)](
        self, standardized: Values
    ) -> Values:
        """Convert standardized target values back to original units."""
        return standardized * self.target_scale + self.means[0]

    def restore_rmse(self, mse: float | None) -> float | None:
        """Convert a standardized mean squared error to an RMSE in original units."""
        return None if mse is None else mse**0.5 * self.target_scale
