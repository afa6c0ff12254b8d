"""Reading the samples of a batch of stretches inside a task."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from hazecast.layout import CHANNELS, INPUT_HOURS, SAMPLE_HOURS


@dataclass(frozen=True)
class Samples:
    """Samples as offsets into one (hour, channel) matrix. None is written out until asked for."""

    hours: np.ndarray
    starts: np.ndarray

    @classmethod
    def unpack(
        cls, stretches: pa.Array, window: int = SAMPLE_HOURS
    ) -> tuple["Samples", np.ndarray]:
        """Every window of a column of stretches, in order, and the row that each comes from."""
        entries = stretches.flatten().flatten().to_numpy(zero_copy_only=False)
        lengths = stretches.value_lengths().fill_null(0).to_numpy()
        row_of_hour = np.repeat(np.arange(len(lengths)), lengths)
        hours_left = np.cumsum(lengths)[row_of_hour] - np.arange(len(row_of_hour))
        starts = np.flatnonzero(hours_left >= window)
        return cls(entries.reshape(-1, len(CHANNELS)), starts), row_of_hour[starts]

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, chosen: np.ndarray | slice) -> "Samples":
        return Samples(self.hours, self.starts[chosen])

    def chunks(self, size: int) -> Iterator["Samples"]:
        """The samples in order, in nearly equal parts of at most ``size``."""
        if len(self):
            for starts in np.array_split(self.starts, -(-len(self) // size)):
                yield Samples(self.hours, starts)

    @property
    def x(self) -> np.ndarray:
        """The inputs as (sample, hour, channel). Nulls are NaN."""
        return self.hours.take(self.starts[:, None] + np.arange(INPUT_HOURS), axis=0)

    @property
    def y(self) -> np.ndarray:
        """The targets as (sample, horizon)."""
        return self.hours[
            self.starts[:, None] + np.arange(INPUT_HOURS, SAMPLE_HOURS), 0
        ]

    @property
    def yesterday(self) -> np.ndarray:
        """The target over the input hours, which is each horizon's value a day before."""
        return self.hours[self.starts[:, None] + np.arange(INPUT_HOURS), 0]

    @property
    def at_anchor(self) -> np.ndarray:
        """The last input hour as (sample, channel)."""
        return self.hours[self.starts + INPUT_HOURS - 1]

    @property
    def complete(self) -> np.ndarray:
        """Which samples have no null in their input."""
        holes_before = np.concatenate(
            [[0], np.cumsum(np.isnan(self.hours).any(axis=1))]
        )
        return holes_before[self.starts + INPUT_HOURS] == holes_before[self.starts]
