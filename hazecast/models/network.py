"""A forecasting model made of optional stacked LSTM layers, a dense head and a scaler."""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Row

from hazecast.layout import CHANNELS, HORIZON, INPUT_SIZE
from hazecast.models import lstm
from hazecast.models.scaler import IncompatibleModelError, Scaler


@dataclass(frozen=True)
class Network:
    """Predicts all horizons at once from standardized hourly inputs.

    The head's last row is its bias. Without ``layers`` the head is applied to the whole flattened
    input, which makes the network a linear model.
    """

    head: np.ndarray
    layers: tuple[np.ndarray, ...] = ()

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Map (sample, hour, channel) inputs to (sample, horizon) predictions."""
        if not self.layers:
            return x.reshape(len(x), -1) @ self.head[:-1] + self.head[-1]
        sequence = x.transpose(1, 2, 0)
        for layer in self.layers:
            sequence = (step.output for step in lstm.forward(layer, sequence, len(x)))
        [last_output] = deque(sequence, maxlen=1)
        return last_output.T @ self.head[:-1] + self.head[-1]

    @classmethod
    def from_rows(cls, rows: Iterable[Row]) -> "Network":
        """Build a network from stored weight rows, validating that layer shapes are compatible."""
        layer_weights = defaultdict(dict)
        for row in rows:
            layer_weights[row.layer_no][
                row.layer_kind, row.tensor, row.row_no
            ] = row.weights
        if not layer_weights:
            raise IncompatibleModelError("the model has no weights")

        *recurrent, dense = (
            layer_weights[layer_no] for layer_no in sorted(layer_weights)
        )
        width = len(CHANNELS) if recurrent else INPUT_SIZE
        layers = []
        for layer in recurrent:
            units = sum(tensor == "recurrent" for _, tensor, _ in layer)
            layers.append(
                _stack_weight_rows(
                    layer, _row_keys("lstm", width, units), lstm.GATES * units
                )
            )
            width = units
        return cls(
            _stack_weight_rows(dense, _row_keys("dense", width, 0), HORIZON),
            tuple(layers),
        )

    def to_rows(self) -> Iterator[tuple[int, str, str, int, list[float]]]:
        """Yield each weight matrix row as (layer_no, layer_kind, tensor, row_no, weights)."""
        for layer_no, matrix in enumerate((*self.layers, self.head)):
            is_head = layer_no == len(self.layers)
            units = 0 if is_head else matrix.shape[1] // lstm.GATES
            keys = _row_keys(
                "dense" if is_head else "lstm", len(matrix) - units - 1, units
            )
            for key, weights in zip(keys, matrix.tolist(), strict=True):
                yield (layer_no, *key, weights)


@dataclass(frozen=True)
class Forecaster:
    """A network and the scaler that it was trained with. Predictions are in original units."""

    network: Network
    scaler: Scaler

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predict from inputs in original units."""
        return self.predict_standardized(self.scaler.standardize(x))

    def predict_standardized(self, x: np.ndarray) -> np.ndarray:
        """Predict from inputs that this forecaster's scaler has already standardized."""
        return self.scaler.restore_target(self.network.predict(x))


def _row_keys(layer_kind: str, width: int, units: int) -> list[tuple[str, str, int]]:
    tensors = (("kernel", width), ("recurrent", units), ("bias", 1))
    return [
        (layer_kind, tensor, row_no)
        for tensor, count in tensors
        for row_no in range(count)
    ]


def _stack_weight_rows(
    layer: dict, keys: list[tuple[str, str, int]], num_columns: int
) -> np.ndarray:
    if mismatched_keys := layer.keys() ^ set(keys):
        raise IncompatibleModelError(
            f"missing or surplus weight rows, such as {min(mismatched_keys)}"
        )
    if any(len(weights) != num_columns for weights in layer.values()):
        raise IncompatibleModelError(
            f"a {keys[0][0]} layer's rows must hold {num_columns} weights"
        )
    matrix = np.array([layer[key] for key in keys], dtype=float)
    if not np.isfinite(matrix).all():
        raise IncompatibleModelError("the model has weights that are not finite")
    return matrix
