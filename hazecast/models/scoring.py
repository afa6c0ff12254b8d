"""Batch model inference on DataFrames, run within each partition without a shuffle.

A prediction is an array with one value per horizon. It is null if the input contains a null.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hazecast.layout import HORIZON, INPUT_HOURS
from hazecast.models.samples import Samples
from hazecast.operators.sequences import map_sample_anchors

# Maps an array of shape (sample, hour, channel) to one of shape (sample, horizon).
PredictFn = Callable[[np.ndarray], np.ndarray]

# Small enough for a recurrent layer's working set to fit in the CPU cache.
_PREDICT_BATCH_SIZE = 128


class ExternalModel:
    """A model loaded lazily in each task, such as an ONNX or Keras session.

    It can be passed wherever a `PredictFn` is expected. Only ``load`` has to be picklable.
    """

    def __init__(self, load: Callable[[], PredictFn]) -> None:
        self._load = load
        self._predict: PredictFn | None = None

    def __call__(self, x: np.ndarray) -> np.ndarray:
        if self._predict is None:
            self._predict = self._load()
        return self._predict(x)

    def __reduce__(self) -> tuple:
        return ExternalModel, (self._load,)


def score_inputs(inputs: DataFrame, model: PredictFn) -> DataFrame:
    """Score each row, replacing ``x`` with ``predicted``, which is null if ``x`` is too short."""
    schema = StructType([*inputs.drop("x").schema, *_array_fields("predicted")])

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, row_indices = Samples.unpack(batch["x"], INPUT_HOURS)
            predicted = np.full((len(batch), HORIZON), np.nan)
            predicted[row_indices] = _predict(model, windows)
            yield batch.append_column("predicted", _to_lists(predicted)).drop_columns(
                "x"
            )

    return inputs.mapInArrow(score_batches, schema)


def score_samples(
    segments: DataFrame, actuals: Sequence[str] = ("y",), **models: PredictFn
) -> DataFrame:
    """Return one row per sample, with a prediction column per model named after its keyword.

    Each row also has its segment's other columns, ``time``, ``complete`` and the requested
    ``actuals`` (``y``, ``yesterday``). Spark cannot prune those, so request only what is needed.
    """

    def predict(_: pa.RecordBatch, samples: Samples) -> list[np.ndarray]:
        return [_predict(model, samples) for model in models.values()]

    return _map_samples(segments, actuals, list(models), predict)


def score_by_group(
    segments: DataFrame, group_col: str, models: Mapping[int, PredictFn]
) -> DataFrame:
    """Score like `score_samples` with a model per group. ``predicted`` is null if there is none."""

    def predict(keys: pa.RecordBatch, samples: Samples) -> list[np.ndarray]:
        predicted = np.full((len(samples), HORIZON), np.nan)
        for group_id, model in models.items():
            group_mask = keys[group_col].to_numpy() == group_id
            predicted[group_mask] = _predict(model, samples[group_mask])
        return [predicted]

    return _map_samples(segments, ["y"], ["predicted"], predict)


def _map_samples(
    segments: DataFrame,
    actuals: Sequence[str],
    prediction_cols: Sequence[str],
    predict: Callable[[pa.RecordBatch, Samples], list[np.ndarray]],
) -> DataFrame:
    passthrough_schema = segments.drop("start", "hours").schema
    sample_schema = StructType.fromDDL("time timestamp_ntz, complete boolean")
    schema = StructType(
        [
            *passthrough_schema,
            *sample_schema,
            *_array_fields(*actuals, *prediction_cols),
        ]
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples, row_indices = Samples.unpack(batch["hours"])
            keys = batch.select(passthrough_schema.names).take(row_indices)
            actual_values = (getattr(samples, name) for name in actuals)
            arrays = map(_to_lists, (*actual_values, *predict(keys, samples)))
            columns = [
                *keys.columns,
                batch["times"].flatten(),
                samples.complete,
                *arrays,
            ]
            yield pa.record_batch(columns, names=schema.names)

    return segments.withColumn(
        "times", map_sample_anchors(lambda time: time)
    ).mapInArrow(score_batches, schema)


def _predict(model: PredictFn, samples: Samples) -> np.ndarray:
    predicted = np.full((len(samples), HORIZON), np.nan)
    is_complete = samples.complete
    if is_complete.any():
        chunks = samples[is_complete].chunks(_PREDICT_BATCH_SIZE)
        predicted[is_complete] = np.vstack([model(chunk.x) for chunk in chunks])
    return predicted


def _array_fields(*names: str) -> StructType:
    return StructType.fromDDL(", ".join(f"{name} array<double>" for name in names))


def _to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a (sample, horizon) matrix to an Arrow list array. Rows with a NaN become null."""
    offsets = np.arange(0, matrix.size + 1, HORIZON, dtype=np.int32)
    null_mask = pa.array(np.isnan(matrix).any(axis=1))
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=null_mask)
