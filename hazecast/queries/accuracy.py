"""Queries that score samples with stored models and analyze forecast errors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.clock import add_hours
from hazecast.models.scoring import score_samples
from hazecast.operators import evaluation
from hazecast.plans.observations import Observations
from hazecast.queries import SERVING_MODEL
from hazecast.session import run_concurrently
from hazecast.sources.models import read_forecaster, read_forecasters
from hazecast.sources.tables import Tables


def score_lstm_model(
    spark: SparkSession, data_dir: str, model: str = SERVING_MODEL
) -> DataFrame:
    """Return 24 predictions per complete sample from a stored, externally trained model."""
    return _load_scored_samples(spark, data_dir, model, actuals=()).select(
        "location", "time", "predicted"
    )


def score_linear_model(
    spark: SparkSession, data_dir: str, model: str = "linear"
) -> DataFrame:
    """Return a stored model's prediction and the actual value for each sample and horizon."""
    scored = _load_scored_samples(spark, data_dir, model).withColumnRenamed(
        "time", "origin"
    )
    target_time = add_hours(F.col("origin"), F.col("horizon")).alias("time")
    return evaluation.explode_by_horizon(scored, ["location", "origin"]).select(
        "location", "origin", "horizon", target_time, "predicted", "actual"
    )


def stored_model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's RMSE, pooled over all samples and horizons."""
    models = read_forecasters(Tables(spark, data_dir))
    return evaluation.compare_models(_load_segments(spark, data_dir), models)


def error_by_horizon(
    spark: SparkSession, data_dir: str, model: str = SERVING_MODEL
) -> DataFrame:
    """Compare the model's error with two naive baselines at each forecast horizon."""
    return evaluation.compare_with_baselines(
        _load_scored_samples(spark, data_dir, model, ("y", "yesterday"))
    )


def error_by_station_month(
    spark: SparkSession, data_dir: str, model: str = SERVING_MODEL
) -> DataFrame:
    """Aggregate errors by station and month to show where the model underperforms."""
    month_start = F.trunc(F.col("time").cast("date"), "month")
    scored = _load_scored_samples(spark, data_dir, model).withColumn(
        "month_start", month_start
    )
    return evaluation.aggregate_errors(scored, "location", "month_start")


def aqi_label_confusion(
    spark: SparkSession, data_dir: str, model: str = SERVING_MODEL
) -> DataFrame:
    """Compute the confusion matrix of actual and predicted AQI health labels."""
    return evaluation.compute_confusion_matrix(
        _load_scored_samples(spark, data_dir, model)
    )


def error_bands_approx(
    spark: SparkSession, data_dir: str, model: str = SERVING_MODEL
) -> DataFrame:
    """Estimate uncertainty bands per horizon from residual (actual minus predicted) percentiles."""
    errors = evaluation.explode_by_horizon(_load_scored_samples(spark, data_dir, model))
    return evaluation.approximate_percentiles(
        errors, ["horizon"], -F.col("error"), (5, 50, 95), accuracy=1000
    )


def _load_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Observations.from_tables(Tables(spark, data_dir)).stretches()


def _load_scored_samples(
    spark: SparkSession, data_dir: str, model: str, actuals: Sequence[str] = ("y",)
) -> DataFrame:
    segments, forecaster = run_concurrently(
        spark,
        lambda: _load_segments(spark, data_dir),
        lambda: read_forecaster(Tables(spark, data_dir), model),
    )
    return score_samples(segments, actuals, predicted=forecaster.predict).filter(
        "complete"
    )
