"""Queries for model training, tuning, experiments and training log analysis."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.operators import training_logs
from hazecast.plans import end_to_end, experiments, prepare, promote, serve, train
from hazecast.plans.experiments import FeatureSet
from hazecast.plans.observations import Observations, observe_with_stored_weather
from hazecast.queries import AS_OF, SERVING_MODEL
from hazecast.session import create_small_df
from hazecast.sources.files import Folder
from hazecast.sources.models import ModelStore, read_forecaster, make_version_name
from hazecast.sources.storage import resolve_output_folder
from hazecast.sources.tables import Tables


def train_and_evaluate(
    spark: SparkSession, data_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Prepare samples, run the full training job, and return its predictions and test RMSE."""
    report = _train_version(
        Tables(spark, data_dir), resolve_output_folder(spark, output), as_of
    )
    return report.predictions.withColumn(
        "test_rmse", F.lit(report.test_rmse).cast("double")
    )


def serve_model_version(
    spark: SparkSession, data_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Train a version, load it from the model store, and return a JSON response per request."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    version = end_to_end.require_trained_version(_train_version(tables, folder, as_of))
    model_store = ModelStore(folder / "models")
    responses = serve.serve_version(
        *serve.checked_requests(tables), model_store, version, folder
    )
    return responses.drop("version")


def retrain_champion_check(
    spark: SparkSession, data_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Train on the months before ``as_of`` and compare with the champion on the next month."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    model_store = ModelStore(folder / "models")
    if not model_store.decisions():
        model_store.decide(
            model_store.save(read_forecaster(tables, SERVING_MODEL), SERVING_MODEL)
        )
    challenger = make_version_name(datetime.combine(as_of, time()))
    if challenger in model_store.versions():
        # More weather data may have arrived since an earlier run trained this version.
        observations = Observations.from_tables(tables)
    elif _train_version(tables, folder, as_of, challenger).version:
        observations = observe_with_stored_weather(
            tables["readings"], folder / "prepared"
        )
    else:
        return create_small_df(spark, [], promote.COMPARISON_SCHEMA)
    return promote.evaluate_challenger(observations, model_store, challenger, as_of)


def readings_to_forecast(
    spark: SparkSession, data_dir: str, output: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Prepare samples, train a model, and use it to serve every forecast request."""
    tables = Tables(spark, data_dir)
    return end_to_end.readings_to_forecast(
        tables, resolve_output_folder(spark, output), as_of
    )


def fit_ridge_forecaster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit one ridge regression model for all stations and horizons and return its weights."""
    return experiments.fit_ridge_forecaster(
        _load_feature_set(spark, data_dir), _open_model_store(spark, output)
    )


def tune_forecaster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Evaluate 15 ridge penalties, save the best model, and return the loss for each penalty."""
    folder = resolve_output_folder(spark, output)
    features = _load_feature_set(spark, data_dir)
    return experiments.tune_ridge_forecaster(
        features, ModelStore(folder / "models"), folder
    )


def fit_with_early_stopping(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train with early stopping, save the best checkpoint, and return the loss history."""
    features = _load_feature_set(spark, data_dir)
    return experiments.fit_with_early_stopping(
        features, _open_model_store(spark, output)
    )


def fit_boosted_forecaster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a boosted tree model and return its predictions for each complete sample."""
    stretches = Observations.from_tables(Tables(spark, data_dir)).stretches()
    return experiments.fit_boosted_forecaster(
        stretches, _open_model_store(spark, output)
    )


def train_lstm_forecaster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save an LSTM network and return its predictions for each complete sample."""
    return experiments.train_lstm_forecaster(
        _load_feature_set(spark, data_dir), _open_model_store(spark, output)
    )


def search_lstm_architecture(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run an adaptive search over 15 LSTM configurations, scoring each on two 10-epoch runs.

    The best configuration is retrained from scratch with early stopping and saved.
    """
    features = _load_feature_set(spark, data_dir)
    return experiments.search_lstm_architecture(
        features, _open_model_store(spark, output)
    )


def rolling_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining, returning each month's error after fitting on earlier data."""
    return experiments.rolling_backtest(_load_feature_set(spark, data_dir))


def unseen_station_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure accuracy at unseen locations by holding out entire stations."""
    return experiments.station_holdout(_load_feature_set(spark, data_dir))


def channel_group_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy gain from weather, calendar and position by refitting without each."""
    return experiments.channel_ablation(_load_feature_set(spark, data_dir))


def best_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged search's best hyperparameters, by mean validation loss across runs."""
    return training_logs.select_best_trials(Tables(spark, data_dir)["training_logs"])


def early_stopping_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stopping epoch and best epoch of each logged run under early stopping."""
    return training_logs.find_early_stopping_points(
        Tables(spark, data_dir)["training_logs"]
    )


def _train_version(
    tables: Tables, folder: Folder, as_of: date, version: str | None = None
) -> train.TrainingReport:
    prepared_folder = folder / "prepared"
    model_store = ModelStore(folder / "models")
    prepare.prepare_training_set(
        *prepare.checked_inputs(tables), prepared_folder, as_of
    )
    return train.train_and_evaluate(prepared_folder, model_store, version=version)


def _load_feature_set(spark: SparkSession, data_dir: str) -> FeatureSet:
    return FeatureSet.observed(Observations.from_tables(Tables(spark, data_dir)))


def _open_model_store(spark: SparkSession, output: str | None) -> ModelStore:
    return ModelStore(resolve_output_folder(spark, output) / "models")
