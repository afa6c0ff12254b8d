"""Forecast evaluation. *Scored* rows hold the arrays ``predicted`` and ``y``, in original units."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hazecast.config import DEFAULT_RULES, Rules
from hazecast.functions.aqi import aqi_label
from hazecast.functions.arrays import zip_padded
from hazecast.functions.numbers import clamp
from hazecast.layout import HORIZON
from hazecast.models.network import Forecaster
from hazecast.models.scaler import Scaler
from hazecast.models.scoring import score_samples
from hazecast.operators.cleaning import POSITION_COLUMNS
from hazecast.operators.features import explode_channels
from hazecast.operators.joins import join_lookup
from hazecast.operators.nearest import NearestIndex
from hazecast.operators.ranking import first_per_group
from hazecast.session import coalesce_to_cores
from hazecast.sources.storage import materialize


def explode_by_horizon(
    scored: DataFrame, keep_cols: Sequence[Column | str] = (), *array_cols: str
) -> DataFrame:
    """Explode to one row per sample and ``horizon``, with ``predicted``, ``actual`` and ``error``.

    Any additional ``array_cols`` with one element per horizon are exploded alongside.
    """
    zipped = zip_padded({name: F.col(name) for name in ("predicted", "y", *array_cols)})
    exploded = scored.select(
        *keep_cols, F.posexplode(zipped).alias("position", "entry")
    )
    return exploded.select(
        *exploded.columns[: len(keep_cols)],
        (F.col("position") + 1).alias("horizon"),
        "entry.predicted",
        F.col("entry.y").alias("actual"),
        (F.col("entry.predicted") - F.col("entry.y")).alias("error"),
        *(f"entry.{name}" for name in array_cols),
    )


def rmse(error: Column | str = "error") -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return F.sqrt(F.avg(F.pow(error, 2)))


def compute_pooled_rmse(scored: DataFrame) -> float | None:
    """Return the RMSE over all samples and horizons, or None if there are no samples."""
    return explode_by_horizon(scored).agg(rmse()).first()[0]


def aggregate_errors(scored: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Compute ``samples``, ``mean_actual``, ``bias`` and ``rmse`` per group over all horizons."""
    exploded = explode_by_horizon(scored, group_cols)
    return exploded.groupBy(*exploded.columns[: len(group_cols)]).agg(
        F.count_if(F.col("horizon") == 1).alias("samples"),
        F.avg("actual").alias("mean_actual"),
        F.avg("error").alias("bias"),
        rmse().alias("rmse"),
    )


def compare_models(segments: DataFrame, models: Mapping[str, Forecaster]) -> DataFrame:
    """Compute each model's pooled ``rmse``, scoring all models in one pass.

    ``samples`` counts the scored samples and ``skipped`` the incomplete ones.
    """
    model_names_by_col = {f"model_{i}": name for i, name in enumerate(models)}
    scored = score_samples(
        segments,
        **{column: models[name].predict for column, name in model_names_by_col.items()},
    )
    horizon_values = F.inline(
        zip_padded({column: F.col(column) for column in ("y", *model_names_by_col)})
    )
    errors = (
        F.struct(F.lit(name), rmse(F.col(column) - F.col("y")))
        for column, name in model_names_by_col.items()
    )
    totals = scored.select("complete", horizon_values).agg(
        (F.count_if("complete") / HORIZON).cast("long").alias("samples"),
        (F.count_if(~F.col("complete")) / HORIZON).cast("long").alias("skipped"),
        F.array(*errors)
        .cast("array<struct<model_name string, rmse double>>")
        .alias("errors"),
    )
    return totals.select("*", F.inline("errors")).select(
        "model_name", "samples", "skipped", "rmse"
    )


def compare_with_baselines(scored: DataFrame) -> DataFrame:
    """Compare errors per horizon with the last-value and previous-day persistence baselines."""
    last_value = F.element_at("yesterday", -1).alias("last_value")
    actual = F.col("actual")
    return (
        explode_by_horizon(scored, [last_value], "yesterday")
        .groupBy("horizon")
        .agg(
            F.count("*").alias("samples"),
            F.avg("error").alias("bias"),
            F.avg(F.abs("error")).alias("mae"),
            rmse().alias("rmse"),
            rmse(F.col("last_value") - actual).alias("last_value_rmse"),
            rmse(F.col("yesterday") - actual).alias("yesterday_rmse"),
        )
    )


def compute_confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count forecasts by actual and predicted AQI label, with their share of the actual label."""
    grouped = explode_by_horizon(scored).groupBy(
        aqi_label(F.col("actual")).alias("actual_label"),
        aqi_label(F.col("predicted")).alias("predicted_label"),
    )
    counts = grouped.agg(F.count("*").alias("forecasts")).dropna()
    actual_label_total = F.sum("forecasts").over(Window.partitionBy("actual_label"))
    return counts.withColumn("share", F.col("forecasts") / actual_label_total)


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    percentiles: Sequence[int],
    accuracy: int,
) -> DataFrame:
    """Return an ``estimate`` and the exact count ``n`` for each group and ``percentile``.

    Estimates come from mergeable sketches and have a rank error of about ``1 / accuracy``.
    Only one set of sketches per core is shuffled, regardless of the row count.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    grouped = coalesce_to_cores(df).groupBy(*keys)
    estimates = grouped.agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, quantiles, accuracy).alias("estimates"),
    )
    return estimates.select(
        "*", F.posexplode("estimates").alias("position", "estimate")
    ).select(
        *keys,
        F.lit(list(percentiles))[F.col("position")].alias("percentile"),
        "n",
        "estimate",
    )


def compute_input_drift(
    features: DataFrame, scaler: Scaler, outlier_z_score: float = 3.0
) -> DataFrame:
    """Measure each channel's drift from the data that the scaler was fitted on."""
    train_stats = scaler.to_frame(features.sparkSession).select(
        "channel_no",
        "channel",
        F.col("mean").alias("train_mean"),
        F.col("scale").alias("train_scale"),
    )
    mean = F.col("train_mean")
    scale = F.col("train_scale")
    # The scaler has one row per channel, so the broadcast size is fixed.
    serve_stats = (
        explode_channels(features)
        .join(F.broadcast(train_stats), "channel_no")
        .groupBy("channel_no")
        .agg(
            F.count("*").alias("n"),
            F.avg("entry").alias("serve_mean"),
            F.stddev_pop("entry").alias("serve_deviation"),
            F.count_if(F.abs(F.col("entry") - mean) > scale * outlier_z_score).alias(
                "outliers"
            ),
        )
    )
    return (
        train_stats.join(serve_stats, "channel_no", "left")
        .fillna(0, ["n", "outliers"])
        .select(
            *train_stats.columns,
            "n",
            "serve_mean",
            "serve_deviation",
            ((F.col("serve_mean") - mean) / scale).alias("shift"),
            "outliers",
        )
    )


def get_latest_feed_values(requests: DataFrame) -> DataFrame:
    """Return the latest history feed value per place and ``time``, with the place's position."""
    request_cols = ("place_id", *POSITION_COLUMNS, "requested_at", "request_id")
    feed_values = requests.select(*request_cols, F.inline("history"))
    latest_first = [
        F.desc(name) for name in ("requested_at", "request_id", "dt", "item_no")
    ]
    latest = first_per_group(
        feed_values.filter("pm25 IS NOT NULL"), ["place_id", "time"], latest_first
    )
    return latest.select("place_id", *POSITION_COLUMNS, "time", "pm25")


def compare_feed_with_stations(
    feed_values: DataFrame,
    measurements: DataFrame,
    radius_miles: float = 3.0,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare feed values with the nearest station reporting in the same hour, aggregated by month.

    ``feed_values`` is the output of `get_latest_feed_values`.
    """
    feed_values = feed_values.select(
        "place_id",
        F.col("aq_lat").alias("lat"),
        F.col("aq_lon").alias("lon"),
        F.col("time").alias("feed_time"),
        clamp(F.col("pm25"), rules.min_value, rules.max_value).alias("feed"),
    )
    station_hours = measurements.select("location", *POSITION_COLUMNS, "time", "value")
    feed_times = materialize(
        feed_values.select(F.col("feed_time").alias("time")).distinct(), "feed_times"
    )
    station_hours = join_lookup(station_hours, feed_times, ["time"], "left_semi")
    index = NearestIndex(station_hours, POSITION_COLUMNS, radius_miles, group="time")
    matched = index.match(feed_values, ("lat", "lon"), group="feed_time")

    station = F.col("value")
    feed = F.when(station.isNotNull(), F.col("feed"))
    both_vary = (F.min(feed) < F.max(feed)) & (F.min(station) < F.max(station))
    pearson = F.try_divide(
        F.covar_pop(feed, station), F.stddev_pop(feed) * F.stddev_pop(station)
    )
    month_start = F.trunc(F.col("feed_time").cast("date"), "month").alias("month_start")
    return matched.groupBy(month_start).agg(
        F.count("*").alias("feed_values"),
        F.count(station).alias("pairs"),
        F.count_distinct("location").alias("stations"),
        F.avg(feed - station).alias("bias"),
        rmse(feed - station).alias("rmse"),
        F.when(both_vary, pearson).alias("correlation"),
    )


def verify_against_history(forecasts: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute errors per horizon against history feed values for the same place and hour.

    Both inputs have ``place_id``, and ``requests`` has each request's ``history``. Feed values
    are first deduplicated to the latest per place and hour, which avoids a many-to-many join
    for frequently requested addresses.
    """
    actuals = get_latest_feed_values(requests)
    error = F.col("pm25") - F.col("actual")
    return (
        forecasts.filter("pm25 IS NOT NULL")
        .join(
            actuals.select("place_id", "time", F.col("pm25").alias("actual")),
            ["place_id", "time"],
            "left",
        )
        .groupBy("horizon")
        .agg(
            F.count("*").alias("forecasts"),
            F.count("actual").alias("verified"),
            F.avg(error).alias("bias"),
            rmse(error).alias("rmse"),
        )
    )
