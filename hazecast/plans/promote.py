"""Champion/challenger evaluation: promote a new model version only if it is more accurate."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import add_hours
from hazecast.layout import HORIZON, INPUT_HOURS
from hazecast.models.scoring import score_samples
from hazecast.operators.evaluation import rmse
from hazecast.operators.sequences import SEGMENT_WRITE_OPTIONS, build_segments
from hazecast.plans.observations import Observations
from hazecast.sources.models import ModelStore
from hazecast.sources.storage import materialize

COMPARISON_SCHEMA = """
    location string, time timestamp_ntz, actual array<double>, champion array<double>,
    challenger array<double>, champion_rmse double, challenger_rmse double, promoted boolean"""


def evaluate_challenger(
    features: DataFrame | Observations, models: ModelStore, challenger: str, month: date
) -> DataFrame:
    """Score the challenger and the champion on the complete samples anchored in ``month``.

    The challenger is promoted if its pooled RMSE is strictly lower. A single entry in the model
    folder records the decision and switches the serving version, so an interrupted run still leaves
    one complete model serving. A rerun compares the same two versions. No decision is recorded for
    a rerun or for a month without samples. Returns one row of `COMPARISON_SCHEMA` per sample.
    """
    decision_key = {"challenger": challenger, "month": month.replace(day=1).isoformat()}
    prior_decision = next(
        (
            decision
            for decision in models.decisions()
            if decision_key.items() <= decision.items()
        ),
        None,
    )
    champion = (
        prior_decision["champion"]
        if prior_decision
        else _resolve_champion(models, challenger)
    )

    start = F.lit(decision_key["month"]).cast("timestamp_ntz")
    end = F.add_months(start.cast("date"), 1).cast("timestamp_ntz")
    time_filter = F.col("time").between(
        add_hours(start, 1 - INPUT_HOURS), add_hours(end, HORIZON - 1)
    )
    if isinstance(features, Observations):
        segments = features.during(time_filter).stretches()
    else:
        segments = build_segments(features.filter(time_filter))
    # Predictions are much larger than their segments, so recompute them instead of storing them.
    scored = score_samples(
        materialize(segments, "compared_stretches", **SEGMENT_WRITE_OPTIONS),
        champion=models.load(champion).predict,
        challenger=models.load(challenger).predict,
    )
    scored = scored.filter("complete").drop("complete").withColumnRenamed("y", "actual")

    exploded = scored.select(F.inline(F.arrays_zip("actual", "champion", "challenger")))
    rmse_exprs = (
        rmse(F.col(name) - F.col("actual")) for name in ("champion", "challenger")
    )
    forecast_count, champion_rmse, challenger_rmse = exploded.agg(
        F.count("*"), *rmse_exprs
    ).first()
    promoted = forecast_count > 0 and challenger_rmse < champion_rmse
    metrics = {"champion_rmse": champion_rmse, "challenger_rmse": challenger_rmse}
    if forecast_count and not prior_decision:
        metadata = (
            decision_key
            | metrics
            | {"champion": champion, "samples": forecast_count // HORIZON}
        )
        models.decide(challenger if promoted else champion, **metadata)
    metric_columns = {
        name: F.lit(value).cast("double") for name, value in metrics.items()
    }
    return scored.withColumns(metric_columns | {"promoted": F.lit(promoted)})


def _resolve_champion(models: ModelStore, challenger: str) -> str:
    """Return the version to compare the challenger against, normally the serving version.

    Before any decision is recorded, the newest version serves. That may be the challenger itself,
    so the newest version other than the challenger is used.
    """
    if models.decisions():
        return models.locate()[0]
    other_versions = [version for version in models.versions() if version != challenger]
    if not other_versions:
        raise FileNotFoundError(
            f"{models.folder.path} holds no model to compare {challenger} with"
        )
    return other_versions[-1]
