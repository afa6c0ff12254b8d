"""Analysis of training loss logs, which have one row per job, phase, trial, run and epoch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.numbers import finite_or_null
from hazecast.models.stopping import StoppingRule
from hazecast.operators.ranking import first_per_group

_RUN_KEY = ("job_id", "phase", "trial", "run")


def select_best_trials(logs: DataFrame) -> DataFrame:
    """Return the best trial and its hyperparameters for each search job.

    A run's score is its lowest finite validation loss. A trial's score is the mean over its runs.
    """
    runs = (
        logs.filter(F.col("phase") == "search")
        .groupBy("job_id", "trial", "run")
        .agg(
            F.min(finite_or_null(F.col("val_loss"))).alias("score"),
            F.min_by("params", "epoch").alias("params"),
        )
    )
    trials = runs.groupBy("job_id", "trial").agg(
        F.round(F.avg("score"), 8).alias("score"),
        F.count("score").alias("runs"),
        F.min_by("params", "run").alias("params"),
    )
    best_trials = first_per_group(
        trials.filter("runs > 0"), ["job_id"], ["score", "trial"]
    )
    return best_trials.select("job_id", "trial", "score", "runs", "params.*")


def find_early_stopping_points(
    logs: DataFrame, patience: int = StoppingRule.patience
) -> DataFrame:
    """Return each run's early stopping epoch and the best epoch whose weights would be restored.

    Logs are deduplicated first, so a run's window partition holds at most one row per epoch.
    """
    epoch, loss = F.col("epoch"), F.col("val_loss")
    epochs = logs.groupBy(*_RUN_KEY, "epoch").agg(
        F.min(finite_or_null(loss)).alias("val_loss")
    )
    cumulative_window = (
        Window.partitionBy(*_RUN_KEY)
        .orderBy("epoch")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # The first epoch to reach the running minimum loss is the most recent improvement.
    best = F.min(F.when(loss.isNotNull(), F.struct(loss, epoch))).over(
        cumulative_window
    )
    should_stop = epoch.cast("long") - F.coalesce("best.epoch", F.lit(0)) >= patience
    state = F.struct(epoch, "best")
    runs = (
        epochs.withColumn("best", best)
        .groupBy(*_RUN_KEY)
        .agg(
            F.min(F.when(should_stop, state)).alias("stall"), F.max(state).alias("last")
        )
    )
    final_state = F.coalesce("stall", "last")
    return runs.select(
        *_RUN_KEY,
        F.col("stall").isNotNull().alias("stopped"),
        final_state["epoch"].alias("stop_epoch"),
        final_state["best"]["epoch"].alias("best_epoch"),
        final_state["best"]["val_loss"].alias("best_val_loss"),
    )
