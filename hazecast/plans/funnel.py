"""Track which raw readings each cleaning stage drops before the feature table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.config import DEFAULT_RULES, Rules
from hazecast.functions.clock import parse_reading_time
from hazecast.operators import cleaning
from hazecast.operators.joins import join_lookup
from hazecast.operators.weather import attach_weather, has_long_history, has_near_cell
from hazecast.plans.observations import (
    build_clean_hours,
    position_readings,
    store_sites,
    store_weather,
)
from hazecast.session import run_concurrently, create_small_df
from hazecast.sources.files import Folder
from hazecast.sources.storage import create_scratch_folder, store_table

STAGES = (
    "raw",
    "pm25",
    "positioned",
    "deduplicated",
    "local_time",
    "hourly",
    "preferred",
    "long_history",
    "with_weather",
    "near_cell",
)
_STAGE_NO = {stage: stage_no for stage_no, stage in enumerate(STAGES, start=1)}


def build_cleaning_funnel(
    readings: DataFrame,
    weather_payloads: DataFrame,
    output: Folder,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count remaining and dropped rows per stage, and write the stage that dropped each reading."""
    last_stages = _find_last_stage_passed(readings, weather_payloads, rules)
    failed_stage_no = F.col("passed") + 1
    dropped = last_stages.filter(F.col("passed") < len(STAGES)).select(
        "ingest_seq",
        failed_stage_no.alias("stage_no"),
        F.element_at(F.lit(list(STAGES)), failed_stage_no).alias("stage"),
    )
    stored = store_table(dropped, output, "dropped_readings")

    drop_counts = dict(stored.groupBy("stage").count().collect())
    rows, remaining_count = [], readings.count()
    for stage, stage_no in _STAGE_NO.items():
        remaining_count -= drop_counts.get(stage, 0)
        rows.append((stage_no, stage, remaining_count, drop_counts.get(stage, 0)))
    return create_small_df(
        output.spark,
        rows,
        "stage_no int, stage string, rows_left bigint, rows_dropped bigint",
    )


def _find_last_stage_passed(
    readings: DataFrame, weather_payloads: DataFrame, rules: Rules
) -> DataFrame:
    """Run the production cleaning steps and return the last stage ``passed`` per ``ingest_seq``."""
    spark = readings.sparkSession
    scratch = create_scratch_folder(spark, "funnel")

    positioned, hours, (weather, cell_index) = run_concurrently(
        spark,
        lambda: position_readings(readings, rules),
        lambda: build_clean_hours(readings, rules),
        lambda: store_weather(weather_payloads, scratch, rules),
    )
    deduplicated = cleaning.located_readings(positioned)
    sites = store_sites(hours, cell_index, scratch)
    site_hours = join_lookup(hours, sites, cleaning.POSITION_COLUMNS)
    has_local_time = parse_reading_time(
        F.col("datetime"), rules.utc_offsets
    ).isNotNull()
    stage_progress = (
        _tag_stage_progress(readings, "raw", cleaning.is_pollutant(rules))
        .union(_tag_stage_progress(positioned, "positioned"))
        .union(_tag_stage_progress(deduplicated, "deduplicated", has_local_time))
        .union(
            _tag_stage_progress(
                attach_weather(site_hours, weather, "left"),
                "hourly",
                F.col("preferred"),
                has_long_history(rules),
                F.col("has_weather"),
                has_near_cell(rules),
            )
        )
    )
    return stage_progress.groupBy("ingest_seq").agg(F.max("passed").alias("passed"))


def _tag_stage_progress(df: DataFrame, stage: str, *next_filters: Column) -> DataFrame:
    """Tag rows that passed ``stage`` with the last consecutive stage they pass in ``next_filters``."""
    start_stage_no = _STAGE_NO[stage]
    failure_cases = (
        F.when(~predicate.eqNullSafe(True), stage_no)
        for stage_no, predicate in enumerate(next_filters, start=start_stage_no)
    )
    return df.select(
        "ingest_seq",
        F.coalesce(*failure_cases, F.lit(start_stage_no + len(next_filters))).alias(
            "passed"
        ),
    )
