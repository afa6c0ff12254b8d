"""Helpers for comparing tables regardless of row order and running SQL statements in DuckDB."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from hazecast.queries.statements import SqlStatements
from hazecast.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    """Run a statement in DuckDB with the dataset's input tables registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = data_dir / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(statement).to_arrow_table()


@cache
def stated_result(name: str, data_dir: Path) -> pa.Table:
    """Return the result of the named SQL statement."""
    return run_sql(SqlStatements().compose(name), data_dir)


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-6,
) -> None:
    """Assert equal columns and rows. ``tolerance`` is both the rtol and atol for floats."""
    actual, expected = (_sort_table(table) for table in (actual, expected))
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name].combine_chunks(), expected[name].combine_chunks()
        while pa.types.is_list(left.type):
            assert left.value_lengths().equals(
                right.cast(left.type).value_lengths()
            ), name
            left, right = left.flatten(), right.cast(left.type).flatten()
        assert left.is_null().equals(right.is_null()), f"{name} is null in other rows"
        if pa.types.is_floating(left.type):
            left, right = (
                side.cast("double").to_numpy(False) for side in (left, right)
            )
            np.testing.assert_allclose(left, right, tolerance, tolerance, err_msg=name)
        else:
            assert left.equals(right.cast(left.type)), f"{name} differs"


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    # Round floats and sort by them last, so differences within the tolerance do not reorder rows.
    exact_keys, rounded_keys = {}, {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_floating(column.type):
            rounded_keys[name] = pc.round(pc.multiply(column, 1e6))
        elif not pa.types.is_nested(column.type):
            exact_keys[name] = column
    keys = exact_keys | rounded_keys
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, including adaptive optimizations."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame, key: str) -> int:
    """Execute the query and count the rows shuffled on the given partitioning key."""
    df.collect()
    stages = (
        df._jdf.queryExecution().executedPlan().context().stageCache().values().toList()
    )
    exchanges = (stages.apply(i).plan() for i in range(stages.size()))
    return sum(
        exchange.metrics().apply("shuffleRecordsWritten").value()
        for exchange in exchanges
        if re.match(rf"Exchange hashpartitioning\([\w(]*{key}#", exchange.toString())
    )


class ShuffleMetrics(NamedTuple):
    rows: int
    bytes: int


def get_shuffle_metrics(df: DataFrame, column: str) -> list[ShuffleMetrics]:
    """Execute the query and return write metrics for each shuffle that includes the column."""
    df.collect()
    stages = (
        df._jdf.queryExecution().executedPlan().context().stageCache().values().toList()
    )
    exchanges = (stages.apply(i).plan() for i in range(stages.size()))
    metric_names = "shuffleRecordsWritten", "shuffleBytesWritten"
    return [
        ShuffleMetrics(
            *(exchange.metrics().apply(name).value() for name in metric_names)
        )
        for exchange in exchanges
        if exchange.nodeName() == "Exchange"
        and column in list(exchange.schema().fieldNames())
    ]


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
