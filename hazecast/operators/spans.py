"""Pack hourly rows into spans to reduce shuffle cost.

A *span* holds a series' consecutive hours from ``first_hour`` to ``last_hour`` within one week.
Key columns are stored once, and each value column is stored as an array with one element per hour.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.clock import from_hour_no, to_hour_no

_WEEK_HOURS = 168
# Approximate number of rows a task packs at a time.
_ROWS_PER_BATCH = 100_000


def week_no(hour_no: Column) -> Column:
    return F.floor(hour_no / _WEEK_HOURS)


def pack_spans(
    hourly_df: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Pack rows with an hour-aligned ``time`` into spans. Every row belongs to exactly one span.

    Rows are packed within each partition, without a shuffle. Row order only affects span length:
    hours that are far apart in the table end up in different spans.
    """
    hour_no = to_hour_no(F.col("time"))
    arrays = (F.array(name).alias(name) for name in values)
    schema_df = hourly_df.select(
        *keys, hour_no.alias("first_hour"), hour_no.alias("last_hour"), *arrays
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_span_batch(table, keys, values)
            for table in _coalesce_batches(batches)
        )

    return hourly_df.select(*keys, hour_no.alias("hour_no"), *values).mapInArrow(
        pack_partition, schema_df.schema
    )


def unpack_spans(spans: DataFrame, values: Sequence[str]) -> DataFrame:
    """Explode spans into one row per hour with ``hour_no`` and ``time``, preserving span order."""
    hour_no = F.col("hour_no")
    return (
        spans.withColumn("hour_no", F.explode(F.sequence("first_hour", "last_hour")))
        .withColumns({name: value_at(name, hour_no) for name in values})
        .withColumn("time", from_hour_no(hour_no))
        .drop("first_hour", "last_hour")
    )


def clip_spans(
    spans: DataFrame, values: Sequence[str], first: Column, last: Column
) -> DataFrame:
    """Clip each span to an inclusive range of hour numbers, which it must overlap."""
    first = F.greatest("first_hour", first)
    last = F.least("last_hour", last)
    start = (first - F.col("first_hour") + 1).cast("int")
    length = (last - first + 1).cast("int")
    arrays = {name: F.slice(name, start, length) for name in values}
    return spans.withColumns(arrays | {"first_hour": first, "last_hour": last})


def value_at(column: str, hour_no: Column) -> Column:
    """Return the element of a span's array column for the given hour."""
    return F.get(column, (hour_no - F.col("first_hour")).cast("int"))


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= _ROWS_PER_BATCH:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _pack_span_batch(
    table: pa.Table, keys: Sequence[str], values: Sequence[str]
) -> pa.RecordBatch:
    sorted_table = table.combine_chunks().sort_by(
        [(name, "ascending") for name in (*keys, "hour_no")]
    )
    columns = {
        name: sorted_table[name].combine_chunks() for name in sorted_table.column_names
    }
    hour_nos = columns["hour_no"].to_numpy()
    continues_span = (np.diff(hour_nos) == 1) & (hour_nos[1:] % _WEEK_HOURS != 0)
    for name in keys:
        continues_span &= (
            pc.equal(columns[name][1:], columns[name][:-1])
            .fill_null(False)
            .to_numpy(False)
        )
    offsets = np.flatnonzero(np.r_[True, ~continues_span, True]).astype(np.int32)
    return pa.record_batch(
        {name: columns[name].take(offsets[:-1]) for name in keys}
        | {"first_hour": hour_nos[offsets[:-1]], "last_hour": hour_nos[offsets[1:] - 1]}
        | {name: pa.ListArray.from_arrays(offsets, columns[name]) for name in values}
    )
