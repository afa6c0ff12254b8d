"""Looking up and filling short series that are held as arrays."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once.

    An expression used inside a lambda is otherwise computed again for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_of(values: Column, wanted: Column | str) -> Column:
    """The first position of a value, from 0; -1 if absent, for which ``F.get`` gives null."""
    return F.array_position(values, wanted).cast("int") - 1


def zip_padded(arrays: Mapping[str, Column]) -> Column:
    """Zip arrays into named fields. A null array gives null fields, not a null result."""
    padded = (
        F.coalesce(array, F.array()).alias(name) for name, array in arrays.items()
    )
    return F.arrays_zip(*padded)


def has_missing(values: Column) -> Column:
    """Whether an array of doubles holds a NaN or a null, which makes a failed search null."""
    return ~F.array_contains(values, math.nan).eqNullSafe(False)


def count_nulls(values: Column) -> Column:
    return F.size(F.filter(values, lambda value: value.isNull()))


def fill_linear(values: Column) -> Column:
    """Fill nulls on the line between their known neighbours, and at the ends with the nearest.

    An array without any known value stays as it is.
    """

    def between(
        series: Column, position: Column, before: Column, after: Column
    ) -> Column:
        start, end = series[before], series[after]
        on_line = start + (end - start) * (position - before) / (after - before)
        return F.coalesce(on_line, start, end)

    def estimate(series: Column, known: Column, position: Column) -> Column:
        return evaluate_once(
            F.size(F.filter(known, lambda other: other < position)),
            lambda next_: between(
                series, position, F.get(known, next_ - 1), F.get(known, next_)
            ),
        )

    def fill(series: Column) -> Column:
        known_positions = F.transform(
            series, lambda value, at: F.when(value.isNotNull(), at)
        )
        filled = evaluate_once(
            F.array_compact(known_positions),
            lambda known: F.transform(
                series, lambda value, at: F.coalesce(value, estimate(series, known, at))
            ),
        )
        return F.when(has_missing(series), filled).otherwise(series)

    return evaluate_once(values, fill)


def transpose(matrix: Column) -> Column:
    """Swap the two levels of a non-empty array of equally long arrays."""
    return evaluate_once(
        matrix,
        lambda rows: F.transform(
            rows[0], lambda _, at: F.transform(rows, lambda row: row[at])
        ),
    )
