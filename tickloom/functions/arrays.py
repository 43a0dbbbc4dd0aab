"""Reductions over the array of values in a count-based window.

Sums are accumulated from the oldest value to the newest. Rules compare them with a strict `>` and
prices often tie, so changing the floating-point summation order would change which rules fire.

When the caller knows the array size, short arrays are unrolled into plain expressions, which
stay inside whole-stage code generation. All other arrays use higher-order functions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_remove,
    coalesce,
    get,
    least,
    lit,
    try_divide,
    try_element_at,
)

from tickloom.functions.columns import ColumnOrName, as_column
from tickloom.functions.numbers import nan_to_null

MAX_UNROLLED = 16


def _sum_terms(
    values: ColumnOrName,
    size: int | None,
    term_fn: Callable[[Column], Column],
    zero: Column,
) -> Column:
    values = as_column(values)
    if size is not None and size <= MAX_UNROLLED:
        return reduce(add, (term_fn(get(values, index)) for index in range(size)), zero)
    return aggregate(values, zero, lambda acc, value: acc + term_fn(value))


def strict_sum(values: ColumnOrName, size: int | None = None) -> Column:
    """Return the sum of all values, or null if any value is null."""
    return _sum_terms(values, size, lambda value: value, lit(0.0))


def array_sum(values: ColumnOrName, size: int | None = None) -> Column:
    """Return the sum of the non-null values, or 0.0 if there are none."""
    zero = lit(0.0)
    return _sum_terms(values, size, lambda value: coalesce(value, zero), zero)


def array_mean(values: ColumnOrName, size: int | None = None) -> Column:
    """Return the mean of the non-null values, or null if there are none."""
    count = _sum_terms(
        values, size, lambda value: value.isNotNull().cast("int"), lit(0)
    )
    return try_divide(array_sum(values, size), count)


def array_nanmax(values: ColumnOrName) -> Column:
    """Return the maximum value, ignoring nulls and NaNs."""
    return array_max(array_remove(values, float("nan")))


def array_nanmin(values: ColumnOrName) -> Column:
    """Return the minimum value, ignoring nulls and NaNs."""
    return nan_to_null(array_min(values))


def oldest(values: ColumnOrName) -> Column:
    """Return the first element, or null for an empty array."""
    return get(values, 0)


def array_last(values: ColumnOrName) -> Column:
    """Return the last element, or null for an empty array."""
    return try_element_at(values, lit(-1))


def array_tail(values: ColumnOrName, count: Column) -> Column:
    """Return the last `count` elements of a non-empty array, or all of them if it has fewer."""
    count = least(count, F.size(values)).cast("int")
    return F.slice(values, -count, count)
