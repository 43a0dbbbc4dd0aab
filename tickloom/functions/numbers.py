"""Numeric helpers that handle null, NaN and overflow consistently under any session config."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import isnan, lit, ln, nanvl, raise_error, when

from tickloom.functions.columns import ColumnOrName, as_column

# Fits the sum of 10^19 64-bit values, so partial sums cannot overflow in any order.
WIDE_INTEGER_TYPE = "decimal(38,0)"


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is not null, NaN or infinite. Uses a range to allow Parquet pushdown."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_finite_positive(value: ColumnOrName) -> Column:
    value = as_column(value)
    return (value > 0) & (value < math.inf)


def exceeds(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return `left > right`, never true for NaN. Spark's own `>` ranks NaN above every number."""
    left = as_column(left)
    return (left > as_column(right)) & ~isnan(left)


def nan_to_null(value: ColumnOrName) -> Column:
    return nanvl(as_column(value), lit(None).cast("double"))


def log_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the natural log of a ratio of positive numbers, even if it overflows or underflows."""
    numerator = as_column(numerator)
    denominator = as_column(denominator)
    ratio = numerator / denominator
    return when(is_finite_positive(ratio), ln(ratio)).otherwise(
        ln(numerator) - ln(denominator)
    )


def to_long_checked(value: ColumnOrName, description: str) -> Column:
    """Cast a wide integer to a 64-bit long, failing the job on overflow."""
    value = as_column(value)
    long_value = value.try_cast("long")
    overflow_error = raise_error(lit(f"{description} does not fit 64 bits"))
    return when(value.isNotNull() & long_value.isNull(), overflow_error).otherwise(
        long_value
    )
