"""Detect rising trends by comparing a window's mean with its oldest value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.functions.arrays import array_mean, oldest, strict_sum
from tickloom.functions.numbers import exceeds
from tickloom.operators.sequences import OrderedRows
from tickloom.operators.windows import batches, sliding


def compute_batch_trends(events: OrderedRows, size: int, value_col: str) -> DataFrame:
    """Return the last row of each full batch, with the batch's `oldest`, `mean` and `rising`.

    Nulls count towards the batch size but are excluded from the mean. `rising` is false if `mean`
    or `oldest` is null or NaN.
    """
    return (
        batches(events, size, _values=value_col)
        .withColumns({"oldest": oldest("_values"), "mean": array_mean("_values", size)})
        .withColumn("rising", exceeds("mean", "oldest").eqNullSafe(True))
        .drop("_values")
    )


def find_rising_batches(events: OrderedRows, size: int, value_col: str) -> DataFrame:
    """Return the last row of each full batch whose mean is strictly above its first value."""
    return (
        compute_batch_trends(events, size, value_col)
        .filter(col("rising"))
        .drop("oldest", "mean", "rising")
    )


def find_rising_windows(events: OrderedRows, size: int, value_col: str) -> DataFrame:
    """Return the rows whose last `size` values sum to more than `size` times the oldest value.

    Unlike batches, these windows overlap, and any window containing a null or NaN is excluded.
    """
    is_rising = exceeds(strict_sum("_values", size), size * oldest("_values"))
    return sliding(events, size, _values=value_col).filter(is_rising).drop("_values")
