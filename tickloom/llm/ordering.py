"""Distributed ranks and prefix sums that avoid moving a table or large group to one partition."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, from_json, get, lit, shiftright, when

from tickloom.functions.columns import ColumnOrName
from tickloom.operators.samples import hash_sample

BUCKETS_PER_PARTITION = 8
_BUCKET = "_order_bucket"
_BEFORE = "_order_before"
_BOUNDARY_SQL_TYPES = {int: "BIGINT", float: "DOUBLE", str: "STRING"}


def get_bucket_count(spark: SparkSession) -> int:
    """Return a bucket count large enough to spread one group evenly over all shuffle partitions."""
    return BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def hash_bucket(spark: SparkSession, hash_value: Column) -> Column:
    """Bucket a 64-bit hash by its leading bits, which preserves the hash's sort order."""
    return shiftright(hash_value, 64 - (get_bucket_count(spark) - 1).bit_length())


def sample_range_boundaries(df: DataFrame, column: str) -> list:
    """Sample sorted range boundaries from a numeric or string column, at most one per bucket."""
    sample_df = hash_sample(
        df.select(column).dropna(), column, get_bucket_count(df.sparkSession)
    )
    return sorted({value for (value,) in sample_df.collect()})


def range_bucket(
    value: Column, boundaries: Sequence[int] | Sequence[float] | Sequence[str]
) -> Column:
    """Count the sorted `boundaries` that are at or below `value`, using binary search."""
    sql_type = _BOUNDARY_SQL_TYPES[type(boundaries[0])] if boundaries else "BIGINT"
    boundary_array = from_json(lit(json.dumps(boundaries)), f"ARRAY<{sql_type}>")
    steps = lit([1 << bit for bit in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) <= value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_column: str,
    value: Column,
    *,
    group: Sequence[str],
    bucket: Column,
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Add `output_column`, the sum of `value` over the preceding rows in each group.

    A constant `value` of 1 gives a zero-based rank. `bucket` splits each group into contiguous
    ranges, so it must be non-decreasing along `order`. Buckets are summed independently, and only
    their totals are combined. Group and bucket values must not be null. `df` is scanned twice.
    """
    df = df.withColumn(_BUCKET, bucket)
    partition_keys = [*group, _BUCKET]
    group_window = Window.partitionBy(*group).orderBy(_BUCKET)
    offsets_df = (
        df.groupBy(*partition_keys)
        .agg(F.sum(value).alias(_BEFORE))
        .withColumn(_BEFORE, F.sum(_BEFORE).over(group_window) - col(_BEFORE))
    )
    bucket_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = col(_BEFORE) + F.sum(value).over(bucket_window) - value
    return (
        df.join(offsets_df, partition_keys)
        .withColumn(output_column, prefix_sum)
        .drop(_BUCKET, _BEFORE)
    )


def with_rank(
    df: DataFrame, output_column: str, sort_column: str, *tie_breakers: str
) -> DataFrame:
    """Add `output_column`, each row's zero-based rank by `sort_column`, with nulls last.

    `df` is scanned several times, so materialize it first if it is expensive to compute.
    """
    value = col(sort_column)
    boundaries = sample_range_boundaries(df, sort_column)
    bucket = when(value.isNull(), len(boundaries)).otherwise(
        range_bucket(value, boundaries)
    )
    order = [value.asc_nulls_last(), *tie_breakers]
    return with_exclusive_prefix_sum(
        df, output_column, lit(1), group=[], bucket=bucket, order=order
    )
