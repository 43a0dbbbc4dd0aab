"""Deduplicate to the latest row per key, and upsert those rows into a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by

from tickloom.functions.columns import ColumnNames, as_names, make_sort_key
from tickloom.operators.conform import union_all


def get_latest_rows(df: DataFrame, key: ColumnNames, order: ColumnNames) -> DataFrame:
    """Return the row with the highest `order` per key. Nulls are not filled from older rows.

    This is a plain aggregation, so it is partially aggregated before the shuffle regardless of
    skew, and it also runs on a streaming DataFrame in update mode.
    """
    key, sort_key = as_names(key), make_sort_key(as_names(order))
    latest_values = [
        max_by(name, sort_key).alias(name) for name in df.columns if name not in key
    ]
    return df.groupBy(*key).agg(*latest_values)


def upsert_latest(
    table: DataFrame, arrivals: DataFrame, key: ColumnNames, order: ColumnNames
) -> DataFrame:
    """Upsert the latest incoming row per key, replacing a stored row only if strictly newer.

    The result is the same regardless of how `arrivals` is batched, ordered or replayed.
    """
    updates_df = get_latest_rows(arrivals.select(*table.columns), key, order)
    combined_df = union_all(
        [table.withColumn("_stored", lit(1)), updates_df.withColumn("_stored", lit(0))]
    )
    return get_latest_rows(combined_df, key, [*as_names(order), "_stored"]).select(
        *table.columns
    )
