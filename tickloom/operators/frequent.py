"""Track the most frequent keys (heavy hitters) of an unbounded stream with a fixed counter budget.

This is the Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012). With c
counters and N rows seen, counts are never overestimated, and are underestimated by at most
N / (c + 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tickloom.operators.conform import union_all


def update_counters(
    summary_df: DataFrame | None, batch_df: DataFrame, key: str, capacity: int
) -> DataFrame:
    """Merge a batch of rows into the summary. Keys must be non-null.

    The summary is a single row with `total_rows`, at most `capacity` `counters`, and `shortfall`,
    the maximum amount by which any count is underestimated.
    """
    # The rollup's grand total has a null key. It is the largest count, so it survives the limit.
    counts_df = (
        batch_df.rollup(key).agg(count("*").alias("n")).withColumn("shortfall", lit(0))
    )
    if summary_df is not None:
        previous_total_df = summary_df.select(col("total_rows").alias("n"), "shortfall")
        counts_df = union_all(
            [counts_df, previous_total_df, summary_df.select(inline("counters"))]
        )
    top_counts_df = (
        counts_df.groupBy(key)
        .agg(F.sum("n").alias("n"), F.sum("shortfall").alias("shortfall"))
        .orderBy(desc("n"), key)
        .limit(capacity + 2)
    )
    counter = when(col(key).isNotNull(), struct("n", key))
    merged_df = top_counts_df.agg(
        coalesce(F.max("n"), lit(0)).alias("total_rows"),
        coalesce(F.sum("shortfall"), lit(0)).alias("shortfall"),
        sort_array(collect_list(counter), asc=False).alias("ranked"),
    ).withColumn("excess", coalesce(get("ranked", capacity)["n"], lit(0)))
    excess = col("excess")
    retained_counters = F.filter("ranked", lambda c: c["n"] > excess)
    return merged_df.select(
        "total_rows",
        (col("shortfall") + excess).alias("shortfall"),
        transform(retained_counters, lambda c: c.withField("n", c["n"] - excess)).alias(
            "counters"
        ),
    )


def get_frequent_keys(
    summary_df: DataFrame, key: str, min_fraction: float
) -> DataFrame:
    """Return the keys that may reach `min_fraction` of all rows, with a lower-bound row count."""
    return (
        summary_df.select("total_rows", "shortfall", inline("counters"))
        .filter(col("n") + col("shortfall") >= min_fraction * col("total_rows") - 1e-9)
        .select(key, col("n").alias("estimated_rows"), "total_rows")
    )
