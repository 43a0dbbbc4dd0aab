"""Exact order statistics without a global sort."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

NUM_BUCKETS = 8192


def exact_quantile(df: DataFrame, column: str, quantile: Fraction) -> int | None:
    """Return the value at zero-based rank floor(quantile * n) among an integer column's n values.

    Each pass builds a histogram with a fixed number of buckets and narrows the search to one of
    them. Returns None if there are no non-null values.
    """
    if not 0 <= quantile < 1:
        raise ValueError(f"the share must be at least 0 and below 1, not {quantile}")
    stats = [F.min(column), F.max(column), F.count(column)]
    low, high, count = df.agg(*stats).first()
    rank = int(quantile * count)
    while low != high:
        bucket = expr(f"{column} div {(high - low) // NUM_BUCKETS + 1}")
        histogram_df = (
            df.filter(col(column).between(low, high)).groupBy(bucket).agg(*stats)
        )
        for _, low, high, count in sorted(histogram_df.collect()):
            if rank < count:
                break
            rank -= count
    return low
