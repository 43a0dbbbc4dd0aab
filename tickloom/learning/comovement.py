"""Group symbols with correlated returns, so their signals can be treated as a single exposure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, max_by, struct, when

from tickloom.functions.numbers import log_ratio
from tickloom.functions.times import hours_since_epoch
from tickloom.operators.components import connected_components
from tickloom.operators.correlation import find_correlation_links
from tickloom.plans.ticks import is_valid_tick
from tickloom.sources.tables import PRICE_TICKS
from tickloom.storage.scratch import materialize


def compute_hourly_returns(ticks_df: DataFrame) -> DataFrame:
    """Compute each symbol's close-to-close log returns where two consecutive hours have a close.

    Ticks are pre-aggregated before the shuffle, so each window partition has one row per hour.
    """
    closes_df = (
        ticks_df.filter(col("ts").isNotNull())
        .groupBy("symbol", hours_since_epoch("ts").alias("hour"))
        .agg(max_by("price", struct("ts", "seq")).alias("close"))
    )
    symbol_window = Window.partitionBy("symbol").orderBy("hour")
    is_consecutive = lag("hour").over(symbol_window) == col("hour") - 1
    return (
        closes_df.withColumn(
            "open", when(is_consecutive, lag("close").over(symbol_window))
        )
        .filter(col("open").isNotNull())
        .select("symbol", "hour", log_ratio("close", "open").alias("change"))
    )


def comoving_groups(
    ticks_df: DataFrame, min_hours: int = 40, threshold: float = 0.75
) -> DataFrame:
    """Link symbols with correlated hourly returns and group them into connected components."""
    returns_df = compute_hourly_returns(ticks_df)
    links_df = materialize(
        find_correlation_links(
            returns_df, "symbol", "hour", "change", min_hours, threshold
        )
    )
    groups_df = connected_components(
        links_df.select("symbol", "mate").toDF("a", "b")
    ).select(
        col("node").alias("symbol"),
        col("smallest").alias("group_symbol"),
        col("size").alias("group_size"),
    )
    return (
        links_df.groupBy("symbol")
        .agg(F.sum("links").alias("links"))
        .join(groups_df, "symbol")
    )


def comoving_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked symbol with its link count and its group's smallest symbol and size."""
    return comoving_groups(PRICE_TICKS.load(spark, data_dir).filter(is_valid_tick()))
