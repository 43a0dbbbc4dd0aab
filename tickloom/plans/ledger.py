"""Daily backtest ledger for the trend rule, assuming every order is filled and held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    date_from_unix_date,
    explode,
    from_json,
    last,
    lit,
    max_by,
    struct,
    to_json,
    unix_date,
    zeroifnull,
)

from tickloom.operators.conform import union_all
from tickloom.operators.sequences import cumulative_window
from tickloom.operators.trends import find_rising_batches
from tickloom.plans.ticks import sequence_by_symbol, is_valid_tick
from tickloom.plans.trend_rule import ORDER_SIZE, WINDOW_SIZE, TrendRule
from tickloom.sources.tables import PRICE_TICKS
from tickloom.storage.scratch import new_scratch_path, scratch_scope, materialize
from tickloom.storage.tables import SnapshotTable

LEDGER_SCHEMA = (
    "trade_date DATE, symbol STRING, orders BIGINT, shares BIGINT, cost DOUBLE, "
    "close_price DOUBLE, market_value DOUBLE, value_ratio DOUBLE"
)
DAILY_TOTALS_SCHEMA = "trade_date DATE, cost DOUBLE, market_value DOUBLE, profit DOUBLE"


def build_daily_ledger(ticks: DataFrame, rule: TrendRule) -> DataFrame:
    """Compute each symbol's position and market value per trading date from its first purchase on.

    Ticks and orders are pre-aggregated to one row per symbol and date before they are combined,
    so high-volume symbols do not cause data skew.
    """
    ticks = ticks.filter(col("ts").isNotNull())
    day = unix_date(col("ts").cast("date"))
    group_keys = ["symbol", day.alias("day")]
    close_price = max_by("price", struct("ts", "seq")).alias("close")
    daily_closes = materialize(ticks.groupBy(*group_keys).agg(close_price))
    daily_purchases = (
        find_rising_batches(sequence_by_symbol(ticks, "ts"), rule.window_size, "price")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("orders"),
            F.sum(col("price") * rule.order_size).alias("paid"),
        )
    )
    # Safe to collect to the driver: the list grows with the number of dates, not of ticks.
    (trading_days_json,) = daily_closes.agg(to_json(collect_set("day"))).first()
    exploded_days = explode(from_json(lit(trading_days_json), "ARRAY<INT>")).alias(
        "day"
    )

    running_window = cumulative_window(Window.partitionBy("symbol").orderBy("day"))
    return (
        union_all(
            [
                daily_closes,
                daily_purchases,
                daily_closes.select("symbol").distinct().select("*", exploded_days),
            ]
        )
        .repartition("symbol")
        .groupBy("symbol", "day")
        .agg(*[F.max(name).alias(name) for name in ("close", "orders", "paid")])
        .select(
            date_from_unix_date("day").alias("trade_date"),
            "symbol",
            zeroifnull("orders").alias("orders"),
            (F.sum("orders").over(running_window) * rule.order_size).alias("shares"),
            F.sum("paid").over(running_window).alias("cost"),
            last("close", ignorenulls=True).over(running_window).alias("close_price"),
        )
        .filter(col("shares").isNotNull())
        .withColumn("market_value", col("shares") * col("close_price"))
        .withColumn("value_ratio", col("market_value") / col("cost"))
    )


def write_ledger(
    spark: SparkSession,
    ticks: str,
    output: str,
    window_size: int = WINDOW_SIZE,
    order_size: int = ORDER_SIZE,
) -> DataFrame:
    """Write the daily ledger and the daily cost, market value and profit totals across symbols."""
    rule = TrendRule(window_size, order_size)
    valid_ticks = PRICE_TICKS.read(spark, ticks).filter(is_valid_tick())
    with scratch_scope(spark):
        ledger = SnapshotTable(spark, f"{output}/ledger", LEDGER_SCHEMA).write(
            build_daily_ledger(valid_ticks, rule)
        )
    totals = ledger.groupBy("trade_date").agg(
        F.sum("cost").alias("cost"),
        F.sum("market_value").alias("market_value"),
        (F.sum("market_value") - F.sum("cost")).alias("profit"),
    )
    SnapshotTable(spark, f"{output}/totals", DAILY_TOTALS_SCHEMA).write(totals)
    return ledger


def strategy_daily_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend rule's position in each symbol, marked to market at each daily close."""
    return write_ledger(
        spark, PRICE_TICKS.path_in(data_dir), new_scratch_path(spark, "ledger")
    )
