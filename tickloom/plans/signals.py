"""Batch jobs that run the trend rule and write its orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.functions.columns import ColumnNames
from tickloom.operators.recurrences import MinGapSelector, scan
from tickloom.operators.sequences import POSITION, KeyedSequences, split_keys_apart
from tickloom.operators.trends import find_rising_batches, find_rising_windows
from tickloom.plans.ticks import sequence_by_symbol, has_symbol, load_valid_ticks
from tickloom.plans.trend_rule import ORDER_SIZE, WINDOW_SIZE, TrendRule
from tickloom.sinks.topics import with_topic, topic_table
from tickloom.sources.tables import BUY_SCHEMA, PRICE_TICKS, USER_EVENTS
from tickloom.storage.scratch import new_scratch_path
from tickloom.storage.tables import SnapshotTable


def write_chunk_orders(
    spark: SparkSession,
    ticks: str,
    output: str,
    window_size: int = WINDOW_SIZE,
    order_size: int = ORDER_SIZE,
) -> DataFrame:
    """Write an order per full chunk of a symbol's prices whose mean exceeds its first price."""
    rule = TrendRule(window_size, order_size)
    orders = rule.chunk_orders(sequence_by_symbol(PRICE_TICKS.read(spark, ticks)))
    return SnapshotTable(spark, output, BUY_SCHEMA).write(orders)


def write_join_orders(
    spark: SparkSession,
    ticks: str,
    output: str,
    window_size: int = WINDOW_SIZE,
    order_size: int = ORDER_SIZE,
) -> DataFrame:
    """Write an order whenever a new batch average exceeds the symbol's latest lagged price."""
    rule = TrendRule(window_size, order_size)
    orders = rule.join_orders(
        sequence_by_symbol(PRICE_TICKS.read(spark, ticks).filter(has_symbol()))
    )
    return SnapshotTable(spark, output, BUY_SCHEMA).write(orders)


def write_pattern_orders(
    spark: SparkSession,
    ticks: str,
    output: str,
    order_size: int = ORDER_SIZE,
    window_size: int = WINDOW_SIZE,
) -> DataFrame:
    """Write an order to the Buy topic for each tick that ends a rising window of its symbol."""
    rule = TrendRule(window_size, order_size)
    orders = rule.pattern_orders(
        sequence_by_symbol(PRICE_TICKS.read(spark, ticks).filter(has_symbol()))
    )
    written_orders = topic_table(SnapshotTable, spark, output, BUY_SCHEMA).write(
        with_topic(orders, "Buy")
    )
    return written_orders.drop("topic")


@split_keys_apart
def spaced_orders(prices: KeyedSequences, rule: TrendRule) -> DataFrame:
    """Apply the sliding-window rule with a cooldown so that no two orders' windows overlap."""
    candidates = prices.derive(find_rising_windows(prices, rule.window_size, "price"))
    with_last_order = scan(
        candidates, POSITION, MinGapSelector(rule.window_size), "ordered_at BIGINT"
    )
    return rule.orders_at(with_last_order.filter(col("ordered_at") == col(POSITION)))


def detect_value_trends(
    events: DataFrame,
    key: ColumnNames,
    order: ColumnNames,
    value_col: str,
    rule: TrendRule,
) -> DataFrame:
    """Apply the chunk rule to any event log.

    Return the last event of each rising chunk with its batch number and the order amount.
    """
    rising_batches = find_rising_batches(
        KeyedSequences.of(events, key, order), rule.window_size, value_col
    )
    return rising_batches.drop(POSITION).withColumn(
        "amount", lit(rule.order_size).cast("long")
    )


def trend_signal_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunk-based rule's orders. Ticks with a null symbol form their own sequence."""
    return write_chunk_orders(
        spark, PRICE_TICKS.path_in(data_dir), new_scratch_path(spark, "orders")
    )


def trend_signal_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join-based rule's orders: the chunk-based orders with a non-null symbol."""
    return write_join_orders(
        spark, PRICE_TICKS.path_in(data_dir), new_scratch_path(spark, "orders")
    )


def trend_signal_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pattern-based rule's orders, which use overlapping windows."""
    return write_pattern_orders(
        spark, PRICE_TICKS.path_in(data_dir), new_scratch_path(spark, "orders")
    )


def signal_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding-window rule's orders, with a three-tick cooldown after each order."""
    return spaced_orders(load_valid_ticks(spark, data_dir), TrendRule())


def user_value_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find upward trends in each user's event values, ordering by event id and then by value."""
    events = USER_EVENTS.load(spark, data_dir).select("user_id", "event_id", "value")
    trends = detect_value_trends(
        events, "user_id", ["event_id", "value"], "value", TrendRule()
    )
    return trends.select("user_id", "batch_no", "event_id", "value", "amount")
