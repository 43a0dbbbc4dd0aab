"""Count-based windows over price ticks. Every tick counts, regardless of its symbol or price."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tickloom.functions.arrays import (
    array_nanmax,
    array_nanmin,
    array_mean,
    array_sum,
    array_last,
    oldest,
)
from tickloom.operators import windows
from tickloom.operators.latest import get_latest_rows
from tickloom.operators.sequences import POSITION, OrderedRows
from tickloom.plans.ticks import TICK_FIELDS, load_all_ticks
from tickloom.plans.trend_rule import WINDOW_SIZE
from tickloom.sources.tables import PRICE_TICKS

# Ticks evicted from a sliding window of this size are the trend rule's lagged prices.
SLIDING_SIZE = WINDOW_SIZE - 1


def tick_struct() -> Column:
    return struct("seq", "price")


def get_recent_ticks(ticks: OrderedRows, size: int = SLIDING_SIZE) -> DataFrame:
    """Return each tick with its per-symbol row number and the symbol's last `size` ticks."""
    windowed = windows.sliding(ticks, size, keep_short=True, items=tick_struct())
    return windowed.select("seq", "symbol", col(POSITION).alias("tick_no"), "items")


def get_evicted_ticks(ticks: OrderedRows, size: int = SLIDING_SIZE) -> DataFrame:
    """Return each tick evicted from its symbol's window, with the seq of the evicting tick."""
    evicted = windows.get_evicted_rows(
        ticks, size, evicted_seq="seq", evicted_price="price"
    )
    return evicted.select(
        "seq", "symbol", "evicted_seq", col("evicted_price").alias("price")
    )


def build_tick_batches(ticks: OrderedRows, size: int = WINDOW_SIZE) -> DataFrame:
    """Return each full batch of ticks with its mean price."""
    mean_price = array_mean(col("items")["price"], size).alias("mean_price")
    batches = windows.batches(ticks, size, items=tick_struct())
    return batches.select("seq", "symbol", "batch_no", "items", mean_price)


def keyed_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each symbol's ticks from 1 in arrival order."""
    numbered = windows.add_row_numbers(load_all_ticks(spark, data_dir))
    return numbered.select(*TICK_FIELDS, col(POSITION).alias("tick_no"))


def sliding_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol's last three ticks as of each arriving tick."""
    return get_recent_ticks(load_all_ticks(spark, data_dir)).drop("tick_no")


def evicted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price stream lagged by three ticks per symbol."""
    return get_evicted_ticks(load_all_ticks(spark, data_dir))


def tumbling_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick in a full batch of four with its slot number and the batch's closing seq."""
    return windows.tumbling(
        load_all_ticks(spark, data_dir), WINDOW_SIZE, tick_struct()
    ).select(
        "item.seq",
        "symbol",
        "item.price",
        "batch_no",
        "slot_no",
        col("seq").alias("released_seq"),
    )


def count_batch_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each full batch of four ticks into its mean price and an OHLC bar."""
    return windows.batches(
        load_all_ticks(spark, data_dir), WINDOW_SIZE, prices="price"
    ).select(
        "seq",
        "symbol",
        "batch_no",
        array_mean("prices", WINDOW_SIZE).alias("mean_price"),
        oldest("prices").alias("open_price"),
        array_nanmax("prices").alias("high_price"),
        array_nanmin("prices").alias("low_price"),
        col("price").alias("close_price"),
    )


def chunk_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol's ticks into ordered chunks of four, including any partial final chunk."""
    ticks = load_all_ticks(spark, data_dir)
    return windows.batches(
        ticks, WINDOW_SIZE, keep_short=True, items=tick_struct()
    ).select(
        "seq",
        "symbol",
        "batch_no",
        "items",
        F.size("items").alias("item_count"),
        oldest("items")["price"].alias("first_price"),
        array_last("items")["price"].alias("last_price"),
        array_sum("items.price").alias("price_sum"),
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest tick by arrival order, regardless of its timestamp."""
    return get_latest_rows(PRICE_TICKS.load(spark, data_dir), "symbol", "seq")
