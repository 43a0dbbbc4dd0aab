"""Load and filter market events, and order ticks into per-symbol sequences."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tickloom.functions.numbers import is_finite, is_finite_positive
from tickloom.operators.conform import union_all
from tickloom.operators.sequences import KeyedSequences
from tickloom.sources.tables import BUY_ORDERS, PRICE_TICKS, SELL_ORDERS

TICK_FIELDS = ("seq", "symbol", "price")
ORDER_FIELDS = (*TICK_FIELDS, "amount")


def has_symbol() -> Column:
    return col("symbol").isNotNull()


def is_valid_tick() -> Column:
    """Check for a non-null symbol and a finite, positive price, as returns and ratios require."""
    return has_symbol() & is_finite_positive("price")


def has_finite_price() -> Column:
    return has_symbol() & is_finite("price")


def is_valid_order() -> Column:
    return has_symbol() & (col("amount") > 0)


def signed_amount() -> Column:
    return when(col("side") == "Buy", col("amount")).otherwise(-col("amount"))


def sequence_by_symbol(ticks: DataFrame, *extra_cols: str) -> KeyedSequences:
    """Key ticks by symbol in arrival order, selecting seq, symbol, price and `extra_cols`."""
    return KeyedSequences.of(ticks.select(*TICK_FIELDS, *extra_cols), "symbol", "seq")


def load_all_ticks(spark: SparkSession, data_dir: str) -> KeyedSequences:
    """Load all ticks. Null symbols form one sequence, and invalid prices count toward windows."""
    return sequence_by_symbol(PRICE_TICKS.load(spark, data_dir))


def load_ticks_with_symbol(spark: SparkSession, data_dir: str) -> KeyedSequences:
    """Load ticks with a non-null symbol, regardless of price."""
    return sequence_by_symbol(PRICE_TICKS.load(spark, data_dir).filter(has_symbol()))


def load_valid_ticks(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> KeyedSequences:
    """Load ticks with a symbol and a finite, positive price. Only these count toward windows."""
    return sequence_by_symbol(
        PRICE_TICKS.load(spark, data_dir).filter(is_valid_tick()), *extra_cols
    )


def union_buys_and_sells(buys: DataFrame, sells: DataFrame) -> DataFrame:
    """Union buy and sell orders. Sorting by seq and `side` puts buys first when seqs tie."""
    orders_by_side = {"Buy": buys, "Sell": sells}
    return union_all(
        orders.select(lit(side).alias("side"), *ORDER_FIELDS)
        for side, orders in orders_by_side.items()
    )


def load_all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_buys_and_sells(
        BUY_ORDERS.load(spark, data_dir), SELL_ORDERS.load(spark, data_dir)
    )


def compute_seq_boundaries(tables: Sequence[DataFrame], num_ranges: int) -> list[int]:
    """Split the tables' seq span into `num_ranges` equal-width ranges and return the upper bounds."""
    seqs = union_all(table.select("seq") for table in tables)
    min_seq, max_seq = (
        bound or 0 for bound in seqs.agg(F.min("seq"), F.max("seq")).first()
    )
    return [
        min_seq + (max_seq - min_seq) * i // num_ranges
        for i in range(1, num_ranges + 1)
    ]
