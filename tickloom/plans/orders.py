"""Accounting for buy and sell orders: positions, position limits and realised profit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, struct, when

from tickloom.functions.columns import flatten_struct
from tickloom.functions.numbers import WIDE_INTEGER_TYPE, to_long_checked
from tickloom.operators.latest import get_latest_rows
from tickloom.operators.recurrences import BoundedTotal, scan
from tickloom.operators.running import last_non_null_aggregate, running, total
from tickloom.operators.sequences import KeyedSequences, split_keys_apart
from tickloom.plans.ticks import (
    TICK_FIELDS,
    load_all_orders,
    is_valid_tick,
    is_valid_order,
    signed_amount,
)
from tickloom.sources.tables import PRICE_TICKS

HOLDING_LIMIT = 10_000


def _value_if_side(side: str, value: Column) -> Column:
    return when(col("side") == side, value)


def mark_positions_to_market(orders: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute each symbol's net position and value it at the latest tick price, if there is one."""
    shares = col("amount").cast(WIDE_INTEGER_TYPE)
    notional = col("price") * col("amount")
    positions = (
        orders.dropDuplicates(["side", "seq", "symbol"])
        .groupBy("symbol")
        .agg(
            to_long_checked(
                F.sum(_value_if_side("Buy", shares).otherwise(0)), "bought"
            ).alias("bought"),
            to_long_checked(
                F.sum(_value_if_side("Sell", shares).otherwise(0)), "sold"
            ).alias("sold"),
            F.sum(_value_if_side("Buy", notional).otherwise(0.0)).alias("buy_value"),
            F.sum(_value_if_side("Sell", notional).otherwise(0.0)).alias("sell_value"),
        )
        .withColumn("net_amount", col("bought") - col("sold"))
    )
    latest_ticks = get_latest_rows(ticks.select(*TICK_FIELDS), "symbol", "seq")
    latest_prices = latest_ticks.select("symbol", col("price").alias("latest_price"))
    market_value = col("net_amount") * col("latest_price")
    return positions.join(latest_prices, "symbol", "left").withColumn(
        "market_value", market_value
    )


def apply_holding_limit(orders: DataFrame, limit: int = HOLDING_LIMIT) -> DataFrame:
    """Process orders in sequence, accepting those that keep a symbol's holding in [0, `limit`]."""
    columns = ["side", "seq", "symbol", "amount"]
    changes = orders.select(*columns, signed_amount().alias("change"))
    events = KeyedSequences.of(changes, "symbol", ["seq", "side"])
    decisions = scan(
        events, "change", BoundedTotal(limit), "holding BIGINT, applied BIGINT"
    )
    return decisions.select(
        *columns, (col("applied") != 0).alias("accepted"), "holding"
    )


@split_keys_apart
def match_first_in_first_out(orders: KeyedSequences) -> DataFrame:
    """Match buy and sell orders FIFO, pairing a symbol's k-th share bought with its k-th sold.

    Each order covers a range of the cumulative share count for its side. A match starts at the
    start of each range, pairs the buy and sell that are open at that offset, and ends when either
    of their ranges ends.
    """
    shares = col("amount").cast(WIDE_INTEGER_TYPE)
    running_totals = {
        "bought": total(_value_if_side("Buy", shares)),
        "sold": total(_value_if_side("Sell", shares)),
    }
    range_end = _value_if_side("Buy", col("bought")).otherwise(col("sold"))
    share_ranges = running(orders, running_totals).select(
        "symbol",
        "side",
        "seq",
        "price",
        (range_end - shares).alias("start"),
        range_end.alias("end"),
    )

    order_struct = struct("seq", "price", "end")
    open_orders = {
        "buy": last_non_null_aggregate(_value_if_side("Buy", order_struct)),
        "sell": last_non_null_aggregate(_value_if_side("Sell", order_struct)),
    }
    matches = running(
        orders.derive(share_ranges, order=["start", "side"]), open_orders
    ).filter((col("buy.end") > col("start")) & (col("sell.end") > col("start")))
    matched_amount = (least("buy.end", "sell.end") - col("start")).cast("long")
    return matches.select(
        "symbol",
        *flatten_struct("buy", "seq"),
        *flatten_struct("sell", "seq"),
        *flatten_struct("buy", "price"),
        *flatten_struct("sell", "price"),
        matched_amount.alias("matched_amount"),
        ((col("sell.price") - col("buy.price")) * matched_amount).alias("profit"),
    )


def positions_at_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each symbol's net position from validly priced orders at its latest valid price."""
    orders = load_all_orders(spark, data_dir).filter(is_valid_order() & is_valid_tick())
    return mark_positions_to_market(
        orders, PRICE_TICKS.load(spark, data_dir).filter(is_valid_tick())
    )


def position_limit_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each order under a 10,000-share position limit with no short selling."""
    return apply_holding_limit(
        load_all_orders(spark, data_dir).filter(is_valid_order())
    )


def fifo_order_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the realised profit of each FIFO match between validly priced buy and sell orders."""
    orders = load_all_orders(spark, data_dir).filter(is_valid_order() & is_valid_tick())
    return match_first_in_first_out(
        KeyedSequences.of(orders, "symbol", ["seq", "side"])
    )
