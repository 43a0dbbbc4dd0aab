"""Streaming jobs on the order streams. Each job advances only as far as its slowest input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tickloom.functions.numbers import WIDE_INTEGER_TYPE, to_long_checked
from tickloom.operators.conform import union_all
from tickloom.operators.crossings import HIT, find_first_crossing
from tickloom.operators.sequences import KeyedSequences
from tickloom.plans.joins import find_sells_above_last_buy
from tickloom.plans.ticks import (
    ORDER_FIELDS,
    TICK_FIELDS,
    union_buys_and_sells,
    has_symbol,
    is_valid_tick,
    is_valid_order,
    signed_amount,
)
from tickloom.sources.tables import (
    BUY_SCHEMA,
    BUY_ORDERS,
    PRICE_TICKS,
    SELL_SCHEMA,
    SELL_ORDERS,
)
from tickloom.storage.tables import AppendTable
from tickloom.streaming.increments import Increment
from tickloom.streaming.job import StreamJob, drain_stored
from tickloom.streaming.state import resume_asof_input, resume_running_totals
from tickloom.streaming.tick_windows import read_price_stream

TAKE_PROFIT_RATIO = 1.02
STOP_LOSS_RATIO = 0.99


def sell_context_job(
    spark: SparkSession, ticks: str, buys: str, sells: str, output: str
) -> StreamJob:
    """Emit each sell order placed while the latest tick price is above the latest buy price."""
    schema = f"{SELL_SCHEMA}, tick_seq BIGINT, tick_price DOUBLE, buy_seq BIGINT, buy_price DOUBLE"
    table = AppendTable(spark, f"{output}/results", schema)

    def process_batch(
        increment: Increment, ticks: DataFrame, buys: DataFrame, sells: DataFrame
    ) -> None:
        ticks = resume_asof_input(
            increment, "latest-ticks", ticks, sells, "symbol", "seq"
        )
        buys = resume_asof_input(increment, "latest-buys", buys, sells, "symbol", "seq")
        increment.append(table, find_sells_above_last_buy(ticks, buys, sells))

    inputs = {
        "ticks": read_price_stream(spark, ticks),
        "buys": BUY_ORDERS.stream(spark, buys).select(*TICK_FIELDS),
        "sells": SELL_ORDERS.stream(spark, sells).select(*ORDER_FIELDS),
    }
    return StreamJob(inputs, output, process_batch, table, unthrottled=True)


def positions_job(spark: SparkSession, buys: str, sells: str, output: str) -> StreamJob:
    """Emit each symbol's net position after every order, and quarantine invalid orders."""
    schema = "side STRING, seq BIGINT, symbol STRING, amount BIGINT, net_amount BIGINT"
    table = AppendTable(spark, f"{output}/results", schema)
    quarantine = AppendTable(
        spark, f"{output}/quarantine", f"side STRING, {BUY_SCHEMA}, reason STRING"
    )

    def process_batch(increment: Increment, buys: DataFrame, sells: DataFrame) -> None:
        orders = union_buys_and_sells(buys, sells)
        is_valid = is_valid_order().eqNullSafe(True)
        reason = when(has_symbol(), "bad_amount").otherwise("no_symbol")
        rejected = orders.filter(~is_valid).distinct()
        increment.append(quarantine, rejected.withColumn("reason", reason))

        delta = signed_amount().cast(WIDE_INTEGER_TYPE)
        deltas = orders.filter(is_valid).drop("price").withColumn("net", delta)
        positions = resume_running_totals(
            increment, "positions", deltas, "symbol", ["seq", "side"], ["net"]
        )
        increment.append(
            table,
            positions.withColumn("net_amount", to_long_checked("net", "a position")),
        )

    inputs = {
        "buys": BUY_ORDERS.stream(spark, buys).select(*ORDER_FIELDS),
        "sells": SELL_ORDERS.stream(spark, sells).select(*ORDER_FIELDS),
    }
    return StreamJob(inputs, output, process_batch, table)


def find_order_exits(
    orders: DataFrame, ticks: DataFrame, take_profit: float, stop_loss: float
) -> DataFrame:
    """Match each order to the first later tick that hits its take-profit or stop-loss price.

    The exit columns are null for orders that are still open.
    """
    price = col("price")
    is_order = col("is_order")
    combined = union_all(
        [
            orders.withColumn("is_order", lit(True)),
            ticks.withColumn("is_order", lit(False)),
        ]
    )
    # Negate the price so that a drop to the stop loss can be detected as an upward crossing.
    levels = {
        "up": when(~is_order, price),
        "down": when(~is_order, -price),
        "target": when(is_order, price * take_profit),
        "stop": when(is_order, -(price * stop_loss)),
    }
    # A tick sorts before an order with the same seq, so it cannot trigger that order's exit.
    events = KeyedSequences.of(
        combined.withColumns(levels), "symbol", ["seq", "is_order"]
    )
    exits = find_first_crossing(
        events, {"up": "target", "down": "stop"}, ["price"], inclusive=True
    )
    exit_seq = col(HIT)["seq"]
    exit_price = col(HIT)["price"]
    reason = when(exit_price >= col("target"), "take_profit")
    return exits.select(
        *ORDER_FIELDS,
        exit_seq.alias("exit_seq"),
        exit_price.alias("exit_price"),
        reason.when(exit_seq.isNotNull(), "stop_loss").alias("reason"),
    )


def exit_alerts_job(
    spark: SparkSession,
    buys: str,
    ticks: str,
    output: str,
    take_profit: float = TAKE_PROFIT_RATIO,
    stop_loss: float = STOP_LOSS_RATIO,
) -> StreamJob:
    """Alert when a buy order hits its take-profit or stop-loss price. Open orders never expire."""
    schema = f"{BUY_SCHEMA}, exit_seq BIGINT, exit_price DOUBLE, reason STRING"
    table = AppendTable(spark, f"{output}/results", schema)

    def process_batch(increment: Increment, buys: DataFrame, ticks: DataFrame) -> None:
        active_symbols = union_all(df.select("symbol") for df in (buys, ticks))
        buys_with_state = increment.with_carried("waiting", buys, active_symbols)
        orders = buys_with_state.filter(col("seq").isNotNull())
        exits = increment.cache(find_order_exits(orders, ticks, take_profit, stop_loss))
        has_exited = col("exit_seq").isNotNull()
        open_orders = exits.filter(~has_exited).select(*ORDER_FIELDS)
        # A placeholder row with a null seq keeps a symbol in the state after its last order exits.
        symbols = buys_with_state.select("symbol").distinct()
        increment.carry("waiting", union_all([open_orders, symbols]), fills_cache=True)
        increment.append(table, exits.filter(has_exited))

    inputs = {
        "ticks": read_price_stream(spark, ticks).filter(is_valid_tick()),
        "buys": BUY_ORDERS.stream(spark, buys)
        .filter(is_valid_tick())
        .select(*ORDER_FIELDS),
    }
    return StreamJob(inputs, output, process_batch, table, unthrottled=True)


def stream_join_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed sells placed while the market price was above the latest buy price."""
    return drain_stored(
        spark, data_dir, sell_context_job, PRICE_TICKS, BUY_ORDERS, SELL_ORDERS
    )


def stream_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running net position after each streamed order."""
    return drain_stored(spark, data_dir, positions_job, BUY_ORDERS, SELL_ORDERS)


def stream_exit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed buy orders that gained 2% or lost 1%, with the triggering tick."""
    return drain_stored(spark, data_dir, exit_alerts_job, BUY_ORDERS, PRICE_TICKS)
