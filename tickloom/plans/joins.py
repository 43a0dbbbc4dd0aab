"""As-of joins that match orders and signals to the nearest preceding or following events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.columns import flatten_struct
from tickloom.functions.numbers import exceeds
from tickloom.operators import asof
from tickloom.operators.conform import union_all
from tickloom.operators.segments import plan_segments
from tickloom.operators.sequences import KeyedSequences
from tickloom.operators.trends import find_rising_batches
from tickloom.plans.ticks import ORDER_FIELDS, TICK_FIELDS, is_valid_tick
from tickloom.plans.trend_rule import WINDOW_SIZE
from tickloom.sources.tables import BUY_ORDERS, PRICE_TICKS, SELL_ORDERS, USER_EVENTS

FUNNEL_STEPS = ("view", "click", "purchase")


def find_sells_above_last_buy(
    ticks: DataFrame, buys: DataFrame, sells: DataFrame
) -> DataFrame:
    """Return sell orders placed while the latest tick price exceeded the symbol's latest buy price.

    The price filter is applied after the as-of join, so a failed comparison never falls back to
    older rows.
    """
    right_dfs = {"tick": ticks.select(*TICK_FIELDS), "buy": buys.select(*TICK_FIELDS)}
    return (
        asof.asof_join_backward(sells.select(*ORDER_FIELDS), right_dfs, "symbol", "seq")
        .filter(exceeds("tick.price", "buy.price"))
        .select(
            *ORDER_FIELDS,
            *flatten_struct("tick", "seq", "price"),
            *flatten_struct("buy", "seq", "price"),
        )
    )


def join_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each buy order to its symbol's latest tick at or before the order's seq."""
    buys = BUY_ORDERS.load(spark, data_dir).select(*ORDER_FIELDS)
    ticks = PRICE_TICKS.load(spark, data_dir).select(*TICK_FIELDS)
    joined = asof.asof_join_backward(buys, {"tick": ticks}, "symbol", "seq")
    return joined.select(*ORDER_FIELDS, *flatten_struct("tick", "seq", "price"))


def join_latest_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored sell orders placed while the market price exceeded the latest buy price."""
    tables = (PRICE_TICKS, BUY_ORDERS, SELL_ORDERS)
    return find_sells_above_last_buy(*[table.load(spark, data_dir) for table in tables])


def buy_followed_by_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each buy order to the next sell order for the same symbol."""
    steps = {
        "buy": BUY_ORDERS.load(spark, data_dir).select(*ORDER_FIELDS),
        "sell": SELL_ORDERS.load(spark, data_dir).select(*ORDER_FIELDS),
    }
    step_cols = [
        column
        for step in steps
        for column in flatten_struct(step, "seq", "price", "amount")
    ]
    return asof.match_followed_by(steps, "symbol", "seq").select("symbol", *step_cols)


def user_step_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view that was followed by a click and then a purchase from the same user."""
    events = USER_EVENTS.load(spark, data_dir).filter(col("ts").isNotNull())
    event_cols = ["user_id", "ts", col("event_id").alias("id")]
    steps = {
        step: events.filter(col("event_type") == step).select(*event_cols)
        for step in FUNNEL_STEPS
    }
    step_cols = [
        column for step in steps for column in flatten_struct(step, "id", "ts")
    ]
    return asof.match_followed_by(steps, "user_id", ["ts", "id"]).select(
        "user_id", *step_cols
    )


def unanswered_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trend signals with no matching buy order before the symbol's next batch closed."""
    ticks = (
        PRICE_TICKS.load(spark, data_dir).filter(is_valid_tick()).select(*TICK_FIELDS)
    )
    buys = BUY_ORDERS.load(spark, data_dir).select("seq", "symbol")
    segments = plan_segments(union_all([ticks, buys]), "symbol", "seq")
    prices = KeyedSequences.of(ticks, "symbol", "seq", segments)

    frame = prices.frame(before=WINDOW_SIZE - 1, after=WINDOW_SIZE)
    frame = frame.with_columns({"deadline_seq": frame.lead("seq", WINDOW_SIZE)})
    signals = find_rising_batches(frame, WINDOW_SIZE, "price").select(
        *TICK_FIELDS, "deadline_seq"
    )
    signals_with_deadline = prices.derive(
        signals.filter(col("deadline_seq").isNotNull())
    ).rows

    joined = asof.asof_join_forward(
        signals_with_deadline,
        {"buy": buys},
        "symbol",
        "seq",
        inclusive=True,
        keep_unmatched=True,
        segments=segments,
    )
    is_before_deadline = (col("buy.seq") < col("deadline_seq")).eqNullSafe(True)
    return joined.filter(~is_before_deadline).select(*signals.columns)
