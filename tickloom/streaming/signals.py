"""Streaming jobs and scheduled incremental loads that apply the trend rule to price ticks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.functions.arrays import oldest, strict_sum
from tickloom.functions.times import seconds_interval
from tickloom.operators.running import max_aggregate, running
from tickloom.operators.sequences import POSITION, WindowContext
from tickloom.operators.trends import find_rising_batches
from tickloom.operators.windows import validate_window_size
from tickloom.plans.ticks import (
    TICK_FIELDS,
    sequence_by_symbol,
    has_symbol,
    is_valid_tick,
    compute_seq_boundaries,
)
from tickloom.plans.trend_rule import ORDER_SIZE, WINDOW_SIZE, TrendRule
from tickloom.plans.user_rules import UserRule, validate_rules, union_published_topics
from tickloom.sinks.topics import with_topic, topic_table
from tickloom.sources.tables import BUY_SCHEMA, PRICE_SCHEMA, PRICE_TICKS
from tickloom.storage.scratch import new_scratch_path
from tickloom.storage.tables import AppendTable
from tickloom.streaming.increments import Increment, Progress
from tickloom.streaming.job import StreamJob, drain_stored
from tickloom.streaming.state import resume_frame, resume_running_totals
from tickloom.streaming.tick_windows import (
    read_price_stream,
    create_window_job,
    make_window_step,
)
from tickloom.streaming.user_rules import resume_module

WAIT_SECONDS = 300
SCHEDULED_LOADS = 3


def chunk_orders_job(
    spark: SparkSession,
    ticks: str,
    output: str,
    window_size: int = WINDOW_SIZE,
    order_size: int = ORDER_SIZE,
) -> StreamJob:
    """Emit a buy order whenever a chunk (tumbling window) of a symbol's prices closes rising."""
    rule = TrendRule(window_size, order_size)
    return create_window_job(
        read_price_stream(spark, ticks),
        output,
        BUY_SCHEMA,
        rule.reach,
        rule.chunk_orders,
    )


def join_orders_job(
    spark: SparkSession,
    ticks: str,
    output: str,
    window_size: int = WINDOW_SIZE,
    order_size: int = ORDER_SIZE,
    later_rules: Sequence[UserRule] = (),
) -> StreamJob:
    """Run the delay, average and join rules, and write only the orders to the `buyer` table.

    The join is stateless: the tick that produces an average also produces both rows it joins to.
    `later_rules` can read Price, Delayed, Averages and Buy, and publish to `topics`.
    """
    rule = TrendRule(window_size, order_size)
    validate_rules(later_rules)
    table = AppendTable(spark, f"{output}/buyer", BUY_SCHEMA)
    topics = topic_table(AppendTable, spark, f"{output}/topics", BUY_SCHEMA)

    def process_batch(increment: Increment, ticks: DataFrame) -> None:
        module = resume_module(increment, ticks, rule, later_rules)
        increment.append(table, module.outputs.pop("Buy"))
        if module.outputs:
            increment.append(topics, union_published_topics(module))

    return StreamJob(
        {"ticks": read_price_stream(spark, ticks).filter(has_symbol())},
        output,
        process_batch,
        table,
    )


def pattern_orders_job(
    spark: SparkSession,
    ticks: str,
    output: str,
    order_size: int = ORDER_SIZE,
    window_size: int = WINDOW_SIZE,
) -> StreamJob:
    """Publish an order to the Buy topic for each rising sliding window of a symbol's prices."""
    rule = TrendRule(window_size, order_size)
    table = topic_table(AppendTable, spark, f"{output}/topics", BUY_SCHEMA)
    process_batch = make_window_step(
        table, rule.reach, lambda frame: with_topic(rule.pattern_orders(frame), "Buy")
    )
    return StreamJob(
        {"ticks": read_price_stream(spark, ticks).filter(has_symbol())},
        output,
        process_batch,
        table,
    )


def warm_start_job(
    spark: SparkSession,
    history: str,
    ticks: str,
    output: str,
    handover_seq: int,
    window_size: int = WINDOW_SIZE,
    order_size: int = ORDER_SIZE,
) -> StreamJob:
    """Backfill the sliding-window rule from `history` up to `handover_seq`, then stream the rest.

    The backfill is a one-time batch job that seeds the stream's state with each symbol's open
    window.
    """
    rule = TrendRule(window_size, order_size)
    is_live = col("seq") > handover_seq
    live_ticks = read_price_stream(spark, ticks).filter(has_symbol() & is_live)
    job = create_window_job(
        live_ticks, output, BUY_SCHEMA, rule.reach, rule.pattern_orders
    )
    progress = Progress(spark, output)
    handover_offsets = {"ticks": handover_seq}
    if progress.latest() is not None and progress.reached(0) != handover_offsets:
        raise ValueError(
            f"this output was not started with a handover at {handover_seq}"
        )
    if not progress.is_finished(0):
        historical_ticks = PRICE_TICKS.read(spark, history).filter(
            has_symbol() & ~is_live
        )
        with progress.increment(0, handover_offsets) as backfill:
            job.step(backfill, ticks=historical_ticks)
    return job


def load_new_ticks(
    spark: SparkSession,
    ticks: str,
    output: str,
    up_to_seq: int,
    window_size: int = WINDOW_SIZE,
    order_size: int = ORDER_SIZE,
) -> DataFrame:
    """Apply the chunk rule incrementally to the ticks since the last load, up to `up_to_seq`.

    An interrupted load is retried first, over its original range. Repeating a load is a no-op.
    """
    rule = TrendRule(window_size, order_size)
    orders = AppendTable(spark, f"{output}/results", BUY_SCHEMA)
    process_batch = make_window_step(orders, rule.reach, rule.chunk_orders)
    progress = Progress(spark, output)

    def run_load(load_id: int, end_seq: int) -> None:
        new_ticks = PRICE_TICKS.read(spark, ticks).filter(
            has_symbol() & (col("seq") <= end_seq)
        )
        if previous_offsets := progress.reached(load_id - 1):
            new_ticks = new_ticks.filter(col("seq") > previous_offsets["ticks"])
        with progress.increment(load_id, {"ticks": end_seq}) as increment:
            process_batch(increment, ticks=new_ticks)

    last_load_id = progress.latest() or 0
    last_end_seq = progress.reached(last_load_id).get("ticks")
    if last_end_seq is not None and not progress.is_finished(last_load_id):
        run_load(last_load_id, last_end_seq)
    if last_end_seq is None or up_to_seq > last_end_seq:
        run_load(last_load_id + 1, up_to_seq)
    return orders.read()


def reordered_orders_job(
    spark: SparkSession,
    ticks: str,
    output: str,
    wait_seconds: int = WAIT_SECONDS,
    window_size: int = WINDOW_SIZE,
    order_size: int = ORDER_SIZE,
) -> StreamJob:
    """Run the chunk rule in event-time order, with an allowed lateness of `wait_seconds`.

    Lateness is measured against each symbol's maximum timestamp so far. Unlike a Spark watermark,
    this makes the result independent of micro-batch boundaries. A tick more than `wait_seconds`
    behind that maximum on arrival goes to `too_late`. Any other tick is buffered until the maximum
    is at least `wait_seconds` past it.
    """
    rule = TrendRule(window_size, order_size)
    if wait_seconds < 1:
        raise ValueError(f"the wait must be positive, not {wait_seconds}")
    orders = AppendTable(spark, f"{output}/results", f"{BUY_SCHEMA}, ts TIMESTAMP_NTZ")
    too_late = AppendTable(spark, f"{output}/too_late", PRICE_TICKS.schema)

    def process_batch(increment: Increment, ticks: DataFrame) -> None:
        # The tick with a symbol's max timestamp is always still buffered, so the max needs no
        # separate state.
        arrivals = sequence_by_symbol(
            increment.with_carried("waiting", ticks, ticks.select("symbol")), "ts"
        )
        max_ts_aggs = {
            "on_arrival": max_aggregate("ts"),
            "now": max_aggregate("ts").of_whole_key(),
        }
        with_max_ts = increment.cache(running(arrivals, max_ts_aggs))
        release_ts = col("ts") + seconds_interval(wait_seconds)
        is_late = release_ts < col("on_arrival")
        is_released = release_ts <= col("now")
        increment.append(too_late, with_max_ts.filter(is_late))
        increment.carry("waiting", with_max_ts.filter(~is_released).drop(*max_ts_aggs))

        released = with_max_ts.filter(is_released & ~is_late).drop(*max_ts_aggs)
        by_event_time = arrivals.derive(released, order=["ts", "seq"])
        frame = resume_frame(increment, "released", by_event_time, rule.reach)
        signals = find_rising_batches(frame, window_size, "price")
        increment.append(orders, signals.withColumn("amount", lit(order_size)))

    stream = PRICE_TICKS.stream(spark, ticks).filter(
        is_valid_tick() & col("ts").isNotNull()
    )
    return StreamJob({"ticks": stream}, output, process_batch, orders)


def _compute_batch_outcomes(frame: WindowContext, size: int) -> DataFrame:
    """Return ticks that trigger a signal or settle the previous batch's signal as a win or loss."""
    frame = frame.with_recent(size, _prices="price")
    is_rising = strict_sum("_prices", size) / size > oldest("_prices")
    frame = frame.with_columns({"signals": (col(POSITION) % size == 0) & is_rising})
    df = frame.emit(
        {"settles": frame.lag("signals", size), "entry": frame.lag("price", size)}
    )
    settles_signal = col("settles").eqNullSafe(True)
    return df.filter(col("signals") | settles_signal).select(
        *TICK_FIELDS,
        "signals",
        settles_signal.cast("long").alias("settled"),
        (settles_signal & (col("price") > col("entry"))).cast("long").alias("wins"),
    )


def confidence_job(
    spark: SparkSession, ticks: str, output: str, window_size: int = WINDOW_SIZE
) -> StreamJob:
    """Score each signal with the Laplace-smoothed win rate of its symbol's earlier signals.

    A signal wins if the price is higher when the next batch closes.
    """
    validate_window_size(window_size, minimum=2)
    schema = f"{PRICE_SCHEMA}, settled BIGINT, wins BIGINT, confidence DOUBLE"
    table = AppendTable(spark, f"{output}/results", schema)

    def process_batch(increment: Increment, ticks: DataFrame) -> None:
        frame = resume_frame(
            increment, "ticks", sequence_by_symbol(ticks), 2 * window_size - 1
        )
        outcomes = _compute_batch_outcomes(frame, window_size)
        scored = resume_running_totals(
            increment, "record", outcomes, "symbol", "seq", ["settled", "wins"]
        )
        confidence = (col("wins") + 1) / (col("settled") + 2)
        increment.append(
            table, scored.filter(col("signals")).withColumn("confidence", confidence)
        )

    return StreamJob(
        {"ticks": read_price_stream(spark, ticks).filter(is_valid_tick())},
        output,
        process_batch,
        table,
    )


def stream_trend_signal_chunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the chunk rule on the price stream and return its orders."""
    return drain_stored(spark, data_dir, chunk_orders_job, PRICE_TICKS)


def stream_trend_signal_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the join rule on the price stream and return its orders."""
    return drain_stored(spark, data_dir, join_orders_job, PRICE_TICKS)


def stream_trend_signal_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pattern rule on the price stream and return its orders."""
    return drain_stored(spark, data_dir, pattern_orders_job, PRICE_TICKS).drop("topic")


def stream_reordered_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunk rule's orders using event time and five minutes of allowed lateness."""
    return drain_stored(spark, data_dir, reordered_orders_job, PRICE_TICKS)


def stream_signal_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each signal in the price stream with its symbol's win rate at that point."""
    return drain_stored(spark, data_dir, confidence_job, PRICE_TICKS)


def stream_warm_start_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sliding-window rule's orders, backfilling the first half and streaming the rest."""
    ticks = PRICE_TICKS.path_in(data_dir)
    handover_seq, _ = compute_seq_boundaries([PRICE_TICKS.read(spark, ticks)], 2)

    def create_job(spark: SparkSession, feed_path: str, output: str) -> StreamJob:
        return warm_start_job(spark, ticks, feed_path, output, handover_seq)

    return drain_stored(spark, data_dir, create_job, PRICE_TICKS)


def incremental_trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chunk rule's orders after processing the ticks in three incremental loads."""
    output = new_scratch_path(spark, "loads")
    for up_to_seq in compute_seq_boundaries(
        [PRICE_TICKS.load(spark, data_dir)], SCHEDULED_LOADS
    ):
        orders = load_new_ticks(spark, PRICE_TICKS.path_in(data_dir), output, up_to_seq)
    return orders
