"""Streaming jobs for user-defined rules and callbacks, including rule changes between runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickloom.functions.columns import as_names
from tickloom.operators.conform import empty_dataframe, union_all
from tickloom.operators.sequences import WindowContext, KeyedSequences
from tickloom.operators.user_code import ChunkRule
from tickloom.operators.windows import validate_window_size
from tickloom.plans.delivery import format_order_messages
from tickloom.plans.module import RuleModule
from tickloom.plans.price_patterns import DRAWDOWN_RULE
from tickloom.plans.ticks import (
    sequence_by_symbol,
    has_finite_price,
    has_symbol,
    is_valid_tick,
    compute_seq_boundaries,
)
from tickloom.plans.trend_rule import (
    BATCH_CLOSE_STREAMS,
    ORDER_SIZE,
    WINDOW_SIZE,
    TrendRule,
)
from tickloom.plans.user_rules import (
    MODULE_STREAMS,
    SLOW_TREND_RULES,
    NamedStream,
    UserRule,
    validate_rules,
    build_trading_module,
    union_published_topics,
)
from tickloom.sinks.topics import topic_table
from tickloom.sources.tables import BUY_SCHEMA, PRICE_TICKS
from tickloom.storage.folders import safe_folder_name
from tickloom.storage.scratch import new_scratch_path
from tickloom.storage.tables import INCREMENT_COLUMN, AppendTable
from tickloom.streaming.increments import Increment
from tickloom.streaming.job import StreamJob, drain_stored
from tickloom.streaming.state import resume_frame, resume_asof_input
from tickloom.streaming.tick_windows import read_price_stream, create_window_job

ORDER_MESSAGE_SCHEMA = "seq BIGINT, symbol STRING, message STRING"

# Callback that receives a batch of order messages and the batch number.
Consumer = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class _ResumedStream(NamedStream):
    """A rule's view of a stream, with window and as-of join state persisted across increments."""

    increment: Increment
    state_names: Iterator[str]

    def frame(self, before: int = 0, after: int = 0) -> WindowContext:
        resumed = resume_frame(
            self.increment, next(self.state_names), self.events, before
        )
        return resumed.frame(before, after)

    def rows_for(self, triggers: DataFrame) -> DataFrame:
        state_name = next(self.state_names)
        return resume_asof_input(
            self.increment, state_name, self.rows, triggers, "symbol", "seq"
        )


def resume_module(
    increment: Increment, ticks: DataFrame, trend: TrendRule, rules: Sequence[UserRule]
) -> RuleModule:
    """Build the trading module and its user rules over the new ticks, resuming from saved state."""

    def open_stream(rule: UserRule, name: str, events: KeyedSequences) -> NamedStream:
        # A rule makes the same calls in every increment, so the call index is a stable state name.
        state_names = (
            f"{safe_folder_name(rule.name)}+{safe_folder_name(name)}+{index}"
            for index in count()
        )
        return _ResumedStream(events, increment, state_names)

    input_streams = {
        name
        for rule in rules
        for name in as_names(rule.reads)
        if name in MODULE_STREAMS
    }
    cache_filter = (
        trend.closing_part if input_streams.issubset(BATCH_CLOSE_STREAMS) else None
    )
    prices = resume_frame(
        increment, "ticks", sequence_by_symbol(ticks), trend.reach, part=cache_filter
    )
    return build_trading_module(
        prices,
        trend,
        rules,
        open_stream,
        prices.cached.emit() if cache_filter else None,
    )


def user_rules_job(
    spark: SparkSession,
    ticks: str,
    output: str,
    rules: Sequence[UserRule],
    trend: TrendRule = TrendRule(),
) -> StreamJob:
    """Run user-defined rules alongside the trading module and append published events by topic."""
    validate_rules(rules)
    topics = topic_table(AppendTable, spark, f"{output}/topics", BUY_SCHEMA)

    def process_batch(increment: Increment, ticks: DataFrame) -> None:
        increment.append(
            topics,
            union_published_topics(resume_module(increment, ticks, trend, rules)),
        )

    stream = read_price_stream(spark, ticks).filter(has_finite_price())
    return StreamJob({"ticks": stream}, output, process_batch, topics)


def chunk_rule_job(
    spark: SparkSession, ticks: str, output: str, rule: ChunkRule
) -> StreamJob:
    """Apply a user-defined predicate and mapper to each chunk of a symbol's prices as it closes."""
    stream = read_price_stream(spark, ticks).filter(is_valid_tick())
    return create_window_job(stream, output, rule.schema, rule.size - 1, rule.apply)


def named_rules_job(
    spark: SparkSession,
    ticks: str,
    output: str,
    window_sizes: Mapping[str, int],
    order_size: int = ORDER_SIZE,
) -> StreamJob:
    """Run a chunk rule for each name and window size. The rules may change between runs.

    An unchanged rule keeps its open windows. A new or resized rule starts with empty state at the
    next tick, and a removed rule's state is dropped.
    """
    for size in window_sizes.values():
        validate_window_size(size, minimum=2)
    table = AppendTable(spark, f"{output}/results", f"rule_name STRING, {BUY_SCHEMA}")

    def process_batch(increment: Increment, ticks: DataFrame) -> None:
        prices = sequence_by_symbol(ticks)
        order_dfs = [empty_dataframe(spark, table.schema)]
        for name, size in increment.pinned("rules", dict(window_sizes)).items():
            rule = TrendRule(size, order_size)
            frame = resume_frame(
                increment, safe_folder_name(name), prices, rule.reach, may_be_new=True
            )
            order_dfs.append(
                rule.chunk_orders(frame).withColumn("rule_name", lit(name))
            )
        increment.append(table, union_all(order_dfs))

    stream = read_price_stream(spark, ticks).filter(has_finite_price())
    return StreamJob({"ticks": stream}, output, process_batch, table)


def print_lines(lines: DataFrame, number: int) -> None:
    """Print each message with its batch number, fetching one partition at a time."""
    for (message,) in lines.orderBy("seq").select("message").toLocalIterator():
        print(f"[{number}] {message}")


def order_callback_job(
    spark: SparkSession,
    ticks: str,
    output: str,
    consumer: Consumer = print_lines,
    window_size: int = WINDOW_SIZE,
    order_size: int = ORDER_SIZE,
) -> StreamJob:
    """Deliver order messages to `consumer` in numbered batches, printing them by default.

    Messages are passed as a DataFrame, so a batch can be any size. If the consumer raises, the job
    fails with that error, and a restart redelivers the same messages with the same batch number.
    """
    rule = TrendRule(window_size, order_size)

    def process_batch(increment: Increment, ticks: DataFrame) -> None:
        orders = rule.chunk_orders(
            resume_frame(increment, "ticks", sequence_by_symbol(ticks), rule.reach)
        )
        consumer(format_order_messages(orders), increment.number)

    return StreamJob(
        {"ticks": read_price_stream(spark, ticks).filter(has_symbol())},
        output,
        process_batch,
        None,
    )


def stream_user_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buy orders, declines in a slower trend, and orders above that trend, by topic."""
    return drain_stored(
        spark, data_dir, user_rules_job, PRICE_TICKS, rules=SLOW_TREND_RULES
    )


def stream_apply_to_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price stream's 16-tick chunks with a drawdown of more than 1%."""
    return drain_stored(
        spark, data_dir, chunk_rule_job, PRICE_TICKS, rule=DRAWDOWN_RULE
    )


def stream_rule_rollout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders from a job that replaces one of its two rules halfway through the stream."""
    ticks = PRICE_TICKS.path_in(data_dir)
    output = new_scratch_path(spark, "stream")
    cutover_seq, _ = compute_seq_boundaries([PRICE_TICKS.read(spark, ticks)], 2)
    named_rules_job(spark, ticks, output, {"kept": 4, "retired": 8}).drain(
        up_to_seq=cutover_seq
    )
    return named_rules_job(spark, ticks, output, {"kept": 4, "added": 6}).drain()


def stream_order_callbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order messages that a consumer receives, each with its batch number."""
    received_table = AppendTable(
        spark, new_scratch_path(spark, "received"), ORDER_MESSAGE_SCHEMA
    )
    drain_stored(
        spark, data_dir, order_callback_job, PRICE_TICKS, consumer=received_table.append
    )
    return received_table.read_increments().withColumnRenamed(
        INCREMENT_COLUMN, "delivery_no"
    )
