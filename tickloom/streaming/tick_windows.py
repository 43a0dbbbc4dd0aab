"""Count-based windows and pattern matches on the price stream, appended as they complete."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.sequences import WindowContext
from tickloom.operators.windows import validate_window_size
from tickloom.plans.price_patterns import STEP_NAMES, tick_matches
from tickloom.plans.tick_windows import (
    SLIDING_SIZE,
    get_evicted_ticks,
    get_recent_ticks,
    build_tick_batches,
)
from tickloom.plans.ticks import TICK_FIELDS, sequence_by_symbol, has_symbol
from tickloom.plans.trend_rule import WINDOW_SIZE
from tickloom.sources.tables import PRICE_TICKS
from tickloom.storage.tables import AppendTable
from tickloom.streaming.increments import Increment, StepFunction
from tickloom.streaming.job import StreamJob, drain_stored
from tickloom.streaming.state import resume_frame

WINDOW_ITEMS_SCHEMA = "items ARRAY<STRUCT<seq: BIGINT, price: DOUBLE>>"

WindowRule = Callable[[WindowContext], DataFrame]


def read_price_stream(spark: SparkSession, path: str) -> DataFrame:
    return PRICE_TICKS.stream(spark, path).select(*TICK_FIELDS)


def make_window_step(
    table: AppendTable, lookback: int, rule: WindowRule
) -> StepFunction:
    """Build a step that appends the results of `rule`, retaining `lookback` ticks per symbol."""

    def process_batch(increment: Increment, ticks: DataFrame) -> None:
        increment.append(
            table,
            rule(resume_frame(increment, "ticks", sequence_by_symbol(ticks), lookback)),
        )

    return process_batch


def create_window_job(
    ticks: DataFrame, output: str, schema: str, lookback: int, rule: WindowRule
) -> StreamJob:
    """Run a batch window rule on a price stream, appending to `results` under `output`."""
    table = AppendTable(ticks.sparkSession, f"{output}/results", schema)
    return StreamJob(
        {"ticks": ticks}, output, make_window_step(table, lookback, rule), table
    )


def batches_job(
    spark: SparkSession, ticks: str, output: str, window_size: int = WINDOW_SIZE
) -> StreamJob:
    """Emit each tumbling window of a symbol's ticks, with its mean price, once it is full."""
    validate_window_size(window_size)
    schema = f"seq BIGINT, symbol STRING, batch_no BIGINT, {WINDOW_ITEMS_SCHEMA}, mean_price DOUBLE"
    stream = read_price_stream(spark, ticks)
    lookback = window_size - 1
    return create_window_job(
        stream,
        output,
        schema,
        lookback,
        lambda frame: build_tick_batches(frame, window_size),
    )


def sliding_window_job(
    spark: SparkSession, ticks: str, output: str, window_size: int = SLIDING_SIZE
) -> StreamJob:
    """Emit each tick's row number within its symbol and the sliding window ending at that tick."""
    validate_window_size(window_size)
    schema = f"seq BIGINT, symbol STRING, tick_no BIGINT, {WINDOW_ITEMS_SCHEMA}"
    stream = read_price_stream(spark, ticks)
    lookback = window_size - 1
    return create_window_job(
        stream,
        output,
        schema,
        lookback,
        lambda frame: get_recent_ticks(frame, window_size),
    )


def evictions_job(
    spark: SparkSession, ticks: str, output: str, window_size: int = SLIDING_SIZE
) -> StreamJob:
    """Emit each tick when it is evicted from its symbol's sliding window."""
    validate_window_size(window_size)
    schema = "seq BIGINT, symbol STRING, evicted_seq BIGINT, price DOUBLE"
    stream = read_price_stream(spark, ticks)
    lookback = window_size
    return create_window_job(
        stream,
        output,
        schema,
        lookback,
        lambda frame: get_evicted_ticks(frame, window_size),
    )


def matches_job(spark: SparkSession, ticks: str, output: str) -> StreamJob:
    """Emit each sequence of four consecutive ticks for a symbol when the fourth arrives."""
    step_fields = ", ".join(
        f"{step}_seq BIGINT, {step}_price DOUBLE" for step in STEP_NAMES
    )
    stream = read_price_stream(spark, ticks).filter(has_symbol())
    return create_window_job(
        stream,
        output,
        f"symbol STRING, {step_fields}",
        len(STEP_NAMES) - 1,
        tick_matches,
    )


def stream_count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price stream's complete four-tick tumbling windows."""
    return drain_stored(spark, data_dir, batches_job, PRICE_TICKS)


def stream_sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three-tick sliding window ending at each tick of the price stream."""
    return drain_stored(spark, data_dir, sliding_window_job, PRICE_TICKS)


def stream_evicted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price stream lagged by three ticks per symbol."""
    return drain_stored(spark, data_dir, evictions_job, PRICE_TICKS)


def stream_match_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price stream's complete four-step pattern matches."""
    return drain_stored(spark, data_dir, matches_job, PRICE_TICKS)
