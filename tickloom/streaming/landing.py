"""Streaming jobs that ingest the raw feeds into tables. Rows may arrive out of order."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    unix_date,
    xxhash64,
)

from tickloom.functions.times import truncate_to_hour
from tickloom.operators.frequent import get_frequent_keys, update_counters
from tickloom.operators.latest import get_latest_rows, upsert_latest
from tickloom.plans.ticks import has_symbol, is_valid_tick
from tickloom.sources.event_types import EventTypeRegistry, TypedTables
from tickloom.sources.tables import BUS_MESSAGES, EVENT_FIELDS, PRICE_TICKS
from tickloom.storage.folders import HadoopPath
from tickloom.storage.tables import AppendTable, SnapshotTable, UpsertTable
from tickloom.streaming.increments import Increment
from tickloom.streaming.job import StreamJob, drain_stored

HOT_SYMBOL_THRESHOLD = 0.002
NUM_SYMBOL_BUCKETS = 32

BAR_SCHEMA = (
    "symbol STRING, bar_start TIMESTAMP_NTZ, open_price DOUBLE, high_price DOUBLE, "
    "low_price DOUBLE, close_price DOUBLE, mean_price DOUBLE, tick_count BIGINT"
)
_TICK_ORDER_TYPE = "STRUCT<ts: TIMESTAMP_NTZ, seq: BIGINT>"


def ingest_job(spark: SparkSession, ticks: str, output: str) -> StreamJob:
    """Ingest an at-least-once price feed exactly once into a table partitioned by trade date.

    The job's arrival log detects duplicates however late they are, so the table is never read.
    """
    schema = f"{PRICE_TICKS.schema}, trade_date DATE"
    table = AppendTable(spark, f"{output}/results", schema, partition_by=["trade_date"])

    def process_batch(increment: Increment, ticks: DataFrame) -> None:
        increment.append(
            table, ticks.distinct().withColumn("trade_date", col("ts").cast("date"))
        )

    inputs = {"ticks": PRICE_TICKS.stream(spark, ticks)}
    return StreamJob(inputs, output, process_batch, table, order_key=None)


def registered_types_job(
    spark: SparkSession, messages: str, fields: str, output: str
) -> StreamJob:
    """Append each distinct message to the table for its registered event type, or to `rejects`.

    Event types with a field of unknown type are treated as undeclared and reported in
    `unusable_fields`.
    """
    registry = EventTypeRegistry.read(spark, fields)
    registry.report_unusable(spark, f"{output}/unusable_fields")
    tables = TypedTables(AppendTable, spark, output, registry)

    def process_batch(increment: Increment, messages: DataFrame) -> None:
        for table, df in tables.divide(increment.cache(tables.decode(messages))):
            increment.append(table, df)

    inputs = {"messages": BUS_MESSAGES.stream(spark, messages)}
    return StreamJob(inputs, output, process_batch, tables, order_key=None)


def latest_ticks_job(
    spark: SparkSession, ticks: str, output: str, buckets: int = NUM_SYMBOL_BUCKETS
) -> StreamJob:
    """Upsert the latest tick per symbol. Stale and duplicate ticks have no effect.

    Symbols are hashed into `buckets`, and only buckets that receive a tick are rewritten.
    """
    schema = "symbol STRING, seq BIGINT, price DOUBLE, ts TIMESTAMP_NTZ"
    table = UpsertTable(
        spark, f"{output}/results", schema, pmod(xxhash64("symbol"), buckets)
    )
    layout_file = HadoopPath(spark, table.path) / "_layout.json"
    if layout_file.read_or_write_json({"buckets": buckets}) != {"buckets": buckets}:
        raise ValueError(
            f"the table was started with other settings: {layout_file.read_json()}"
        )

    def process_batch(increment: Increment, ticks: DataFrame) -> None:
        merge = partial(upsert_latest, key="symbol", order="seq")
        increment.upsert(table, get_latest_rows(ticks, "symbol", "seq"), merge)

    inputs = {"ticks": PRICE_TICKS.stream(spark, ticks)}
    return StreamJob(
        inputs, output, process_batch, table, order_key=None, drop_repeats=False
    )


def merge_partial_bars(bars: DataFrame) -> DataFrame:
    """Merge partial bars into one per symbol and hour, ordering them by `opened` and `closed`."""
    return bars.groupBy("symbol", "bar_start").agg(
        min_by("open_price", "opened").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "closed").alias("close_price"),
        expr("sum(mean_price * tick_count) / sum(tick_count)").alias("mean_price"),
        F.sum("tick_count").alias("tick_count"),
        F.min("opened").alias("opened"),
        F.max("closed").alias("closed"),
    )


def hourly_bars_job(spark: SparkSession, ticks: str, output: str) -> StreamJob:
    """Upsert hourly OHLC bars per symbol. A late tick updates its bar, however old the bar is.

    The table is partitioned by day, and only partitions that receive a tick are rewritten.
    """
    schema = f"{BAR_SCHEMA}, opened {_TICK_ORDER_TYPE}, closed {_TICK_ORDER_TYPE}"
    epoch_day = unix_date(col("bar_start").cast("date"))
    table = UpsertTable(spark, f"{output}/results", schema, epoch_day)

    def process_batch(increment: Increment, ticks: DataFrame) -> None:
        price_columns = (
            "open_price",
            "high_price",
            "low_price",
            "close_price",
            "mean_price",
        )
        bars = ticks.distinct().select(
            "symbol",
            truncate_to_hour("ts").alias("bar_start"),
            *[col("price").alias(name) for name in price_columns],
            lit(1).alias("tick_count"),
            *[struct("ts", "seq").alias(name) for name in ("opened", "closed")],
        )
        increment.upsert(
            table,
            merge_partial_bars(bars),
            lambda old, new: merge_partial_bars(old.union(new)),
        )

    stream = PRICE_TICKS.stream(spark, ticks).filter(
        is_valid_tick() & col("ts").isNotNull()
    )
    return StreamJob({"ticks": stream}, output, process_batch, table, order_key=None)


def hot_symbols_job(
    spark: SparkSession, ticks: str, output: str, share: float = HOT_SYMBOL_THRESHOLD
) -> StreamJob:
    """Track heavy hitters: symbols that make up at least `share` of all rows, duplicates included.

    State is bounded at 4 / `share` counters regardless of symbol cardinality. There are no false
    negatives, and no symbol below three quarters of `share` is reported.
    """
    if not 0 < share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {share}")
    capacity = math.ceil(4 / share)
    state_name = f"counters-{capacity}"
    schema = "symbol STRING, estimated_rows BIGINT, total_rows BIGINT"
    table = SnapshotTable(spark, f"{output}/results", schema)

    def process_batch(increment: Increment, ticks: DataFrame) -> None:
        counters = update_counters(
            increment.carried(state_name), ticks, "symbol", capacity
        )
        increment.carry(state_name, counters)
        table.write(get_frequent_keys(counters, "symbol", share))

    inputs = {
        "ticks": PRICE_TICKS.stream(spark, ticks)
        .filter(has_symbol())
        .select("seq", "symbol")
    }
    return StreamJob(
        inputs, output, process_batch, table, order_key=None, drop_repeats=False
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the price stream and return the date-partitioned table."""
    return drain_stored(spark, data_dir, ingest_job, PRICE_TICKS)


def stream_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the price stream and return the latest tick per symbol."""
    return drain_stored(spark, data_dir, latest_ticks_job, PRICE_TICKS)


def stream_approx_hot_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price stream's most frequent symbols with approximate row counts."""
    return drain_stored(spark, data_dir, hot_symbols_job, PRICE_TICKS)


def stream_time_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the price stream and return hourly OHLC and mean prices per symbol."""
    return drain_stored(spark, data_dir, hourly_bars_job, PRICE_TICKS).drop(
        "opened", "closed"
    )


def stream_registered_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed message's fields, decoded by registered type, or its reject reason."""
    fields = EVENT_FIELDS.path_in(data_dir)
    return drain_stored(
        spark, data_dir, registered_types_job, BUS_MESSAGES, fields=fields
    )
