"""Idempotent batch jobs that update existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from tickloom.operators.latest import upsert_latest
from tickloom.operators.sequences import KeyedSequences
from tickloom.operators.trends import find_rising_batches
from tickloom.plans.ticks import TICK_FIELDS, sequence_by_symbol, is_valid_tick
from tickloom.plans.trend_rule import WINDOW_SIZE
from tickloom.sources.tables import PRICE_SCHEMA, PRICE_TICKS, STORED_PRICES
from tickloom.storage.scratch import new_scratch_path
from tickloom.storage.tables import SnapshotTable


def upsert_prices(
    spark: SparkSession, ticks: str, initial: str, output: str
) -> DataFrame:
    """Upsert valid ticks into a latest-price table, seeding it from `initial` on the first run."""
    table = SnapshotTable(spark, output, STORED_PRICES.schema)
    existing_df = (
        table.read()
        if table.current()
        else table.write(STORED_PRICES.read(spark, initial))
    )
    updates_df = PRICE_TICKS.read(spark, ticks).filter(is_valid_tick())
    return table.write(upsert_latest(existing_df, updates_df, "symbol", "seq"))


def diff_signals(original: DataFrame, restated: DataFrame) -> DataFrame:
    """Return the signals present in only one input, labeled as withdrawn or added."""
    old = original.select("seq", struct("symbol", "price").alias("old"))
    new = restated.select("seq", struct("symbol", "price").alias("new"))
    return (
        old.join(new, "seq", "full")
        .filter(col("old").isNull() | col("new").isNull())
        .withColumn("signal", coalesce("old", "new"))
        .withColumn(
            "correction", when(col("new").isNull(), "withdrawn").otherwise("added")
        )
        .select("seq", "signal.*", "correction")
    )


def apply_corrections(signals: DataFrame, corrections: DataFrame) -> DataFrame:
    """Remove withdrawn signals and insert added ones. This operation is idempotent."""
    added = corrections.filter(col("correction") == "added").select(*TICK_FIELDS)
    return signals.join(corrections, "seq", "left_anti").unionByName(added)


def restate_signals(
    spark: SparkSession, ticks: str, output: str, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Write signals computed in arrival order, then restate them in event-time order."""
    by_arrival = sequence_by_symbol(
        PRICE_TICKS.read(spark, ticks).filter(is_valid_tick()), "ts"
    )
    timestamped_df = by_arrival.rows.filter(col("ts").isNotNull())
    by_event_time = KeyedSequences.of(
        timestamped_df, "symbol", ["ts", "seq"], by_arrival.segments.if_uncut()
    )

    signals_table = SnapshotTable(spark, f"{output}/signals", PRICE_SCHEMA)
    original = signals_table.write(
        find_rising_batches(by_arrival, window_size, "price")
    )
    corrections_table = SnapshotTable(
        spark, f"{output}/corrections", f"{PRICE_SCHEMA}, correction STRING"
    )
    restated = find_rising_batches(by_event_time, window_size, "price")
    corrections = corrections_table.write(diff_signals(original, restated))
    signals_table.write(apply_corrections(original, corrections))
    return corrections


def latest_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ticks into the stored prices and return the result with each symbol's outcome."""
    input_paths = PRICE_TICKS.path_in(data_dir), STORED_PRICES.path_in(data_dir)
    merged_df = upsert_prices(spark, *input_paths, new_scratch_path(spark, "prices"))
    stored_df = STORED_PRICES.load(spark, data_dir).select(
        "symbol", col("seq").alias("stored_seq")
    )
    outcome = (
        when(col("stored_seq").isNull(), "inserted")
        .when(col("seq") > col("stored_seq"), "updated")
        .otherwise("kept")
    )
    return merged_df.join(stored_df, "symbol", "left").select(
        *merged_df.columns, outcome.alias("outcome")
    )


def late_tick_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrections for signals that late-arriving ticks wrongly triggered or suppressed."""
    return restate_signals(
        spark, PRICE_TICKS.path_in(data_dir), new_scratch_path(spark, "restated")
    )
