"""Individual steps of the trend rule, for debugging why it did or did not place an order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnan, lit, size, try_divide

from tickloom.functions.arrays import array_mean, array_sum, array_last, oldest
from tickloom.functions.numbers import exceeds
from tickloom.operators.conform import conform_to_schema
from tickloom.operators.trends import compute_batch_trends, find_rising_batches
from tickloom.operators.windows import batches
from tickloom.plans.module import RuleModule
from tickloom.plans.price_patterns import STEP_NAMES, tick_matches
from tickloom.plans.ticks import load_all_ticks, is_valid_tick, load_ticks_with_symbol
from tickloom.plans.trend_rule import (
    ORDER_SIZE,
    WINDOW_SIZE,
    TrendRule,
    compute_batch_averages,
)
from tickloom.sources.tables import BUY_SCHEMA, PRICE_TICKS


def select_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debug feed: every raw tick, including duplicates."""
    return PRICE_TICKS.load(spark, data_dir)


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw ticks that have a symbol and a finite, positive price."""
    return PRICE_TICKS.load(spark, data_dir).filter(is_valid_tick())


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order each tick would place if it triggered the rule, with duplicates removed."""
    return TrendRule().orders_at(PRICE_TICKS.load(spark, data_dir)).distinct()


def derive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's batch count and latest average, via a SQL rule on the Averages stream."""
    module = RuleModule()
    module.derive(
        "Averages", compute_batch_averages(load_all_ticks(spark, data_dir), WINDOW_SIZE)
    )
    return module.sql("""
        SELECT symbol, count(*) AS batches, max(seq) AS seq, max_by(price, seq) AS price
        FROM {Averages} GROUP BY symbol
        """)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform raw rule matches to the Buy schema, dropping extra columns and upcasting the amount."""
    matches = find_rising_batches(
        load_ticks_with_symbol(spark, data_dir), WINDOW_SIZE, "price"
    )
    return conform_to_schema(matches.withColumn("amount", lit(ORDER_SIZE)), BUY_SCHEMA)


def scalar_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price sum and threshold compared for each pattern match, and their ratio."""
    a, b, c, d = (col(f"{step}_price") for step in STEP_NAMES)
    price_sum = a + b + c + d
    threshold = len(STEP_NAMES) * a
    return tick_matches(load_ticks_with_symbol(spark, data_dir)).select(
        col("d_seq").alias("seq"),
        "symbol",
        price_sum.alias("price_sum"),
        threshold.alias("threshold"),
        try_divide(price_sum, threshold).alias("strength"),
    )


def scalar_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag if each batch's mean equals or exceeds its first price, and if a rising batch closes higher."""
    closes_higher = exceeds("price", "oldest").eqNullSafe(True)
    return compute_batch_trends(
        load_all_ticks(spark, data_dir), WINDOW_SIZE, "price"
    ).select(
        "seq",
        "symbol",
        ((col("mean") == col("oldest")) & ~isnan("mean"))
        .eqNullSafe(True)
        .alias("tied"),
        "rising",
        (col("rising") & closes_higher).alias("confirmed"),
    )


def _load_price_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return batches(
        load_all_ticks(spark, data_dir), WINDOW_SIZE, keep_short=True, prices="price"
    )


def array_sum_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum and mean of every chunk, including incomplete chunks."""
    return _load_price_chunks(spark, data_dir).select(
        "seq",
        "symbol",
        array_sum("prices").alias("price_sum"),
        array_mean("prices").alias("mean_price"),
    )


def array_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, first price and last price of each symbol's incomplete chunk."""
    chunks = _load_price_chunks(spark, data_dir)
    return chunks.filter(size("prices") < WINDOW_SIZE).select(
        "seq",
        "symbol",
        size("prices").alias("item_count"),
        oldest("prices").alias("first_price"),
        array_last("prices").alias("last_price"),
    )
