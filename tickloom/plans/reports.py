"""Summary reports on price trends and feed data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
    xxhash64,
)

from tickloom.functions.arrays import oldest, strict_sum
from tickloom.functions.numbers import is_finite_positive
from tickloom.functions.times import truncate_to_day, truncate_to_hour, to_microseconds
from tickloom.operators.conform import union_all
from tickloom.operators.running import max_aggregate, running
from tickloom.operators.sequences import OrderedRows
from tickloom.operators.trends import compute_batch_trends, find_rising_batches
from tickloom.operators.windows import sliding
from tickloom.plans.ticks import sequence_by_symbol, load_valid_ticks
from tickloom.plans.trend_rule import WINDOW_SIZE
from tickloom.sources.tables import PRICE_TICKS

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The rank error of an approximate quantile is at most the value count divided by this accuracy.
QUANTILE_ACCURACY = 2000
# 2^14 HyperLogLog registers give a standard error below 1%.
SKETCH_BITS = 14


def rank_daily_leaders(
    prices: OrderedRows, size: int = WINDOW_SIZE, top_n: int = 10, min_batches: int = 5
) -> DataFrame:
    """Return the `top_n` symbols per date, ranked by their fraction of rising batches.

    A batch is assigned to the date of its closing tick. Spark applies the rank limit before the
    shuffle by date, so only each partition's top rows are shuffled.
    """
    rank_window = Window.partitionBy("trade_date").orderBy(
        desc("signal_share"), desc("batches"), "symbol"
    )
    return (
        compute_batch_trends(prices, size, "price")
        .filter(col("ts").isNotNull())
        .groupBy(col("ts").cast("date").alias("trade_date"), "symbol")
        .agg(count("*").alias("batches"), count_if("rising").alias("signals"))
        .filter((col("batches") >= min_batches) & (col("signals") > 0))
        .withColumn("signal_share", col("signals") / col("batches"))
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= top_n)
        .select("trade_date", "rank_no", "symbol", "batches", "signals", "signal_share")
    )


def estimate_strength_quantiles(
    prices: OrderedRows, size: int = WINDOW_SIZE
) -> DataFrame:
    """Estimate per-symbol quantiles of a sliding window's mean divided by its oldest price."""
    strength = strict_sum("prices", size) / size / oldest("prices")
    estimates = percentile_approx(strength, list(QUANTILES.values()), QUANTILE_ACCURACY)
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    per_symbol = sliding(prices, size, prices="price").groupBy("symbol")
    return per_symbol.agg(count("*").alias("window_count"), *quantile_cols)


def estimate_signal_breadth(signals: DataFrame) -> DataFrame:
    """Count signals and estimate their distinct symbols per hour, per day and overall.

    Only the hourly HyperLogLog sketches are built from the signals; coarser grains merge them.
    """
    # Hash the symbol first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("symbol"), SKETCH_BITS)
    distinct_estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    hourly_sketches = (
        signals.filter(col("ts").isNotNull())
        .groupBy(truncate_to_hour("ts").alias("hour"))
        .agg(count("*").alias("n"), sketch.alias("sketch"))
    )
    period_starts = {
        "hour": col("hour"),
        "day": truncate_to_day("hour"),
        "all": lit(None),
    }
    periods = [
        struct(
            lit(grain).alias("grain"), start.cast("timestamp_ntz").alias("period_start")
        )
        for grain, start in period_starts.items()
    ]
    default_total_row = signals.sparkSession.sql("SELECT 'all' AS grain, 0L AS n")
    sketches_by_grain = hourly_sketches.select(inline(array(*periods)), "n", "sketch")
    return (
        union_all([sketches_by_grain, default_total_row])
        .groupBy("grain", "period_start")
        .agg(F.sum("n").alias("signals"), distinct_estimate.alias("symbols"))
    )


def compute_feed_quality(ticks: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Count each symbol's duplicates, invalid prices, null timestamps, and late and pending ticks.

    A tick is late if an earlier arrival for its symbol has a later timestamp. It is pending if it
    belongs to the incomplete final batch.
    """
    ticks_with_max_ts = running(
        sequence_by_symbol(ticks, "ts"), {"clock": max_aggregate("ts")}
    )
    max_lateness = to_microseconds(F.max(col("clock") - col("ts")))
    quality_metrics = {
        "null_prices": count_if(col("price").isNull()),
        "bad_prices": count_if(~is_finite_positive("price")),
        "null_times": count_if(col("ts").isNull()),
        "late_ticks": count_if(col("ts") < col("clock")),
        "max_late_micros": coalesce(max_lateness, lit(0)),
    }
    deduplicated_stats = ticks_with_max_ts.groupBy("symbol").agg(
        count("*").alias("ticks"),
        *[metric.alias(name) for name, metric in quality_metrics.items()],
    )
    raw_counts = ticks.groupBy(col("symbol").alias("sent")).agg(
        count("*").alias("deliveries")
    )
    return deduplicated_stats.join(
        raw_counts, col("symbol").eqNullSafe(col("sent"))
    ).select(
        "symbol",
        "ticks",
        (col("deliveries") - col("ticks")).alias("repeats"),
        *quality_metrics,
        (col("ticks") % size).alias("pending_ticks"),
    )


def top_trending_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten symbols by fraction of rising batches."""
    return rank_daily_leaders(load_valid_ticks(spark, data_dir, "ts"))


def approx_trend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's trend strength quantiles, for choosing a threshold for the rule."""
    return estimate_strength_quantiles(load_valid_ticks(spark, data_dir))


def approx_signalling_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols with a signal per hour, per day and overall."""
    return estimate_signal_breadth(
        find_rising_batches(
            load_valid_ticks(spark, data_dir, "ts"), WINDOW_SIZE, "price"
        )
    )


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data quality issues in each symbol's ticks that would affect the rules."""
    return compute_feed_quality(PRICE_TICKS.load(spark, data_dir))
