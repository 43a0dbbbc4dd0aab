"""Rolling statistics over each symbol's valid prices, and the alerts derived from them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tickloom.functions.arrays import strict_sum
from tickloom.operators.conform import union_all
from tickloom.operators.recurrences import ExponentialAverages, scan
from tickloom.operators.sequences import POSITION, OrderedRows, KeyedSequences
from tickloom.operators.trends import compute_batch_trends
from tickloom.operators.windows import validate_window_size, sliding, sliding_stats
from tickloom.plans.ticks import TICK_FIELDS, load_valid_ticks
from tickloom.plans.trend_rule import ORDER_SIZE, WINDOW_SIZE
from tickloom.storage.scratch import materialize

LONG_WINDOW = 1000
SMOOTHING_WEIGHTS = {"fast_average": 0.4, "slow_average": 0.002}
# Tolerance that keeps floating-point error from being detected as a crossover.
CROSSING_MARGIN = 1.000000001
# Maximum number of events that the cascade collects into one array.
CASCADE_BLOCK = 4096


def compute_exponential_averages(
    prices: KeyedSequences, weights: Mapping[str, float]
) -> DataFrame:
    """Add one per-symbol exponential moving average column for each smoothing weight."""
    schema = ", ".join(f"{name} DOUBLE" for name in weights)
    return scan(prices, "price", ExponentialAverages(tuple(weights.values())), schema)


def detect_crossovers(
    prices: OrderedRows, fast: int = 4, slow: int = 16, order_size: int = ORDER_SIZE
) -> DataFrame:
    """Emit a Buy when the `fast`-tick moving average crosses above the `slow`-tick moving average,
    and a Sell when it crosses back."""
    validate_window_size(slow, minimum=fast + 1)
    window_sizes = {"fast_mean": fast, "slow_mean": slow}
    context = prices.frame(before=slow)
    context = context.with_recent(fast, fast_mean="price").with_recent(
        slow, slow_mean="price"
    )
    context = context.with_columns(
        {name: strict_sum(name, n) / n for name, n in window_sizes.items()}
    )
    context = context.with_columns(
        {"high": col("fast_mean") > col("slow_mean") * CROSSING_MARGIN}
    )
    return (
        context.emit({"was_high": context.lag("high")})
        .filter((col(POSITION) > slow) & (col("high") != col("was_high")))
        .withColumn("side", when(col("high"), "Buy").otherwise("Sell"))
        .withColumn("amount", lit(order_size).cast("long"))
        .select("seq", "symbol", "side", "price", "amount", *window_sizes)
    )


def detect_spikes(
    prices: OrderedRows, history: int = 15, factor: float = 2.0
) -> DataFrame:
    """Return ticks over `factor` times above or below the lower median of the prior `history` ticks."""
    median = sort_array(F.slice("prices", 1, history))[(history - 1) // 2]
    price = col("price")
    median_price = col("median_price")
    # A spike is at least as far from the window's min or max, which is cheaper to check than sorting.
    is_up = (price > array_min("prices") * factor) & (price > median_price * factor)
    is_down = (price < array_max("prices") / factor) & (price < median_price / factor)
    return (
        sliding(prices, history + 1, prices="price")
        .withColumn("median_price", median)
        .filter(is_up | is_down)
        .withColumn("direction", when(price > median_price, "up").otherwise("down"))
        .select(*TICK_FIELDS, "median_price", "direction")
    )


def cascade_batch_averages(
    prices: OrderedRows, size: int = WINDOW_SIZE, block: int = CASCADE_BLOCK
) -> DataFrame:
    """Compute batch averages recursively, each level from the previous one, until a level is empty.

    Each shuffle computes as many levels as fit into an array of `block` events.
    """
    validate_window_size(size, minimum=2)
    first_level = compute_batch_trends(prices, size, "price").select(
        lit(1).alias("level_no"),
        "seq",
        "symbol",
        col("mean").alias("price"),
        "rising",
        "batch_no",
    )
    parts, level_no = [materialize(first_level)], 1
    max_batches = parts[0].agg(F.max("batch_no") + 1).first()[0] or 0
    while max_batches >= size:
        depth = 1
        while size ** (depth + 1) <= min(block, max_batches):
            depth += 1
        part = _compute_next_levels(
            parts[-1].filter(col("level_no") == level_no), level_no, size, depth
        )
        level_no = level_no + depth
        max_batches = max_batches // size**depth
        parts.append(materialize(part) if max_batches >= size else part)
    return union_all(parts).drop("batch_no")


def _compute_next_levels(
    events: DataFrame, level_no: int, size: int, depth: int
) -> DataFrame:
    """Compute the `depth` levels above `events` within aligned blocks of size^depth events."""
    blocks = events.groupBy(
        "symbol", expr(f"batch_no div {size**depth}").alias("block_no")
    ).agg(sort_array(collect_list(struct("seq", "price"))).alias("up_0"))
    for offset in range(1, depth + 1):
        first_batch_no = col("block_no") * size ** (depth - offset)
        level = _average_batches(
            col(f"up_{offset - 1}"), size, level_no + offset, first_batch_no
        )
        blocks = blocks.withColumn(f"up_{offset}", level)
    return blocks.select(
        "symbol", inline(concat(*[f"up_{n}" for n in range(1, depth + 1)]))
    )


def _average_batches(
    events: Column, size: int, level_no: int, first_batch_no: Column
) -> Column:
    def average_batch(last_event: Column, batch_index: Column) -> Column:
        prices = F.slice(events, batch_index * size + 1, size)["price"]
        mean = strict_sum(prices) / size
        return struct(
            lit(level_no).alias("level_no"),
            last_event["seq"].alias("seq"),
            mean.alias("price"),
            (mean > prices[0]).alias("rising"),
            (first_batch_no + batch_index).alias("batch_no"),
        )

    return transform(
        F.filter(events, lambda event, index: (index + 1) % size == 0), average_batch
    )


def long_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling count, mean, min and max of the symbol's last 1,000 prices at each tick."""
    return sliding_stats(
        load_valid_ticks(spark, data_dir), LONG_WINDOW, "price"
    ).select(
        "seq",
        "symbol",
        col("count").alias("tick_count"),
        (col("total") / col("count")).alias("mean_price"),
        col("low").alias("low_price"),
        col("high").alias("high_price"),
    )


def exponential_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbol's fast and slow exponential moving averages at each tick."""
    return compute_exponential_averages(
        load_valid_ticks(spark, data_dir), SMOOTHING_WEIGHTS
    )


def moving_average_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an order for each crossover of the 4-tick and 16-tick moving averages."""
    return detect_crossovers(load_valid_ticks(spark, data_dir))


def price_spike_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticks priced above twice, or below half, the median of the previous 15 ticks."""
    return detect_spikes(load_valid_ticks(spark, data_dir))


def average_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's trend at every resolution: 4 ticks, 16, 64 and so on."""
    return cascade_batch_averages(load_valid_ticks(spark, data_dir))
