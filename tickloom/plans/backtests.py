"""Backtests of the trend rule on historical ticks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    struct,
    try_element_at,
    when,
)

from tickloom.functions.times import seconds_interval
from tickloom.operators.arrow_segments import map_segments
from tickloom.operators.asof import asof_join_backward
from tickloom.operators.conform import to_struct_type, union_all
from tickloom.operators.patterns import find_value_changes
from tickloom.operators.running import running, total
from tickloom.operators.sequences import (
    POSITION,
    OrderedRows,
    KeyedSequences,
    split_keys_apart,
)
from tickloom.operators.trends import compute_batch_trends, find_rising_batches
from tickloom.plans.ticks import TICK_FIELDS, load_valid_ticks
from tickloom.plans.trend_rule import TrendRule

FORWARD_TICKS = (1, 4, 16)
SWEEP_SIZES = (2, 3, 4, 8, 16, 32, 64)
SELECTION_SIZES = (2, 3, 4, 8, 16)


def compute_forward_returns(
    prices: KeyedSequences, rule: TrendRule, horizons: Sequence[int] = FORWARD_TICKS
) -> DataFrame:
    """Return each signal with its forward price ratios at each tick horizon and after one hour."""
    context = prices.frame(before=rule.reach, after=max(horizons))
    ratios = {
        f"ratio_{horizon}": context.lead("price", horizon) / col("price")
        for horizon in horizons
    }
    signals_df = find_rising_batches(
        context.with_columns(ratios), rule.window_size, "price"
    ).select(*TICK_FIELDS, *ratios, (col("ts") + seconds_interval(3600)).alias("ts"))
    hour_later_df = asof_join_backward(
        prices.derive(signals_df).rows,
        {"later": prices.rows.filter(col("ts").isNotNull())},
        "symbol",
        "ts",
        ties="seq",
        keep_unmatched=True,
        segments=prices.segments.if_uncut(),
    )
    ratio_hour = (col("later.price") / col("price")).alias("ratio_hour")
    return hour_later_df.select(*TICK_FIELDS, *ratios, ratio_hour)


@split_keys_apart
def trades(prices: KeyedSequences, rule: TrendRule) -> DataFrame:
    """Open a trade on a rising batch and close it on the next falling one."""
    trends_df = compute_batch_trends(prices, rule.window_size, "price").filter(
        col("mean") != col("oldest")
    )
    reversals_df = find_value_changes(
        prices.derive(trends_df.select(*TICK_FIELDS, "rising")), "rising"
    )
    context = prices.derive(reversals_df).frame(after=1)
    exit_cols = {"exit_seq": context.lead("seq"), "exit_price": context.lead("price")}
    return (
        context.emit(exit_cols)
        .filter(col("rising"))
        .select(
            "symbol",
            col("seq").alias("entry_seq"),
            col("price").alias("entry_price"),
            *exit_cols,
            ((col("exit_price") - col("price")) * rule.order_size).alias("profit"),
        )
    )


def sweep_window_sizes(
    prices: OrderedRows, sizes: Sequence[int] = SWEEP_SIZES
) -> DataFrame:
    """Count signals and wins for the tumbling and sliding rules at each window size.

    Window functions would need one lag per tick of the longest window, so the counts are
    computed with NumPy on each sorted segment instead.
    """
    context = prices.frame(after=2 * max(sizes) - 1)
    ticks_df = context.rows.select(
        *context.events.group, "seq", "price", POSITION, context.is_own.alias("own")
    )
    count_cols = ("window_count", "signals", "settled", "wins")
    schema = "symbol STRING, variant STRING, window_size INT"
    schema += "".join(f", {name} BIGINT" for name in count_cols)

    def count_outcomes(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        starts, tables = bounds[:-1], []
        for variant, size, flags in _window_outcomes(table, bounds, sizes):
            labels = {
                "symbol": table["symbol"].take(starts),
                "variant": np.full(len(starts), variant),
                "window_size": np.full(len(starts), size, np.int32),
            }
            totals = np.add.reduceat(flags, starts, axis=1, dtype=np.int64)
            tables.append(pa.table(labels | dict(zip(count_cols, totals))))
        return pa.concat_tables(tables)

    counts_df = map_segments(
        context.events.with_rows(ticks_df),
        ticks_df,
        count_outcomes,
        to_struct_type(schema),
    )
    param_grid_df = ticks_df.sparkSession.createDataFrame(
        pa.table({"window_size": pa.array(sizes, pa.int32())})
    ).withColumn("variant", explode(lit(["tumbling", "sliding"])))
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols]
    symbol_count = count_distinct(when(col("signals") > 0, col("symbol"))).alias(
        "symbols"
    )
    by_rule = union_all([counts_df, param_grid_df]).groupBy("variant", "window_size")
    return by_rule.agg(*totals[:2], symbol_count, *totals[2:])


def _window_outcomes(
    table: pa.Table, bounds: np.ndarray, sizes: Sequence[int]
) -> Iterator[tuple[str, int, np.ndarray]]:
    """Yield per-tick outcome flags for each variant and window size.

    The flags mark whether a tick starts a window, and whether that window produces a signal, a
    settled signal and a win. Windows that start at the same tick share their partial sums.
    """
    price = table["price"].to_numpy()
    row_index = table[POSITION].to_numpy() - 1
    remaining_rows = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(price))
    remaining_rows *= table["own"].to_numpy()
    lead_prices = sliding_window_view(np.pad(price, (0, 2 * max(sizes))), len(price))
    price_sum = np.zeros(len(price))
    for size in range(1, max(sizes) + 1):
        price_sum += lead_prices[size - 1]
        if size not in sizes:
            continue
        is_full = remaining_rows >= size
        is_settled = remaining_rows >= 2 * size
        is_win = is_settled & (lead_prices[2 * size - 1] > lead_prices[size - 1])
        variants = {
            "tumbling": (is_full & (row_index % size == 0), price_sum / size > price),
            "sliding": (is_full, price_sum > size * price),
        }
        for variant, (is_window, is_rising) in variants.items():
            is_signal = is_window & is_rising
            yield variant, size, np.stack(
                [is_window, is_signal, is_signal & is_settled, is_signal & is_win]
            )


@split_keys_apart
def select_sizes(
    prices: KeyedSequences, sizes: Sequence[int] = SELECTION_SIZES, min_ticks: int = 100
) -> DataFrame:
    """Select each symbol's window size on its first 75% of ticks and evaluate it on the last 25%.

    The best size has the highest Laplace-smoothed win rate; ties go to the smaller size. No batch
    or outcome crosses the train/test boundary.
    """
    counted_df = running(prices, {"ticks": total(lit(1)).of_whole_key()})
    eligible_prices = prices.derive(counted_df.filter(col("ticks") >= min_ticks))
    context = eligible_prices.frame(before=max(sizes) - 1, after=max(sizes))
    context = context.with_columns(
        {f"won_{n}": context.lead("price", n) > col("price") for n in sizes}
    )
    position = col(POSITION)
    train_ticks = expr("3 * ticks div 4")
    splits = {"train": (lit(0), train_ticks), "test": (train_ticks, col("ticks"))}

    def is_rising(size: int) -> Column:
        batch = [
            try_element_at("prices", lit(-offset)) for offset in range(size, 0, -1)
        ]
        return sum(batch) / size > batch[0]

    def score_candidate(size: int) -> Column:
        counts = {}
        for split, (start, end) in splits.items():
            is_batch_end = (position > start) & ((position - start) % size == 0)
            is_signal = is_batch_end & (position + size <= end) & col(f"rises_{size}")
            counts[f"{split}_signals"] = count_if(is_signal)
            counts[f"{split}_wins"] = count_if(is_signal & col(f"won_{size}"))
        score = (counts["train_wins"] + 1) / (counts["train_signals"] + 2)
        fields = {"cost": -score, "window_size": lit(size), **counts}
        return struct(*[value.alias(name) for name, value in fields.items()])

    best_candidate = array_min(array(*[score_candidate(size) for size in sizes])).alias(
        "best"
    )
    context = context.with_recent(max(sizes), prices="price")
    best_df = (
        context.emit({f"rises_{n}": is_rising(n) for n in sizes})
        .groupBy("symbol")
        .agg(best_candidate)
    )
    return best_df.select("symbol", "best.*").drop("cost")


def signal_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forward price ratios 1, 4 and 16 ticks and one hour after each signal."""
    return compute_forward_returns(load_valid_ticks(spark, data_dir, "ts"), TrendRule())


def round_trip_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return round-trip trades and their profit, pairing the buy rule with the inverse sell rule."""
    return trades(load_valid_ticks(spark, data_dir), TrendRule())


def window_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tumbling and sliding rules across window sizes from 2 to 64."""
    return sweep_window_sizes(load_valid_ticks(spark, data_dir))


def window_size_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's best window size and its out-of-sample performance."""
    return select_sizes(load_valid_ticks(spark, data_dir))
