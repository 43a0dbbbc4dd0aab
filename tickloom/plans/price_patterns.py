"""Pattern detection over each symbol's price series."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least

from tickloom.functions.columns import flatten_struct
from tickloom.operators.crossings import HIT, find_first_crossing
from tickloom.operators.patterns import (
    match_consecutive_rows,
    find_turning_points,
    find_value_changes,
)
from tickloom.operators.sequences import (
    POSITION,
    OrderedRows,
    KeyedSequences,
    split_keys_apart,
)
from tickloom.operators.user_code import ChunkRule, Chunks
from tickloom.operators.windows import add_row_numbers
from tickloom.plans.ticks import TICK_FIELDS, load_ticks_with_symbol, load_valid_ticks
from tickloom.sources.tables import PRICE_SCHEMA

STEP_NAMES = ("a", "b", "c", "d")


def _step_columns(steps: Sequence[str]) -> list[str]:
    return [f"{step}_{field}" for step in steps for field in ("seq", "price")]


def tick_matches(ticks: OrderedRows, steps: Sequence[str] = STEP_NAMES) -> DataFrame:
    """Return every sequence of consecutive ticks per symbol, binding one tick to each step name."""
    return match_consecutive_rows(ticks, steps, ["seq", "price"]).select(
        "symbol", *_step_columns(steps)
    )


@split_keys_apart
def find_rising_runs(prices: KeyedSequences, min_ticks: int = 4) -> DataFrame:
    """Find maximal runs of strictly increasing prices that span at least `min_ticks` ticks."""
    steps = ("start", "end")
    return (
        match_consecutive_rows(
            find_turning_points(prices, "price"), steps, ["seq", "price", "place"]
        )
        .withColumn("tick_count", col("end_place") - col("start_place") + 1)
        .filter(
            (col("end_price") > col("start_price")) & (col("tick_count") >= min_ticks)
        )
        .select("symbol", *_step_columns(steps), "tick_count")
    )


@split_keys_apart
def find_recovered_dips(prices: KeyedSequences, min_steps: int = 2) -> DataFrame:
    """Find maximal falling runs followed by a maximal rising run that regains the starting price.

    Ticks with the same price as the previous tick are skipped.
    """
    steps = ("start", "low", "end")
    turning_points = find_turning_points(
        prices.derive(find_value_changes(prices, "price")), "price"
    )
    start_price, low_price, end_price = (col(f"{step}_price") for step in steps)
    return (
        match_consecutive_rows(turning_points, steps, ["seq", "price", "place"])
        .withColumn("falls", col("low_place") - col("start_place"))
        .withColumn("rises", col("end_place") - col("low_place"))
        .filter(
            (low_price < start_price)
            & (end_price >= start_price)
            & (least("falls", "rises") >= min_steps)
        )
        .select("symbol", *_step_columns(steps), "falls", "rises")
    )


@split_keys_apart
def find_target_hits(prices: KeyedSequences, factor: float = 1.01) -> DataFrame:
    """Match each tick to the first later tick of its symbol above `factor` times its price."""
    ticks_with_target = prices.derive(
        add_row_numbers(prices).withColumn("target", col("price") * factor)
    )
    ticks_waited = (col(HIT)[POSITION] - col(POSITION)).alias("ticks_waited")
    return (
        find_first_crossing(ticks_with_target, {"price": "target"}, ["price", POSITION])
        .filter(col(HIT).isNotNull())
        .select(*TICK_FIELDS, *flatten_struct(HIT, "seq", "price"), ticks_waited)
    )


def robust_slopes(chunks: Chunks) -> Chunks:
    """Compute each chunk's Theil-Sen `slope`, the median of its pairwise price slopes."""
    prices = chunks["price"]
    lags = range(1, prices.shape[1])
    slopes = np.hstack([(prices[:, lag:] - prices[:, :-lag]) / lag for lag in lags])
    return {"slope": np.median(slopes, axis=1)}


def drawdowns(chunks: Chunks) -> Chunks:
    """Compute each chunk's maximum drawdown and its peak and trough seqs (earliest on ties)."""
    prices = chunks["price"]
    chunk_idx = np.arange(len(chunks["price"]))
    running_max = np.maximum.accumulate(prices, axis=1)
    drawdown_ratios = (running_max - prices) / running_max
    trough_idx = drawdown_ratios.argmax(axis=1)
    peak_idx = (prices == running_max[chunk_idx, trough_idx, None]).argmax(axis=1)
    seqs = chunks["seq"]
    return {
        "drawdown": drawdown_ratios[chunk_idx, trough_idx],
        "peak_seq": seqs[chunk_idx, peak_idx],
        "low_seq": seqs[chunk_idx, trough_idx],
    }


def _summarize_chunks(chunks: Chunks) -> Chunks:
    seqs = chunks["seq"]
    return {
        **chunks,
        "first_seq": seqs[:, 0],
        "seq": seqs[:, -1],
        "price": chunks["price"][:, -1],
    }


ROBUST_RISE_RULE = ChunkRule(
    size=16,
    fields=("seq", "price"),
    measure=robust_slopes,
    predicate=lambda chunks: chunks["slope"] > 0,
    mapper=_summarize_chunks,
    schema=f"{PRICE_SCHEMA}, first_seq BIGINT, slope DOUBLE",
)
DRAWDOWN_RULE = ChunkRule(
    size=16,
    fields=("seq", "price"),
    measure=drawdowns,
    predicate=lambda chunks: chunks["drawdown"] > 0.01,
    mapper=_summarize_chunks,
    schema=f"{PRICE_SCHEMA}, drawdown DOUBLE, peak_seq BIGINT, low_seq BIGINT",
)


def match_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sequence of four consecutive ticks per symbol as steps a, b, c and d."""
    return tick_matches(load_ticks_with_symbol(spark, data_dir))


def rising_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's strictly increasing price runs of at least four ticks."""
    return find_rising_runs(load_valid_ticks(spark, data_dir))


def dip_and_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two or more price falls followed by two or more rises that regain the starting price."""
    return find_recovered_dips(load_valid_ticks(spark, data_dir))


def price_target_followed_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each tick to the first later tick of its symbol priced more than 1% higher."""
    return find_target_hits(load_valid_ticks(spark, data_dir))


def apply_to_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full 16-tick chunks with a positive Theil-Sen slope, computed with NumPy."""
    return ROBUST_RISE_RULE.apply(load_valid_ticks(spark, data_dir))
