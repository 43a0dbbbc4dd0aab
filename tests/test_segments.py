"""Tests that only skewed keys are split, segments are balanced and query plans stay efficient."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from tests.support import get_physical_plan, to_tuples
from tickloom.operators.segments import MAX_ROWS_SETTING, SEGMENT, plan_segments
from tickloom.operators.sequences import KeyedSequences
from tickloom.operators.windows import add_row_numbers
from tickloom.plans import (
    backtests,
    indicators,
    joins,
    orders,
    price_patterns,
    tick_windows,
)
from tickloom.session import estimate_size_bytes


def make_skewed_rows(spark, num_rows):
    """Build a DataFrame with a third of its rows on one hot key.

    `seq` grows quadratically, so equal-width ranges would produce unbalanced segments.
    """
    key = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 3000).cast("string"))
    return spark.range(num_rows).select(
        "id", key.alias("key"), expr("id * id").alias("seq")
    )


def test_hot_key_is_split_into_balanced_segments_by_default(spark):
    df = make_skewed_rows(spark, 1_500_000)
    segments = plan_segments(df, "key", "seq")
    sizes = to_tuples(segments.label(df).groupBy("key", SEGMENT).count())
    assert {key for key, segment, _ in sizes if segment} == {"hot"}
    assert max(size for *_, size in sizes) < 40_000


def test_row_numbers_are_exact_across_segments(spark):
    hot_df = add_row_numbers(
        KeyedSequences.of(make_skewed_rows(spark, 1_500_000), "key", "seq")
    ).filter("key = 'hot'")
    mismatch_count = count_if(expr("position != id div 3 + 1"))
    assert to_tuples(hot_df.agg(count("*"), mismatch_count)) == [(500_000, 0)]


def test_hot_key_in_highly_compressed_file_is_split_with_predicate_pushdown(
    spark, tmp_path
):
    path = str(tmp_path / "rows")
    df = spark.range(8_000_000, numPartitions=2).select(lit("hot").alias("key"), "id")
    df.write.option("parquet.writer.version", "v2").parquet(path, compression="zstd")
    df = spark.read.parquet(path)
    assert estimate_size_bytes(df) < 1_000_000
    segments = plan_segments(df, "key", "id")
    assert sum(segments.counts) > 16
    assert "PushedFilters: [IsNotNull(key), EqualTo(key,hot)]" in get_physical_plan(
        segments.label_split_keys(df)
    )


def test_uniformly_distributed_keys_are_not_split(spark):
    df = make_skewed_rows(spark, 1_500_000).filter("key != 'hot'")
    assert not plan_segments(df, "key", "seq").is_split


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(spark, split_keys):
    spark.conf.set(MAX_ROWS_SETTING, "1000")
    seq = when(col("id") % 3 == 0, 7).otherwise(col("id"))
    events = KeyedSequences.of(
        spark.range(30_000).select((seq % 2).alias("key"), seq.alias("seq")),
        "key",
        "seq",
    )
    assert events.segments.has_heavy_copies
    assert events.rows.count() == 20_000
    assert Counter(key for key, *_ in to_tuples(add_row_numbers(events))) == {
        0: 10_000,
        1: 10_000,
    }


@pytest.mark.parametrize(
    "query",
    [
        tick_windows.sliding_count_window,
        tick_windows.tumbling_count_window,
        tick_windows.chunk_by_count,
        tick_windows.latest_per_key,
        joins.join_latest_multi,
        joins.user_step_sequences,
        price_patterns.dip_and_recovery,
        indicators.long_window_stats,
        orders.fifo_order_matching,
        backtests.round_trip_trades,
    ],
)
def test_plan_has_one_shuffle_and_no_joins_or_python_udfs(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert plan.count("Exchange") == 1
    assert not any(operator in plan for operator in ("Join", "Python", "Arrow"))


@pytest.mark.parametrize(
    "query", [price_patterns.price_target_followed_by, indicators.exponential_average]
)
def test_numpy_scans_add_no_shuffle(spark, sample_dir, query):
    assert get_physical_plan(query(spark, sample_dir)).count("Exchange") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(price_patterns.rising_runs(spark, sample_dir))
    assert "GreaterThan(price,0.0)" in plan
    assert "ReadSchema: struct<seq:bigint,symbol:string,price:double>" in plan
