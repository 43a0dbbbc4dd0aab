"""Tests for the trend rule variants and rule modules."""

import math

import pytest
from pyspark.sql.functions import lit

from tests.market import SIX_PRICES
from tests.support import assert_rows, frame, make_tick_series, to_tuples
from tickloom.functions.numbers import exceeds
from tickloom.operators.asof import asof_join_backward
from tickloom.operators.conform import conform_to_schema
from tickloom.plans.module import RuleModule
from tickloom.plans.ticks import load_all_ticks, sequence_by_symbol
from tickloom.plans.trend_rule import ALL_TOPICS, TrendRule
from tickloom.sources.tables import BUY_SCHEMA, PRICE_SCHEMA

RULE = TrendRule()

# Each case is (prices, expected order seqs for tumbling windows, expected seqs for sliding windows).
CASES = {
    "rising": ([1, 2, 3, 4, 5, 6, 7, 8], [4, 8], [4, 5, 6, 7, 8]),
    "flat": ([5, 5, 5, 5], [], []),
    "falling": ([4, 3, 2, 1], [], []),
    "spike": ([2, 10, 10, 1], [4], [4]),
    "short": ([1, 2, 3], [], []),
    "unfinished": ([1, 2, 3, 4, 5, 6], [4], [4, 5, 6]),
    "second batch": ([9, 9, 9, 9, 1, 2, 3, 4], [8], [8]),
    "tie": ([39.7, 11.96, 86.72, 20.42], [], []),
    "null inside": ([1, None, 3, None], [4], []),
    "null first": ([None, 2, 3, 4], [], []),
    "not a number": ([1, math.nan, 3, 4], [], []),
    "negative": ([-4, -3, -2, 0], [4], [4]),
}


def test_trading_module_outputs_for_standard_example(spark):
    module = RULE.trading_module(
        RULE.windows(sequence_by_symbol(frame(spark, PRICE_SCHEMA, SIX_PRICES))),
        ALL_TOPICS,
    )
    assert_rows(module.outputs["Feed"], SIX_PRICES)
    assert_rows(module.outputs["Delayed"], [(6, "BP", 7.61)])
    assert_rows(module.outputs["Averages"], [(6, "BP", 7.645)])
    assert_rows(module.outputs["Buy"], [(6, "BP", 7.67, 1000)])


@pytest.mark.parametrize(
    "form", [RULE.chunk_orders, RULE.join_orders, RULE.pattern_orders]
)
def test_each_variant_emits_expected_orders(spark, form):
    ticks = [
        tick
        for name, (prices, _, _) in CASES.items()
        for tick in make_tick_series(prices, name)
    ]
    expected = [
        (name, seq)
        for name, (_, tumbling, sliding) in CASES.items()
        for seq in (sliding if form == RULE.pattern_orders else tumbling)
    ]
    assert_rows(
        form(sequence_by_symbol(frame(spark, PRICE_SCHEMA, ticks))).select(
            "symbol", "seq"
        ),
        expected,
    )


def test_buy_output_matches_asof_join_of_unpublished_streams(spark, awkward_dir):
    rule = TrendRule(window_size=5, order_size=7)
    module = rule.trading_module(
        rule.windows(load_all_ticks(spark, awkward_dir)), ["Buy"]
    )
    assert list(module.outputs) == ["Buy"]
    right_dfs = {"latest": module["Price"], "delayed": module["Delayed"]}
    joined_df = asof_join_backward(module["Averages"], right_dfs, "symbol", "seq")
    expected = joined_df.filter(exceeds("price", "delayed.price")).select(
        "seq", "symbol", "latest.price", lit(7)
    )
    assert_rows(module.outputs["Buy"], to_tuples(expected))


@pytest.mark.parametrize("settings", [{"window_size": 1}, {"order_size": 0}])
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match="size must be"):
        TrendRule(**settings)


def test_topic_falls_back_from_label_to_name_to_stream(spark):
    df = frame(spark, PRICE_SCHEMA, SIX_PRICES)
    module = RuleModule()
    module.publish(df, into="A", name="B", label="C")
    module.publish(df, into="D", name="E")
    module.publish(df, into="F")
    assert list(module.outputs) == ["C", "E", "F"]
    assert list(module.streams) == ["A", "D", "F"]
    with pytest.raises(KeyError, match="no stream is named 'C'"):
        module["C"]


def test_external_rows_appear_in_stream_but_not_in_topic(spark):
    module = RuleModule(
        Buy=frame(spark, BUY_SCHEMA, [(7, "X", 2.0, 2**53 + 1)]),
        Price=frame(spark, PRICE_SCHEMA, make_tick_series([1.0])),
    )
    module.publish(
        module.sql("SELECT *, 10 AS amount, 'extra' AS note FROM {Price}"), into="Buy"
    )
    assert_rows(module["Buy"], [(7, "X", 2.0, 2**53 + 1), (1, "A", 1.0, 10)])
    assert_rows(module.outputs["Buy"], [(1, "A", 1.0, 10)])


def test_conform_to_schema_allows_only_widening_casts(spark):
    df = frame(spark, "small INT, large BIGINT", [(1, 2)])
    assert conform_to_schema(df, "small BIGINT").dtypes == [("small", "bigint")]
    with pytest.raises(TypeError, match="does not widen"):
        conform_to_schema(df, "large DOUBLE")
    with pytest.raises(ValueError, match="missing"):
        conform_to_schema(df, "other INT")
