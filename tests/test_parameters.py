"""The jobs' functions with other settings than those of the registered queries."""

import pytest

from tests.support import assert_matches_sql, assert_rows, frame, make_tick_series
from tickloom.plans import indicators, orders, price_patterns, signals
from tickloom.plans.indicators_sql import AVERAGE_CASCADE
from tickloom.plans.ticks import (
    union_buys_and_sells,
    sequence_by_symbol,
    load_valid_ticks,
)
from tickloom.plans.trend_rule import TrendRule
from tickloom.sources.tables import BUY_SCHEMA, PRICE_SCHEMA


@pytest.fixture
def prices(spark):
    return lambda values: sequence_by_symbol(
        frame(spark, PRICE_SCHEMA, make_tick_series(values))
    )


@pytest.mark.parametrize("block", [4, 16])
def test_multi_pass_cascade_matches_reference_sql(spark, sample_dir, block):
    levels_df = indicators.cascade_batch_averages(
        load_valid_ticks(spark, sample_dir), block=block
    )
    assert_matches_sql(levels_df, sample_dir, AVERAGE_CASCADE)


def test_cascade_with_batch_size_two(prices):
    levels_df = indicators.cascade_batch_averages(prices([1, 3, 8, 4, 9]), size=2).drop(
        "symbol"
    )
    assert_rows(levels_df, [(1, 2, 2.0, True), (1, 4, 6.0, False), (2, 4, 4.0, True)])


def test_crossovers_with_long_moving_averages(prices):
    crossovers_df = indicators.detect_crossovers(
        prices([5] * 50 + [6] * 50), fast=20, slow=40, order_size=3
    )
    assert_rows(
        crossovers_df.select("seq", "side", "amount"), [(51, "Buy", 3), (90, "Sell", 3)]
    )


def test_spike_threshold_is_exclusive(prices):
    alerts_df = indicators.detect_spikes(
        prices([99, 6, 6, 18, 6, 6, 19, 6, 2, 1]), history=3, factor=3.0
    )
    assert_rows(alerts_df.select("seq", "direction"), [(7, "up"), (10, "down")])


def test_equal_price_ends_rising_run_with_min_ticks_two(prices):
    runs_df = price_patterns.find_rising_runs(prices([1, 2, 2, 3, 4, 1]), min_ticks=2)
    assert_rows(runs_df.select("start_seq", "end_seq"), [(1, 2), (3, 5)])


def test_order_cooldown_equals_window_size(prices):
    orders_df = signals.spaced_orders(
        prices(range(1, 12)), TrendRule(window_size=5, order_size=2)
    )
    assert_rows(orders_df.select("seq", "amount"), [(5, 2), (10, 2)])


def test_holding_bounds_are_inclusive(spark):
    buys_df = frame(spark, BUY_SCHEMA, [(1, "A", None, 5), (2, "A", None, 1)])
    sells_df = frame(spark, BUY_SCHEMA, [(2, "A", None, 5), (3, "A", None, 1)])
    decisions_df = orders.apply_holding_limit(
        union_buys_and_sells(buys_df, sells_df), limit=5
    ).drop("symbol", "amount")
    expected = [("Buy", 1, True, 5), ("Buy", 2, False, 5), ("Sell", 2, True, 0)]
    assert_rows(decisions_df, [*expected, ("Sell", 3, False, 0)])
