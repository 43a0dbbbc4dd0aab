"""Tests that jobs with data-dependent query planning handle empty input tables."""

import pytest

from tests.support import append_rows, to_tuples
from tickloom.learning import comovement, outcomes, regimes, shapes
from tickloom.plans import (
    backtests,
    configured_rules,
    delivery,
    indicators,
    intake,
    upkeep,
)
from tickloom.plans.ledger import strategy_daily_ledger
from tickloom.sources import tables
from tickloom.streaming import delivery as stream_delivery
from tickloom.streaming import landing, orders, signals, user_rules


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("empty")
    for table in vars(tables).values():
        if isinstance(table, tables.Table):
            append_rows(base_dir, table, [])
    return str(base_dir)


@pytest.mark.parametrize(
    "query",
    [
        intake.split_by_type,
        delivery.bus_rules_trader,
        delivery.result_sink,
        delivery.format_message,
        upkeep.latest_price_upsert,
        configured_rules.rule_module_outputs,
        indicators.average_cascade,
        indicators.exponential_average,
        comovement.comoving_symbol_groups,
        outcomes.signal_outcome_model,
        regimes.trend_regimes,
        shapes.similar_window_search,
        shapes.unusual_window_scores,
        shapes.window_shape_clusters,
        signals.incremental_trend_signals,
        signals.stream_warm_start_signals,
        stream_delivery.stream_route_by_topic,
        orders.stream_exit_alerts,
        landing.stream_ingest,
        landing.stream_registered_types,
        landing.stream_time_bars,
        intake.split_by_registered_types,
        user_rules.stream_rule_rollout,
        strategy_daily_ledger,
        landing.stream_approx_hot_symbols,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert to_tuples(query(spark, empty_dir)) == []


def test_window_size_sweep_lists_every_rule_for_empty_input(spark, empty_dir):
    assert [
        row[2:] for row in to_tuples(backtests.window_size_sweep(spark, empty_dir))
    ] == [(0,) * 5] * 14
