"""Compare streaming queries with their reference SQL, run directly and replayed with a restart."""

from functools import partial

import pytest

from tests.replay import replay_stored
from tests.support import assert_matches_sql
from tickloom.plans import intake_sql, joins_sql, price_patterns_sql, tick_windows_sql
from tickloom.plans.delivery_sql import SUBSCRIBER_DELIVERIES
from tickloom.plans.signals_sql import CHUNK_ORDERS, JOIN_ORDERS, PATTERN_ORDERS
from tickloom.streaming import (
    delivery,
    delivery_sql,
    landing,
    landing_sql,
    orders,
    orders_sql,
    signals,
    signals_sql,
    tick_windows,
    user_rules,
    user_rules_sql,
)

SQL_BY_QUERY = {
    tick_windows.stream_count_batches: tick_windows_sql.FULL_BATCHES,
    tick_windows.stream_sliding_window: tick_windows_sql.NUMBERED_WINDOWS,
    tick_windows.stream_evicted_rows: tick_windows_sql.EVICTED_TICKS,
    tick_windows.stream_match_sequence: price_patterns_sql.TICK_MATCHES,
    signals.stream_trend_signal_chunk: CHUNK_ORDERS,
    signals.stream_trend_signal_join: JOIN_ORDERS,
    signals.stream_trend_signal_pattern: PATTERN_ORDERS,
    signals.stream_reordered_signals: signals_sql.REORDERED_ORDERS,
    signals.stream_signal_confidence: signals_sql.SIGNAL_CONFIDENCE,
    signals.stream_warm_start_signals: PATTERN_ORDERS,
    signals.incremental_trend_signals: JOIN_ORDERS,
    delivery.bus_module_trader: delivery_sql.MODULE_FEED_DELIVERIES,
    delivery.module_listener_trader: delivery_sql.LISTENER_DELIVERIES,
    delivery.stream_route_by_topic: SUBSCRIBER_DELIVERIES,
    orders.stream_join_latest: joins_sql.SELLS_ABOVE_LAST_BUY,
    orders.stream_positions: orders_sql.RUNNING_POSITIONS,
    orders.stream_exit_alerts: orders_sql.EXIT_ALERTS,
    landing.stream_ingest: landing_sql.LANDED_TICKS,
    landing.stream_latest_per_key: tick_windows_sql.LATEST_TICKS,
    landing.stream_time_bars: landing_sql.HOURLY_BARS,
    landing.stream_registered_types: intake_sql.REGISTERED_FIELD_VALUES,
    user_rules.stream_user_rules: user_rules_sql.SLOW_TREND_EVENTS,
    user_rules.stream_apply_to_windows: user_rules_sql.DEEP_FALL_ALERTS,
    user_rules.stream_rule_rollout: user_rules_sql.ROLLOUT_ORDERS,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_stream_matches_reference_sql(
    spark, data_dir, awkward_dir, tmp_path, monkeypatch, query
):
    if data_dir == awkward_dir:
        monkeypatch.setattr(
            f"{query.__module__}.drain_stored", partial(replay_stored, tmp_path)
        )
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])
