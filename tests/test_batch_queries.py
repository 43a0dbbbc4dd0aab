"""Compare each batch query with its reference SQL, where one exists."""

import pytest

from tests.support import assert_matches_sql
from tickloom.learning import momentum, momentum_sql
from tickloom.plans import (
    backtests,
    backtests_sql,
    delivery,
    delivery_sql,
    indicators,
    indicators_sql,
    inspection,
    inspection_sql,
    intake,
    intake_sql,
    joins,
    joins_sql,
    ledger,
    ledger_sql,
    orders,
    orders_sql,
    price_patterns,
    price_patterns_sql,
    reports,
    reports_sql,
    signals,
    signals_sql,
    tick_windows,
    tick_windows_sql,
    upkeep,
    upkeep_sql,
)

SQL_BY_QUERY = {
    signals.trend_signal_chunk: signals_sql.CHUNK_ORDERS,
    signals.trend_signal_join: signals_sql.JOIN_ORDERS,
    signals.trend_signal_pattern: signals_sql.PATTERN_ORDERS,
    signals.signal_cooldown: signals_sql.SPACED_ORDERS,
    signals.user_value_trends: signals_sql.USER_VALUE_TRENDS,
    intake.typed_source: intake_sql.TYPED_LINES,
    intake.split_by_type: intake_sql.TYPED_MESSAGES,
    intake.split_by_registered_types: intake_sql.REGISTERED_FIELD_VALUES,
    intake.payload_field_audit: intake_sql.FIELD_AUDIT,
    delivery.bus_rules_trader: delivery_sql.FEED_DELIVERIES,
    delivery.route_by_topic: delivery_sql.SUBSCRIBER_DELIVERIES,
    delivery.result_sink: delivery_sql.EXPORTED_AVERAGES,
    delivery.merge_streams: delivery_sql.MERGED_BUYS,
    upkeep.latest_price_upsert: upkeep_sql.UPSERTED_PRICES,
    upkeep.late_tick_restatement: upkeep_sql.SIGNAL_CORRECTIONS,
    tick_windows.keyed_sequence: tick_windows_sql.NUMBERED_TICKS,
    tick_windows.sliding_count_window: tick_windows_sql.SLIDING_WINDOWS,
    tick_windows.evicted_rows: tick_windows_sql.EVICTED_TICKS,
    tick_windows.tumbling_count_window: tick_windows_sql.RELEASED_TICKS,
    tick_windows.count_batch_agg: tick_windows_sql.BATCH_BARS,
    tick_windows.chunk_by_count: tick_windows_sql.CHUNK_LISTS,
    tick_windows.latest_per_key: tick_windows_sql.LATEST_TICKS,
    joins.join_latest: joins_sql.BUYS_WITH_LATEST_TICK,
    joins.join_latest_multi: joins_sql.SELLS_ABOVE_LAST_BUY,
    joins.buy_followed_by_sell: joins_sql.BUYS_WITH_NEXT_SELL,
    joins.user_step_sequences: joins_sql.USER_FUNNELS,
    joins.unanswered_signals: joins_sql.UNANSWERED_SIGNALS,
    price_patterns.match_sequence: price_patterns_sql.TICK_MATCHES,
    price_patterns.rising_runs: price_patterns_sql.RISING_RUNS,
    price_patterns.dip_and_recovery: price_patterns_sql.RECOVERED_DIPS,
    price_patterns.price_target_followed_by: price_patterns_sql.TARGET_HITS,
    price_patterns.apply_to_windows: price_patterns_sql.ROBUST_RISES,
    inspection.select_all: inspection_sql.DELIVERED_TICKS,
    inspection.filter_rows: inspection_sql.VALID_DELIVERIES,
    inspection.project: inspection_sql.POSSIBLE_ORDERS,
    inspection.derive_stream: inspection_sql.LATEST_AVERAGES,
    inspection.conform_schema: signals_sql.JOIN_ORDERS,
    inspection.scalar_arithmetic: inspection_sql.MATCH_STRENGTHS,
    inspection.scalar_predicates: inspection_sql.BATCH_VERDICTS,
    inspection.array_sum_avg: inspection_sql.CHUNK_SUMS,
    inspection.array_access: inspection_sql.UNFINISHED_CHUNKS,
    indicators.long_window_stats: indicators_sql.LONG_WINDOW_STATS,
    indicators.exponential_average: indicators_sql.EXPONENTIAL_AVERAGES,
    indicators.moving_average_crossover: indicators_sql.CROSSOVERS,
    indicators.price_spike_alerts: indicators_sql.SPIKES,
    indicators.average_cascade: indicators_sql.AVERAGE_CASCADE,
    orders.positions_at_latest_price: orders_sql.VALUED_POSITIONS,
    orders.position_limit_orders: orders_sql.LIMIT_DECISIONS,
    orders.fifo_order_matching: orders_sql.SHARE_PAIRINGS,
    backtests.signal_forward_returns: backtests_sql.FORWARD_RETURNS,
    ledger.strategy_daily_ledger: ledger_sql.DAILY_LEDGER,
    backtests.round_trip_trades: backtests_sql.TRADES,
    backtests.window_size_sweep: backtests_sql.SIZE_SWEEP,
    backtests.window_size_selection: backtests_sql.SELECTED_SIZES,
    reports.top_trending_symbols: reports_sql.DAILY_LEADERS,
    reports.feed_quality_report: reports_sql.FEED_QUALITY,
    momentum.symbol_momentum_fit: momentum_sql.MOMENTUM_FIT,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])
