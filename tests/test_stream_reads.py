"""Tests that streaming jobs avoid redundant reads and computation while handling edge-case rows."""

import math

import pytest
from pyspark.sql.functions import expr

from tests.replay import replay_stored
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_rows,
    make_tick_series,
    to_tuples,
)
from tests.test_restarts import RISING_TICKS, power_cut_before, read_side_table
from tickloom.operators.segments import Segments
from tickloom.operators.windows import get_evicted_rows
from tickloom.plans.joins_sql import SELLS_ABOVE_LAST_BUY
from tickloom.plans.trend_rule import TrendRule
from tickloom.plans.user_rules import SLOW_TREND_RULES, UserRule, run_user_rules
from tickloom.sources.tables import BUY_ORDERS, PRICE_TICKS, SELL_ORDERS
from tickloom.streaming import landing, orders, user_rules
from tickloom.streaming.increments import Increment, Progress
from tickloom.streaming.job import StreamJob
from tickloom.streaming.orders_sql import EXIT_ALERTS
from tickloom.streaming.tick_windows import read_price_stream
from tickloom.streaming.user_rules_sql import SLOW_TREND_EVENTS

SINE_WAVE_TICKS = make_tick_series(10 + math.sin(step / 5) for step in range(80))


def test_micro_batch_is_measured_and_logged_in_one_scan(spark, tmp_path):
    ticks = read_price_stream(spark, append_rows(tmp_path, PRICE_TICKS, RISING_TICKS))
    job = StreamJob(
        {"ticks": ticks}, f"{tmp_path}/out", lambda increment, ticks: None, None
    )
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        RISING_TICKS
    )
    assert read_side_table(spark, tmp_path / "out/_progress/arrivals").count() == len(
        RISING_TICKS
    )


@pytest.mark.parametrize("unpublished", ["reached", "arrivals", "finished"])
def test_progress_log_stays_complete_after_empty_files_and_failure(
    spark, tmp_path, unpublished
):
    job = landing.ingest_job(
        spark, append_rows(tmp_path, PRICE_TICKS, []), f"{tmp_path}/out"
    )
    assert_rows(job.drain(), [])
    append_rows(tmp_path, PRICE_TICKS, RISING_TICKS[4:8])
    with power_cut_before(f"/{unpublished}"):
        job.drain()
    for _ in range(2):
        append_rows(tmp_path, PRICE_TICKS, RISING_TICKS)
        assert_rows(job.drain().select("seq", "symbol", "price"), RISING_TICKS)
    duplicates_df = read_side_table(spark, tmp_path / "out/redelivered/ticks")
    assert_rows(
        duplicates_df.select("seq", "symbol", "price"), RISING_TICKS[4:8] + RISING_TICKS
    )


def test_user_rules_cache_only_window_closing_and_latest_ticks(
    spark, tmp_path, monkeypatch
):
    original_cache = Increment.cache
    cached_counts = []

    def cache_spy(increment, df):
        cached_counts.append(original_cache(increment, df).count())
        return df

    monkeypatch.setattr(Increment, "cache", cache_spy)
    edge_cases = [
        (81, None, 1.0),
        (82, "A", None),
        (83, "A", math.nan),
        *SINE_WAVE_TICKS[:9],
    ]
    append_rows(tmp_path, PRICE_TICKS, SINE_WAVE_TICKS + edge_cases)
    assert_matches_sql(
        user_rules.stream_user_rules(spark, tmp_path), tmp_path, SLOW_TREND_EVENTS
    )
    assert max(cached_counts) == len(SINE_WAVE_TICKS) // 4 + 2


@pytest.mark.parametrize("stream, size", [("Delayed", 4), ("Averages", 19)])
def test_rules_receive_all_input_events_after_restart(
    spark, awkward_dir, split_keys, tmp_path, stream, size
):
    def lag_price(events):
        return get_evicted_rows(events, 1, old="price").select(
            "seq", "symbol", expr("old AS price")
        )

    rules = [UserRule("Previous", stream, lag_price, topic="Lagging")]
    settings = {"rules": rules, "trend": TrendRule(size)}
    ticks_path = PRICE_TICKS.path_in(awkward_dir)
    expected = run_user_rules(spark, ticks_path, f"{tmp_path}/table", **settings)
    job_factory = user_rules.user_rules_job
    actual = replay_stored(
        tmp_path, spark, awkward_dir, job_factory, PRICE_TICKS, **settings
    )
    assert not expected.filter("topic = 'Lagging'").isEmpty()
    assert_rows(actual, to_tuples(expected))


def sell_context(spark, data_dir, ticks=(), buys=(), sells=()):
    """Append one file to each input table and return the sell-context job."""
    rows_by_table = {PRICE_TICKS: ticks, BUY_ORDERS: buys, SELL_ORDERS: sells}
    input_paths = [
        append_rows(data_dir, table, rows_by_table[table]) for table in rows_by_table
    ]
    return orders.sell_context_job(spark, *input_paths, f"{data_dir}/out")


def test_drain_processes_inputs_of_unequal_length_in_one_increment(spark, tmp_path):
    ticks = [
        (1, "A", 3.0),
        (1, "A", 3.0),
        (2, None, 9.0),
        (5, "A", None),
        (7, "A", 4.0),
    ]
    buys = [(2, "A", 2.0), (3, None, 1.0)]
    sells = [(3, "A"), (4, None), (6, "A"), (8, "A"), (8, "A"), (9, "B")]
    result = sell_context(spark, tmp_path, ticks, buys, sells).drain()
    assert_rows(result.select("seq", "tick_seq", "buy_seq"), [(3, 1, 2), (8, 7, 2)])
    assert Progress(spark, f"{tmp_path}/out").latest() == 1


def test_empty_input_does_not_block_drain(spark, tmp_path):
    assert_rows(
        sell_context(spark, tmp_path, [(1, "A", 3.0)], [(2, "A", 2.0)]).drain(), []
    )
    assert Progress(spark, f"{tmp_path}/out").latest() == 1
    result = sell_context(spark, tmp_path, sells=[(3, "A")]).drain()
    assert_matches_sql(result, tmp_path, SELLS_ABOVE_LAST_BUY)


@pytest.mark.parametrize("unpublished", ["reached", "finished"])
def test_retried_micro_batch_waits_for_slowest_input(spark, tmp_path, unpublished):
    job = sell_context(spark, tmp_path, [(1, "A", 3.0)], [(2, "A", 2.0)], [(5, "A")])
    with power_cut_before(f"/{unpublished}"):
        job.drain(more_to_come=True)
    result = sell_context(spark, tmp_path, ticks=[(4, "A", 6.0)]).drain()
    assert_rows(result.select("seq", "tick_seq"), [(5, 4)])


def test_take_profit_and_stop_loss_share_one_pass_over_split_symbol(
    spark, split_keys, tmp_path, monkeypatch
):
    original_label = Segments.label_split_keys
    labelled_keys = []

    def label_spy(segments, df):
        labelled_keys.append(segments.key)
        return original_label(segments, df)

    monkeypatch.setattr(Segments, "label_split_keys", label_spy)
    ticks = make_tick_series(100 + 2 * math.sin(step / 15) for step in range(200))
    edge_cases = [
        (201, None, 100.0),
        (202, "A", None),
        (203, "A", math.nan),
        (204, "A", -1.0),
    ]
    input_paths = (
        append_rows(
            tmp_path,
            BUY_ORDERS,
            [*ticks[::3], *ticks[::9], *edge_cases, (205, "B", 1.0)],
        ),
        append_rows(tmp_path, PRICE_TICKS, [*ticks, *ticks[::7], *edge_cases]),
    )
    result = orders.exit_alerts_job(spark, *input_paths, f"{tmp_path}/out").drain()
    assert_matches_sql(result, tmp_path, EXIT_ALERTS)
    assert_rows(result.select("reason").distinct(), [("take_profit",), ("stop_loss",)])
    assert labelled_keys.count(("symbol",)) == 1


def test_orders_stay_pending_for_split_symbol_without_ticks(
    spark, split_keys, tmp_path
):
    input_paths = append_rows(tmp_path, BUY_ORDERS, SINE_WAVE_TICKS), append_rows(
        tmp_path, PRICE_TICKS, []
    )
    job = orders.exit_alerts_job(spark, *input_paths, f"{tmp_path}/out")
    assert_rows(job.drain(), [])
    append_rows(tmp_path, PRICE_TICKS, [(99, "A", 10.0)])
    assert_matches_sql(job.drain(), tmp_path, EXIT_ALERTS)
