"""Tests for streams and scheduled loads under batch splits, failures, restarts and redelivery."""

from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count

import pytest
from pyspark.sql.functions import col

from tests.market import SIX_PRICES
from tests.support import assert_matches_sql, assert_rows, append_rows, make_tick_series
from tickloom.plans.joins_sql import SELLS_ABOVE_LAST_BUY
from tickloom.plans.orders import positions_at_latest_price
from tickloom.plans.signals_sql import CHUNK_ORDERS
from tickloom.sources.tables import (
    BUS_MESSAGES,
    BUY_ORDERS,
    PRICE_TICKS,
    SELL_ORDERS,
    SUBSCRIPTIONS,
)
from tickloom.storage.folders import HadoopPath
from tickloom.streaming import (
    delivery,
    increments,
    landing,
    orders,
    signals,
    tick_windows,
)
from tickloom.streaming.job import MAX_INCREMENT_ROWS_KEY
from tickloom.streaming.orders_sql import EXIT_ALERTS
from tickloom.streaming.signals_sql import REORDERED_ORDERS, SIGNAL_CONFIDENCE

RISING_TICKS = make_tick_series(map(float, range(1, 13)))


@contextmanager
def power_cut_before(name_part):
    """Inject a failure just before the job publishes a path that contains `name_part`."""
    original_publish = HadoopPath.publish_as

    def failing_publish(staging_path, target):
        if name_part in target.path:
            raise OSError("power cut")
        original_publish(staging_path, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(HadoopPath, "publish_as", failing_publish)
        yield


def read_side_table(spark, path):
    return spark.read.parquet(str(path)).drop("increment")


def test_restart_at_every_window_offset_deduplicates_redelivered_ticks(spark, tmp_path):
    for num_sent in range(1, 6):
        ticks_path = append_rows(
            tmp_path, PRICE_TICKS, RISING_TICKS[max(num_sent - 2, 0) : num_sent]
        )
        windows_df = tick_windows.sliding_window_job(
            spark, ticks_path, f"{tmp_path}/out"
        ).drain()
    expected = [(n, n, list(range(max(n - 2, 1), n + 1))) for n in range(1, 6)]
    assert_rows(
        windows_df.select("seq", "tick_no", col("items.seq").alias("held")), expected
    )
    assert_rows(
        read_side_table(spark, tmp_path / "out/redelivered/ticks"), RISING_TICKS[:4]
    )


@pytest.mark.parametrize("unpublished", ["ticks-last", "results", "finished"])
def test_interrupted_micro_batch_is_replayed_exactly_once(spark, tmp_path, unpublished):
    ticks_path = append_rows(tmp_path, PRICE_TICKS, RISING_TICKS[:6])
    job = signals.chunk_orders_job(spark, ticks_path, f"{tmp_path}/out")
    job.drain()
    append_rows(tmp_path, PRICE_TICKS, RISING_TICKS[6:9])
    with power_cut_before(f"/{unpublished}"):
        job.drain()
    append_rows(tmp_path, PRICE_TICKS, RISING_TICKS[9:])
    assert_rows(job.drain().select("seq"), [(4,), (8,), (12,)])


def test_retry_after_partial_delivery_creates_no_duplicates(spark, tmp_path):
    subscriptions = [("first", "Buy"), ("second", "Buy")]
    inputs = append_rows(tmp_path, PRICE_TICKS, SIX_PRICES), append_rows(
        tmp_path, SUBSCRIPTIONS, subscriptions
    )
    job = delivery.routing_job(spark, *inputs, f"{tmp_path}/out")
    with power_cut_before("=second"):
        job.drain()
    assert_rows(job.results.read().select("subscriber", "topic"), subscriptions[:1])
    assert_rows(job.drain().select("subscriber", "topic"), subscriptions)


def test_running_job_processes_new_files_and_prunes_old_state(spark, tmp_path):
    job = signals.pattern_orders_job(
        spark, append_rows(tmp_path, PRICE_TICKS, []), f"{tmp_path}/out"
    )
    query = job.start("100 milliseconds")
    try:
        for start in (0, 2, 4):
            query.processAllAvailable()
            append_rows(tmp_path, PRICE_TICKS, RISING_TICKS[start : start + 2])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        job.results.read().select("topic", "seq"), [("Buy", 4), ("Buy", 5), ("Buy", 6)]
    )
    assert len(list(tmp_path.glob("out/_progress/increment-*"))) == 1


@pytest.mark.parametrize(
    "job, tables, sql",
    [
        (signals.confidence_job, [PRICE_TICKS], SIGNAL_CONFIDENCE),
        (signals.reordered_orders_job, [PRICE_TICKS], REORDERED_ORDERS),
        (
            orders.sell_context_job,
            [PRICE_TICKS, BUY_ORDERS, SELL_ORDERS],
            SELLS_ABOVE_LAST_BUY,
        ),
        (orders.exit_alerts_job, [BUY_ORDERS, PRICE_TICKS], EXIT_ALERTS),
    ],
    ids=["confidence", "reordered", "sell_context", "exit_alerts"],
)
def test_idle_key_state_is_not_rewritten_and_can_be_restored(
    spark, tmp_path, monkeypatch, job, tables, sql
):
    monkeypatch.setattr(increments, "MIN_IDLE_RATIO", 0)
    seqs, state_dirs = count(1), []
    for batch_number, symbols in enumerate(["ABCD", "A", "BE", "A", "CBD"], start=1):
        monkeypatch.setattr(
            increments, "MIN_IDLE_BYTES", 10**9 if batch_number in (1, 4) else 0
        )
        ticks = [
            (seq, symbol, float(seq), datetime(2025, 3, 3) + timedelta(minutes=seq))
            for symbol, seq in zip(symbols * 7, seqs)
        ]
        rows_by_table = {
            PRICE_TICKS: ticks,
            BUY_ORDERS: [tick[:3] for tick in ticks[:4]],
        }
        rows_by_table[SELL_ORDERS] = [(next(seqs), "C")]
        input_paths = [
            append_rows(tmp_path, table, rows_by_table[table]) for table in tables
        ]
        result_df = job(spark, *input_paths, f"{tmp_path}/out").drain()
        state_dirs.append(max(tmp_path.glob("out/_progress/increment-*")))
    assert_matches_sql(result_df, tmp_path, sql)
    active_state_paths = [str(path) for path in state_dirs[2].glob("*-active")]
    assert (
        active_state_paths
        and spark.read.parquet(active_state_paths[0]).filter("symbol = 'D'").isEmpty()
    )


def test_backlog_is_split_by_max_increment_rows(spark, tmp_path, setting):
    for start in (10, 0, 5):
        ticks_path = append_rows(tmp_path, PRICE_TICKS, RISING_TICKS[start : start + 5])
    setting(MAX_INCREMENT_ROWS_KEY, 4)
    job = signals.chunk_orders_job(spark, ticks_path, f"{tmp_path}/out")
    job.drain()
    assert_rows(
        job.results.read_increments().select("seq", "increment"),
        [(4, 1), (8, 2), (12, 3)],
    )


def test_single_file_can_be_streamed(spark, sample_dir, tmp_path):
    job = signals.chunk_orders_job(
        spark, PRICE_TICKS.path_in(sample_dir), str(tmp_path)
    )
    assert_matches_sql(job.drain(), sample_dir, CHUNK_ORDERS)


def test_resuming_with_different_window_size_raises(spark, tmp_path):
    ticks_path = append_rows(tmp_path, PRICE_TICKS, RISING_TICKS[:6])
    output_path = f"{tmp_path}/out"
    signals.chunk_orders_job(spark, ticks_path, output_path).drain()
    append_rows(tmp_path, PRICE_TICKS, RISING_TICKS[6:])
    with pytest.raises(Exception, match="other settings"):
        signals.chunk_orders_job(spark, ticks_path, output_path, window_size=6).drain()


def test_listener_on_unknown_module_output_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="no output is named"):
        delivery.listener_trader_job(
            spark, str(tmp_path), str(tmp_path), {"Feed": "debugger"}
        )


def test_feed_trader_quarantines_invalid_messages(spark, tmp_path):
    rows = [(1, "Hello", "there"), (2, "Buy", '{"symbol":"A","price":1,"amount":2}')]
    job = delivery.feed_trader_job(
        spark, append_rows(tmp_path, BUS_MESSAGES, rows * 2), f"{tmp_path}/out"
    )
    assert_rows(job.drain(), [])
    assert_rows(
        read_side_table(spark, tmp_path / "out/rejects"),
        [(*rows[0], "undeclared_type")],
    )


def test_incremental_loads_are_idempotent_and_recover_from_failure(spark, tmp_path):
    ticks_path = append_rows(tmp_path, PRICE_TICKS, RISING_TICKS)

    def load(up_to_seq):
        return signals.load_new_ticks(
            spark, ticks_path, f"{tmp_path}/out", up_to_seq
        ).select("seq")

    assert_rows(load(5), [(4,)])
    assert_rows(load(5), [(4,)])
    with power_cut_before("/finished"):
        load(9)
    assert_rows(load(12), [(4,), (8,), (12,)])
    assert_rows(load(9), [(4,), (8,), (12,)])


@pytest.mark.parametrize("handover", [0, 2, 12])
def test_warm_start_orders_are_independent_of_handover_seq(spark, tmp_path, handover):
    ticks_path = append_rows(tmp_path, PRICE_TICKS, RISING_TICKS)
    output_path = f"{tmp_path}/out"
    result_df = signals.warm_start_job(
        spark, ticks_path, ticks_path, output_path, handover
    ).drain()
    assert_rows(result_df.select("seq"), zip(range(4, 13)))
    with pytest.raises(ValueError, match="handover"):
        signals.warm_start_job(spark, ticks_path, ticks_path, output_path, handover + 1)


def test_landing_jobs_handle_out_of_order_ticks(spark, tmp_path):
    monday = datetime(2025, 3, 3, 23, 59)
    tuesday = datetime(2025, 3, 4)
    ticks = [(9, "A", None, None), (5, "A", 2.0, tuesday), (1, "A", 1.0, monday)]
    for batch in (ticks[:2], ticks[1:]):
        ticks_path = append_rows(tmp_path, PRICE_TICKS, batch)
        ingested_df = landing.ingest_job(
            spark, ticks_path, f"{tmp_path}/landed"
        ).drain()
        latest_df = landing.latest_ticks_job(
            spark, ticks_path, f"{tmp_path}/newest"
        ).drain()
    assert_rows(ingested_df, [(*tick, tick[3] and tick[3].date()) for tick in ticks])
    assert (tmp_path / "landed/results/trade_date=2025-03-03").is_dir()
    assert_rows(latest_df, [("A", 9, None, None)])


def test_late_ticks_are_accepted_up_to_exact_watermark_delay(spark, tmp_path):
    offsets = [300, 0, -1, 301, 302, 601, 602]
    event_times = [
        datetime(2025, 3, 3) + timedelta(seconds=offset) for offset in offsets
    ]
    ticks = [
        (*tick, ts)
        for tick, ts in zip(
            make_tick_series([2.0, 1.0, 9.0, 3.0, 4.0, 1.0, 1.0]), event_times
        )
    ]
    job = signals.reordered_orders_job(
        spark, append_rows(tmp_path, PRICE_TICKS, ticks[:6]), f"{tmp_path}/out"
    )
    assert_rows(job.drain(), [])
    append_rows(tmp_path, PRICE_TICKS, ticks[6:])
    assert_rows(job.drain(), [(5, "A", 4.0, 1000, event_times[4])])
    assert_rows(read_side_table(spark, tmp_path / "out/too_late"), [ticks[2]])


def test_positions_handle_orders_with_equal_seq_across_micro_batches(spark, tmp_path):
    buys_path = append_rows(
        tmp_path, BUY_ORDERS, [(1, "A", 1.0, 2**62 + 1), (0, "A", 1.0, 0)]
    )
    job = orders.positions_job(
        spark, buys_path, append_rows(tmp_path, SELL_ORDERS, []), f"{tmp_path}/out"
    )
    job.drain()
    append_rows(tmp_path, SELL_ORDERS, [(1, "A", None, 2), (2, None, None, 5)])
    assert_rows(
        job.drain().select("side", "net_amount"),
        [("Buy", 2**62 + 1), ("Sell", 2**62 - 1)],
    )
    quarantined_df = read_side_table(spark, tmp_path / "out/quarantine").select(
        "seq", "reason"
    )
    assert_rows(quarantined_df, [(0, "bad_amount"), (2, "no_symbol")])


def test_position_int64_overflow_raises(spark, tmp_path):
    buys_path = append_rows(
        tmp_path, BUY_ORDERS, [(1, "A", 1.0, 2**62), (2, "A", 1.0, 2**62)]
    )
    sells_path = append_rows(tmp_path, SELL_ORDERS, [])
    append_rows(tmp_path, PRICE_TICKS, [])
    with pytest.raises(Exception, match="does not fit 64 bits"):
        orders.positions_job(spark, buys_path, sells_path, f"{tmp_path}/out").drain()
    with pytest.raises(Exception, match="does not fit 64 bits"):
        positions_at_latest_price(spark, tmp_path).collect()
