"""Tests for streams with unsorted files, inputs that advance unevenly, and late-arriving rows."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_rows,
    frame,
    make_tick_series,
    to_tuples,
)
from tests.test_restarts import RISING_TICKS, power_cut_before, read_side_table
from tickloom.plans.joins_sql import SELLS_ABOVE_LAST_BUY
from tickloom.plans.signals_sql import CHUNK_ORDERS
from tickloom.sources.tables import BUY_ORDERS, PRICE_TICKS, SELL_ORDERS
from tickloom.storage.tables import AppendTable
from tickloom.streaming import arrivals, landing, orders, signals
from tickloom.streaming.increments import Progress
from tickloom.streaming.job import MAX_INCREMENT_ROWS_KEY, QUARANTINE_LATE_ROWS_KEY
from tickloom.streaming.landing_sql import HOURLY_BARS
from tickloom.streaming.orders_sql import EXIT_ALERTS, RUNNING_POSITIONS


def read_table_rows(data_dir, table):
    return to_tuples(pq.read_table(table.path_in(data_dir)))


def test_backlog_of_unsorted_files_is_split_into_increments(
    spark, sample_dir, tmp_path, setting
):
    ticks = read_table_rows(sample_dir, PRICE_TICKS)
    for half in (ticks[::2], ticks[1::2]):
        input_dir = append_rows(tmp_path, PRICE_TICKS, half)
    setting(MAX_INCREMENT_ROWS_KEY, len(ticks) // 3 + 1)
    job = signals.chunk_orders_job(spark, input_dir, f"{tmp_path}/out")
    with power_cut_before("results/increment=2"):
        job.drain()
    assert_matches_sql(job.drain(), sample_dir, CHUNK_ORDERS)
    assert_rows(
        job.results.read_increments().select("increment").distinct(), [(1,), (2,), (3,)]
    )


@pytest.mark.parametrize(
    "job, tables, sql",
    [
        (
            orders.sell_context_job,
            [PRICE_TICKS, BUY_ORDERS, SELL_ORDERS],
            SELLS_ABOVE_LAST_BUY,
        ),
        (orders.positions_job, [BUY_ORDERS, SELL_ORDERS], RUNNING_POSITIONS),
        (orders.exit_alerts_job, [BUY_ORDERS, PRICE_TICKS], EXIT_ALERTS),
    ],
    ids=["sell_context", "positions", "exit_alerts"],
)
def test_inputs_split_at_different_seqs_match_reference_sql(
    spark, awkward_dir, tmp_path, setting, job, tables, sql
):
    setting(MAX_INCREMENT_ROWS_KEY, 350)
    rows = {
        table: sorted(read_table_rows(awkward_dir, table), key=lambda r: r[0])
        for table in tables
    }
    split_at = {
        table: len(rows[table]) * fifths // 5
        for table, fifths in zip(tables, (4, 1, 3))
    }
    input_dirs = [
        append_rows(tmp_path, table, rows[table][: split_at[table]]) for table in tables
    ]
    job(spark, *input_dirs, f"{tmp_path}/out").drain(more_to_come=True)
    for table in tables:
        append_rows(tmp_path, table, rows[table][split_at[table] :])
    assert_matches_sql(
        job(spark, *input_dirs, f"{tmp_path}/out").drain(), awkward_dir, sql
    )


def test_buffered_rows_survive_failure_at_end_of_drain(spark, tmp_path):
    buys_dir = append_rows(tmp_path, BUY_ORDERS, [(1, "A", 1.0, 5), (3, "A", 1.0, 5)])
    sells_dir = append_rows(tmp_path, SELL_ORDERS, [(2, "A", 1.0, 1)])
    job = orders.positions_job(spark, buys_dir, sells_dir, f"{tmp_path}/out")
    with power_cut_before("increment-000000002/finished"):
        job.drain()
    append_rows(tmp_path, SELL_ORDERS, [(4, "A", 1.0, 2)])
    assert_rows(
        job.drain().select("seq", "net_amount"), [(1, 5), (2, 4), (3, 9), (4, 7)]
    )


def test_allows_out_of_order_arrival_across_symbols(spark, tmp_path):
    for symbol, start in (("A", 11), ("B", 1)):
        input_dir = append_rows(
            tmp_path, PRICE_TICKS, make_tick_series([1.0, 2.0, 3.0, 4.0], symbol, start)
        )
        orders_df = signals.chunk_orders_job(
            spark, input_dir, f"{tmp_path}/out"
        ).drain()
    assert_rows(orders_df.select("symbol", "seq"), [("A", 14), ("B", 4)])


def test_out_of_order_tick_within_symbol_fails_job_until_quarantined(
    spark, tmp_path, setting
):
    input_dir = append_rows(tmp_path, PRICE_TICKS, RISING_TICKS[1:4])
    job = signals.chunk_orders_job(spark, input_dir, f"{tmp_path}/out")
    job.drain()
    append_rows(tmp_path, PRICE_TICKS, [RISING_TICKS[0], RISING_TICKS[4]])
    with pytest.raises(Exception, match="seq 1 of ticks arrived after later rows"):
        job.drain()
    setting(QUARANTINE_LATE_ROWS_KEY, "true")
    assert_rows(job.drain().select("seq"), [(5,)])
    assert_rows(
        read_side_table(spark, tmp_path / "out/out_of_order/ticks"), RISING_TICKS[:1]
    )


def test_old_duplicate_lookup_skips_unrelated_increments(spark, tmp_path):
    log = arrivals.ArrivalLog(
        AppendTable(spark, str(tmp_path), arrivals.LOG_ENTRY_SCHEMA), []
    )
    for increment in (1, 2, 3):
        log = log.extended(increment, 10 * increment, 10 * increment + 9)
    # Increment 2 is never written, so reading it would fail.
    for increment in (1, 3):
        log.table.append(
            frame(spark, arrivals.LOG_ENTRY_SCHEMA, [(0, 10 * increment, 7)]), increment
        )
    flagged = log.with_repeats_marked(
        frame(spark, arrivals.LOG_ENTRY_SCHEMA, [(0, 10, 7), (0, 31, 7)])
    )
    assert_rows(flagged.select("seq", arrivals.IS_REPEAT), [(10, True), (31, False)])


def test_old_duplicate_does_not_widen_increment_seq_range(spark, tmp_path):
    for ticks in (RISING_TICKS[:4], [RISING_TICKS[0], *RISING_TICKS[4:8]]):
        input_dir = append_rows(tmp_path, PRICE_TICKS, ticks)
        ingested = landing.ingest_job(spark, input_dir, f"{tmp_path}/out").drain()
    assert_rows(ingested.select("seq", "symbol", "price"), RISING_TICKS[:8])
    assert Progress(spark, f"{tmp_path}/out").notes(2) == {
        "spans": [[1, 1, 1, 4], [2, 2, 5, 8]]
    }


def test_span_list_is_bounded_and_covers_all_seqs():
    log = arrivals.ArrivalLog(None, [])
    for increment in range(1, 2001):
        log = log.extended(increment, increment, increment)
    assert len(log.spans) == arrivals.MAX_SPANS
    assert [n for span in log.spans for n in range(span.low, span.high + 1)] == [
        *range(1, 2001)
    ]
    assert max(span.last - span.first for span in log.spans) < 20


def test_single_tick_upsert_rewrites_only_one_bucket(spark, tmp_path):
    def upsert_ticks(ticks, buckets=8):
        input_dir = append_rows(tmp_path, PRICE_TICKS, ticks)
        landing.latest_ticks_job(spark, input_dir, f"{tmp_path}/out", buckets).drain()
        return set(tmp_path.glob("out/results/part=*/*.parquet"))

    files_before = upsert_ticks([(seq, f"S{seq}", 1.0) for seq in range(400)])
    files_after = upsert_ticks([(999, "S7", 2.0)])
    assert (len(files_before), len(files_after - files_before)) == (8, 1)
    table = spark.read.parquet(f"{tmp_path}/out/results")
    assert_rows(table.groupBy("price").count(), [(1.0, 399), (2.0, 1)])
    assert Progress(spark, f"{tmp_path}/out").outdated() == [
        f"{tmp_path}/out/_progress/increment-000000001"
    ]
    with pytest.raises(ValueError, match="other settings"):
        upsert_ticks([], buckets=4)


def test_bars_count_late_and_duplicate_ticks_exactly_once_after_failure(
    spark, tmp_path
):
    monday = datetime(2025, 3, 3, 9, 30)
    tuesday = datetime(2025, 3, 4, 9)
    initial_ticks = [(1, "A", 2.0, monday), (2, "A", 3.0, tuesday)]
    job = landing.hourly_bars_job(
        spark, append_rows(tmp_path, PRICE_TICKS, initial_ticks), f"{tmp_path}/out"
    )
    job.drain()
    late_ticks = [(3, "A", 8.0, monday.replace(minute=1)), (4, "A", 1.0, tuesday)]
    append_rows(tmp_path, PRICE_TICKS, initial_ticks + late_ticks)
    with power_cut_before(f"results/part={(tuesday - datetime(1970, 1, 1)).days}"):
        job.drain()
    assert_matches_sql(job.drain().drop("opened", "closed"), tmp_path, HOURLY_BARS)
