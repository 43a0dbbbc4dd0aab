"""Tests for idempotency and failure recovery in jobs that write tables."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, raise_error

from tests.market import SIX_PRICES
from tests.support import (
    assert_rows,
    append_rows,
    frame,
    get_physical_plan,
    run_sql,
    to_tuples,
)
from tickloom.cli import JOBS, build_parser, main
from tickloom.plans import delivery, ledger, upkeep
from tickloom.plans.upkeep_sql import RESTATED_SIGNALS
from tickloom.session import enable_cached_partition_coalescing
from tickloom.sources.tables import BUY_SCHEMA, PRICE_SCHEMA, PRICE_TICKS, STORED_PRICES
from tickloom.storage.formats import LOSSLESS_FORMATS
from tickloom.storage.scratch import (
    broadcast_if_small,
    cached,
    get_checkpoint_dir,
    materialize,
)
from tickloom.storage.tables import SnapshotTable


def test_failed_write_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), PRICE_SCHEMA)
    assert_rows(table.read(), [])
    written_df = table.write(frame(spark, PRICE_SCHEMA, SIX_PRICES))
    with pytest.raises(Exception, match="disk full"):
        table.write(
            written_df.withColumn("price", raise_error("disk full").cast("double"))
        )
    assert_rows(table.read(), SIX_PRICES)
    assert [path.name for path in tmp_path.iterdir()] == ["current"]


def test_export_rerun_leaves_no_duplicates_for_external_readers(spark, tmp_path):
    ticks_path = append_rows(tmp_path, PRICE_TICKS, SIX_PRICES)
    for _ in range(2):
        delivery.export_averages(spark, ticks_path, f"{tmp_path}/out")
    for file_format in LOSSLESS_FORMATS:
        reader = (
            spark.read.format(file_format.name)
            .schema(PRICE_SCHEMA)
            .option("header", "true")
        )
        assert_rows(
            reader.load(f"{tmp_path}/out/{file_format.name}/current"),
            [(6, "BP", 7.645)],
        )
        all_files_df = reader.load(
            f"{tmp_path}/out/{file_format.name}", recursiveFileLookup=True
        )
        assert all_files_df.count() == 1


def test_ledger_writes_daily_totals(spark, awkward_dir, tmp_path):
    ledger_df = ledger.write_ledger(
        spark, PRICE_TICKS.path_in(awkward_dir), str(tmp_path)
    )
    daily_totals = to_tuples(
        ledger_df.groupBy("trade_date").sum("cost", "market_value")
    )
    expected = [(day, cost, value, value - cost) for day, cost, value in daily_totals]
    assert_rows(spark.read.parquet(f"{tmp_path}/totals/current"), expected)


def test_cli_rerun_is_idempotent_and_preserves_unrelated_files(spark, tmp_path):
    ticks_path = append_rows(tmp_path, PRICE_TICKS, SIX_PRICES)
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    path_args = [f"--ticks={ticks_path}", f"--output={tmp_path}"]
    for _ in range(2):
        main(["chunk-orders", *path_args, "--window-size=3", "--order-size=5"])
    assert_rows(
        SnapshotTable(spark, str(tmp_path), BUY_SCHEMA).read(), [(5, "BP", 7.64, 5)]
    )
    assert unrelated_file.read_text() == "keep me"


def test_cli_drains_streaming_job(spark, tmp_path):
    ticks_path = append_rows(tmp_path, PRICE_TICKS, SIX_PRICES)
    output = tmp_path / "out"
    path_args = [f"--ticks={ticks_path}", f"--output={output}"]
    main(["stream-listeners", *path_args, '--listeners={"Buy": ["a", "b"]}'])
    deliveries_df = spark.read.parquet(f"{output}/deliveries")
    assert_rows(deliveries_df.select("subscriber", "seq"), [("a", 6), ("b", 6)])


def test_cli_prints_query_result(spark, tmp_path, capsys):
    append_rows(tmp_path, PRICE_TICKS, SIX_PRICES)
    main(["query", "--name=plans.delivery.format_message", f"--data-dir={tmp_path}"])
    assert "1000 BP @ $7.67" in capsys.readouterr().out


def test_cli_help_lists_all_jobs():
    usage = build_parser().format_help()
    assert all(name in usage for name in JOBS)


def test_upserts_are_idempotent_and_order_independent(spark, tmp_path):
    initial_path = append_rows(
        tmp_path, STORED_PRICES, [("BP", 2, None), ("RDSA", 3, 1.0)]
    )
    early_path = append_rows(tmp_path / "early", PRICE_TICKS, SIX_PRICES[:4])
    late_path = append_rows(
        tmp_path / "late", PRICE_TICKS, [*SIX_PRICES[4:], (7, "BP", -1.0)]
    )
    for ticks_path in (late_path, early_path, late_path):
        result = upkeep.upsert_prices(
            spark, ticks_path, initial_path, f"{tmp_path}/out"
        )
    assert_rows(result, [("BP", 6, 7.67), ("RDSA", 3, 1.0)])


def test_corrections_produce_restated_signals(spark, awkward_dir, tmp_path):
    corrections = upkeep.restate_signals(
        spark, PRICE_TICKS.path_in(awkward_dir), str(tmp_path)
    )
    expected = to_tuples(run_sql(awkward_dir, RESTATED_SIGNALS))
    signals = SnapshotTable(spark, f"{tmp_path}/signals", PRICE_SCHEMA).read()
    assert_rows(signals, expected)
    assert_rows(upkeep.apply_corrections(signals, corrections), expected)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("count, is_broadcast", [(1000, True), (1_000_000, False)])
def test_broadcasts_only_small_dataframes(spark, setting, count, is_broadcast):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = spark.range(10).join(
        broadcast_if_small(spark.range(count), row_bytes=16), "id"
    )
    assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


def test_small_cached_result_is_coalesced_into_one_file(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2000")
    enable_cached_partition_coalescing(session)
    with cached(
        session.range(500).groupBy(expr("id % 300").alias("key")).count()
    ) as counts:
        assert len(materialize(counts).inputFiles()) == 1


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
