"""Tests for user-defined rules, chunk functions, consumers and event types."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import array_max, expr

from tests.market import SIX_PRICES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_rows,
    frame,
    get_physical_plan,
    to_tuples,
)
from tests.test_restarts import RISING_TICKS, power_cut_before
from tickloom.cli import main
from tickloom.operators.user_code import ChunkRule, select_from_chunks
from tickloom.operators.windows import get_evicted_rows
from tickloom.plans.delivery import format_message
from tickloom.plans.intake import split_registered
from tickloom.plans.price_patterns import DRAWDOWN_RULE
from tickloom.plans.ticks import sequence_by_symbol, load_valid_ticks
from tickloom.plans.user_rules import SLOW_TREND_RULES, UserRule, run_user_rules
from tickloom.sources.tables import (
    BUS_MESSAGES,
    EVENT_FIELDS,
    PRICE_SCHEMA,
    PRICE_TICKS,
)
from tickloom.streaming import user_rules
from tickloom.streaming.landing import registered_types_job
from tickloom.streaming.signals import join_orders_job
from tickloom.streaming.user_rules_sql import DEEP_FALL_ALERTS, SLOW_TREND_EVENTS


def test_rules_and_chunk_functions_run_in_batch_mode(spark, sample_dir, tmp_path):
    events = run_user_rules(
        spark, PRICE_TICKS.path_in(sample_dir), str(tmp_path), SLOW_TREND_RULES
    )
    assert_matches_sql(events, sample_dir, SLOW_TREND_EVENTS)
    drawdowns = DRAWDOWN_RULE.apply(load_valid_ticks(spark, sample_dir))
    assert_matches_sql(drawdowns, sample_dir, DEEP_FALL_ALERTS)


def test_rejects_rule_on_unknown_stream_before_reading_input(spark, tmp_path):
    with pytest.raises(ValueError, match=r"Fading reads \['Smooth'\]"):
        user_rules.user_rules_job(
            spark, f"{tmp_path}/none", str(tmp_path), SLOW_TREND_RULES[1:]
        )


def test_downstream_rule_in_join_job_keeps_window_state_across_runs(spark, tmp_path):
    def lag_price(averages):
        return get_evicted_rows(averages, 1, old="price").select(
            "seq", "symbol", expr("old AS price")
        )

    rules = [UserRule("Previous mean", "Averages", lag_price, topic="Lagging")]
    for batch in (RISING_TICKS[:6], RISING_TICKS[6:]):
        ticks_path = append_rows(tmp_path, PRICE_TICKS, batch)
        orders = join_orders_job(
            spark, ticks_path, f"{tmp_path}/out", later_rules=rules
        ).drain()
    assert_rows(orders.select("seq"), [(4,), (8,), (12,)])
    topics = spark.read.parquet(f"{tmp_path}/out/topics").select(
        "topic", "seq", "price"
    )
    assert_rows(topics, [("Lagging", 8, 2.5), ("Lagging", 12, 6.5)])


def test_interrupted_increment_is_retried_with_original_rules(spark, tmp_path):
    ticks_path = append_rows(tmp_path, PRICE_TICKS, RISING_TICKS[:5])
    output = f"{tmp_path}/out"
    with power_cut_before("/results"):
        user_rules.named_rules_job(
            spark, ticks_path, output, {"kept": 4, "retired": 2}
        ).drain()
    append_rows(tmp_path, PRICE_TICKS, RISING_TICKS[5:9])
    orders = user_rules.named_rules_job(
        spark, ticks_path, output, {"kept": 4, "added": 2}
    ).drain()
    expected = {"kept": (4, 8), "retired": (2, 4), "added": (7, 9)}
    assert_rows(
        orders.select("rule_name", "seq"),
        [(name, seq) for name in expected for seq in expected[name]],
    )


def test_failed_delivery_is_retried_with_same_increment_id_and_messages(
    spark, tmp_path
):
    received = []

    def consumer(messages, increment_id):
        received.append(
            (increment_id, sorted(seq for seq, _, _ in to_tuples(messages)))
        )
        if len(received) == 1:
            raise ConnectionError("the buyer is away")

    ticks_path = append_rows(tmp_path, PRICE_TICKS, RISING_TICKS[:9])
    job = user_rules.order_callback_job(spark, ticks_path, f"{tmp_path}/out", consumer)
    with pytest.raises(Exception, match="the buyer is away"):
        job.drain()
    append_rows(tmp_path, PRICE_TICKS, RISING_TICKS[9:])
    job.drain()
    assert received == [(1, [4, 8]), (1, [4, 8]), (2, [12])]


def test_callback_receives_order_log_messages(spark, awkward_dir):
    received = user_rules.stream_order_callbacks(spark, awkward_dir)
    assert_rows(
        received.select("seq", "message"), to_tuples(format_message(spark, awkward_dir))
    )


def test_default_consumer_prints_to_console(spark, tmp_path, capsys):
    ticks_path = append_rows(tmp_path, PRICE_TICKS, SIX_PRICES)
    main(["stream-print-orders", f"--ticks={ticks_path}", f"--output={tmp_path}/out"])
    assert capsys.readouterr().out == "[1] Buyer got a new order: 1000 BP @ $7.67\n"


def test_chunk_matrices_preserve_integers_and_distinguish_null_from_nan(spark):
    rows = [
        (2**53 + 1, "A", None),
        (2**53 + 3, "A", math.nan),
        (2**53 + 5, "A", 1.0),
        (1, None),
    ]
    rule = ChunkRule(
        size=2,
        fields=["seq", "price"],
        predicate=lambda chunks: chunks["symbol"] == "A",
        mapper=lambda chunks: {
            "last": chunks["seq"][:, -1],
            "first_price": chunks["price"][:, 0],
            "prices": np.ma.count(chunks["price"], axis=1),
        },
        schema="last BIGINT, first_price DOUBLE, prices BIGINT",
    )
    result = rule.apply(
        sequence_by_symbol(frame(spark, PRICE_SCHEMA, rows[::-1])), keep_short=True
    )
    assert_rows(result, [(2**53 + 3, None, 1), (2**53 + 5, 1.0, 1)])


def test_column_functions_on_chunks_avoid_python_udfs(spark):
    result = select_from_chunks(
        sequence_by_symbol(frame(spark, PRICE_SCHEMA, RISING_TICKS)),
        5,
        ["seq", "price"],
        predicate=lambda chunk: chunk[0]["price"] > 1,
        mapper=lambda chunk: {
            "first": chunk[0]["seq"],
            "high": array_max(chunk["price"]),
        },
    )
    assert not any(
        keyword in get_physical_plan(result) for keyword in ("Python", "Arrow")
    )
    assert_rows(result, [("A", 6, 10.0)])


@pytest.mark.parametrize("streamed", [False, True])
def test_new_event_types_require_no_code_changes(spark, tmp_path, streamed):
    halt_fields = [
        ("price", "string"),
        ("Price", "long"),
        ("seq", "long"),
        ("a.b", "double"),
    ]
    fields = [
        ("Price", "price", "double"),
        ("Odd", "at", "date"),
        ("Odd", "price", "double"),
    ]
    payload = '{"price":"none","Price":2,"seq":3,"a.b":4}'
    messages = [(1, "Price", '{"price":1}'), (2, "../Halt", payload), (3, "Odd", "{}")]
    paths = (
        append_rows(
            tmp_path, BUS_MESSAGES, [*messages, (4, "Price", payload), *messages]
        ),
        append_rows(
            tmp_path,
            EVENT_FIELDS,
            fields + [("../Halt", *field) for field in halt_fields],
        ),
        f"{tmp_path}/out",
    )
    if streamed:
        result = registered_types_job(spark, *paths).drain()
    else:
        result = split_registered(spark, *paths)
    expected = [
        (1, "price", None, None, 1.0, None),
        (2, "price", None, "none", None, None),
        (2, "Price", None, None, None, 2),
        (2, "seq", None, None, None, 3),
        (2, "a.b", None, None, 4.0, None),
        (3, None, "undeclared_type", None, None, None),
        (4, None, "bad_field", None, None, None),
    ]
    assert_rows(result.drop("event_type"), expected)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/unusable_fields/current"), fields[1:2]
    )
    assert len(list(tmp_path.glob("out/types/*"))) == 2
