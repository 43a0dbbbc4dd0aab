"""Tests for output formats, message serialization and topic routing."""

import json
import math
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest

from tests.market import SIX_PRICES
from tests.support import assert_rows, append_rows, frame, run_sql, to_tuples
from tickloom.functions.number_text import with_number_text
from tickloom.plans import delivery
from tickloom.plans.delivery_sql import RULE_RESULTS
from tickloom.plans.signals_sql import JOIN_ORDERS
from tickloom.sinks import topics
from tickloom.sources.tables import BUY_ORDERS, PRICE_SCHEMA, PRICE_TICKS, SUBSCRIPTIONS
from tickloom.storage.formats import LOSSLESS_FORMATS
from tickloom.storage.tables import SnapshotTable, VersionedDirectory


def get_current_version_dir(spark, path):
    return Path(VersionedDirectory(spark, str(path)).current().path)


def number_text(value):
    if value is None or not math.isfinite(value):
        return json.dumps(value)
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    exact = Decimal(repr(value)).normalize()
    first, *rest = map(str, exact.as_tuple().digits)
    return f"{'-' * (value < 0)}{first}.{''.join(rest) or 0}E{exact.adjusted()}"


@pytest.mark.parametrize("file_format", LOSSLESS_FORMATS, ids=lambda fmt: fmt.name)
def test_formats_round_trip_losslessly(spark, tmp_path, file_format):
    symbols = [
        None,
        "",
        " ",
        " A ",
        "A,B",
        '"',
        '""',
        '"A"',
        'A"B',
        "\\",
        '\\"',
        "#A",
        "null",
        "\\N",
    ]
    symbols += [
        "A\nB",
        "A\r\nB",
        "A\rB",
        "A\r",
        "\n",
        "\t",
        "A\x00B",
        "\ufeffA",
        "株𝛽\u2028",
        "symbol",
    ]
    prices = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
    ]
    rows = [
        (2**63 - 1 - n, symbol, prices[n % len(prices)])
        for n, symbol in enumerate(symbols)
    ]
    table = SnapshotTable(spark, str(tmp_path), PRICE_SCHEMA, file_format=file_format)
    assert sorted(
        map(repr, to_tuples(table.write(frame(spark, PRICE_SCHEMA, rows))))
    ) == sorted(map(repr, rows))


def test_envelopes_deserialize_to_rule_results(spark, data_dir):
    decoded_rows = []
    for topic, seq, payload in to_tuples(delivery.topic_envelope(spark, data_dir)):
        fields = json.loads(payload, parse_constant=pytest.fail)
        assert set(fields) == {"symbol", "price"} | (
            {"amount"} if topic == "Buy" else set()
        )
        price = None if fields["price"] is None else float(fields["price"])
        decoded_rows.append((topic, seq, fields["symbol"], price, fields.get("amount")))
    assert_rows(decoded_rows, to_tuples(run_sql(data_dir, RULE_RESULTS)))


def test_numbers_use_shortest_round_trip_representation(spark):
    values = [
        0.0,
        -0.0,
        12.0,
        0.001,
        1.5e-4,
        9999999.9,
        1e7,
        -2e23,
        2.0**-44,
        math.inf,
        math.nan,
    ]
    values += (10.0 ** np.random.default_rng(0).uniform(-20, 30, 2000)).tolist()
    formatted_df = with_number_text(
        frame(spark, "value DOUBLE", zip(values)), "value", "text"
    )
    assert_rows(formatted_df.select("text"), zip(map(number_text, values)))


def test_formats_one_message_per_order(spark, data_dir):
    expected = [
        (seq, f"Buyer got a new order: {amount} {symbol} @ ${number_text(price)}")
        for seq, symbol, price, amount in to_tuples(run_sql(data_dir, JOIN_ORDERS))
    ]
    assert_rows(delivery.format_message(spark, data_dir), expected)


def test_order_log_is_written_as_plain_text(spark, tmp_path):
    delivery.write_order_log(
        spark, append_rows(tmp_path, PRICE_TICKS, SIX_PRICES), f"{tmp_path}/out"
    )
    files = get_current_version_dir(spark, tmp_path / "out/text").glob("part-*")
    assert (
        "".join(file.read_text() for file in files)
        == "Buyer got a new order: 1000 BP @ $7.67\n"
    )


def test_debug_log_includes_all_events_except_orders(spark, tmp_path):
    append_rows(
        tmp_path, PRICE_TICKS, [*SIX_PRICES, (7, None, math.nan), (7, None, math.nan)]
    )
    expected = [
        *[
            (seq, f'Got a Feed: {{"symbol":"{s}","price":{p}}}')
            for seq, s, p in SIX_PRICES
        ],
        (7, 'Got a Feed: {"symbol":null,"price":"NaN"}'),
        (6, 'Got a Delayed: {"symbol":"BP","price":7.61}'),
        (6, 'Got a Averages: {"symbol":"BP","price":7.645}'),
    ]
    assert_rows(delivery.debug_log(spark, tmp_path).drop("topic"), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_deliveries_are_partitioned_by_subscriber_and_topic(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(topics, "MAX_BROADCAST_ROUTE_BYTES", broadcast_bytes)
    subscriptions = [
        ("desk", "Buy"),
        ("desk", "Buy"),
        ("desk", "Delayed"),
        ("../up", "Buy"),
        ("idle", "*"),
    ]
    inputs = append_rows(tmp_path, PRICE_TICKS, SIX_PRICES), append_rows(
        tmp_path, SUBSCRIPTIONS, subscriptions
    )
    delivered_df = delivery.route_results(spark, *inputs, f"{tmp_path}/out")
    assert_rows(delivered_df.select("subscriber", "topic"), subscriptions[1:4])

    deliveries_dir = get_current_version_dir(spark, tmp_path / "out/deliveries")
    assert len(list(deliveries_dir.glob("subscriber_folder=*"))) == 2
    desk_topics = {
        path.name for path in (deliveries_dir / "subscriber_folder=desk").iterdir()
    }
    assert desk_topics == {"topic_folder=Buy", "topic_folder=Delayed"}
    assert_rows(
        spark.read.parquet(
            str(get_current_version_dir(spark, tmp_path / "out/unserved"))
        ),
        subscriptions[4:],
    )


def test_nothing_is_delivered_without_subscribers(spark, tmp_path):
    inputs = append_rows(tmp_path, PRICE_TICKS, SIX_PRICES), append_rows(
        tmp_path, SUBSCRIPTIONS, []
    )
    assert_rows(delivery.route_results(spark, *inputs, f"{tmp_path}/out"), [])


def test_external_orders_are_merged_but_not_published(spark, tmp_path):
    order = (6, "BP", 7.67, 1000)
    inputs = append_rows(tmp_path, PRICE_TICKS, SIX_PRICES), append_rows(
        tmp_path, BUY_ORDERS, [order]
    )
    merged_df = delivery.merge_buy_streams(spark, *inputs, f"{tmp_path}/out")
    assert_rows(merged_df, [("rule", *order), ("outside", *order)])
    published_df = spark.read.parquet(
        str(get_current_version_dir(spark, tmp_path / "out/topics"))
    )
    assert_rows(published_df.drop("topic_folder"), [("Buy", *order)])
