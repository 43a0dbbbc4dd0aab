"""Tests for decoding untyped feeds. All malformed payloads and lines are synthetic."""

import json
import math
from random import Random

import pytest

from tests.market import SIX_PRICES
from tests.support import assert_rows, append_rows, frame, to_tuples
from tickloom.functions.json_text import with_field_kinds
from tickloom.plans.intake import load_ticker_lines, split_feed
from tickloom.plans.signals import write_chunk_orders
from tickloom.sources.lines import parse_price_lines
from tickloom.sources.messages import accepted, decode_messages
from tickloom.sources.tables import BUS_MESSAGES, TICKER_LINES
from tickloom.storage.tables import VersionedDirectory
from tickloom.streaming.signals import chunk_orders_job

VALUES = [
    *[
        "0",
        "-0",
        "7",
        "7.0",
        "7e0",
        "1E+2",
        "-1.5e-3",
        "1e999",
        "1e-999",
        "0.1234567890123456789",
    ],
    *[
        "9007199254740993",
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
    ],
    *[
        "1" * 1200,
        "07",
        "+7",
        "7.",
        ".7",
        "7e",
        "--7",
        "0x7",
        "7 7",
        "NaN",
        "-Infinity",
    ],
    *['"7"', '""', '"7|"', '"|"', '"a\\"1,"', '"\\\\"', '"\\u00e9\\ud835\\udefd"'],
    *['"$1"', '"\u2028"'],
    *['"\\x"', '"a\nb"', '"open', "'7'", "null", "true", "True"],
    *["[1, 2]", "[1,]", '{"price":1}', "{1:2}"],
]
PAYLOAD_TEMPLATES = [
    "%s",
    " \n%s\t",
    "[%s]",
    "%s x",
    "%s,",
    "%s}",
    "%s{}",
    "%s,{}",
    "/**/%s",
    "\ufeff%s",
]
INJECTION_TEMPLATES = ['%s,{"end":""}]}', '%s],"values":[{}', '%s],"other":[0']


def make_payloads():
    order_template = '{"symbol":%s,"price":%s,"amount":%s}'
    valid_payload = order_template % ('"A"', "1.5", "2")
    payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        *[t % valid_payload for t in PAYLOAD_TEMPLATES + INJECTION_TEMPLATES],
    ]
    for value in VALUES:
        payloads += [
            order_template % (value, "1", "2"),
            order_template % ('"A"', value, "2"),
            order_template % ('"A"', "1", value),
        ]
        payloads += [
            valid_payload[:-1] + f',"{name}":{value}}}'
            for name in ("price", "\\u0070rice", "Price", "")
        ]
    payloads.append(valid_payload[:-1] + ',"note":"%s"}' % ('\\"x' * 20_000))
    rng = Random(3)
    for payload in rng.choices(payloads[7:-1], k=1500):
        index = rng.randrange(len(payload))
        inserted = rng.choice(["", *'{}[]",:\\ 1e.-'])
        payloads.append(
            payload[:index] + inserted + payload[index + rng.randint(0, 1) :]
        )
    return [payload for payload in payloads if is_encodable(parse(payload))]


def is_encodable(fields):
    """Return False if `fields` has an unpaired surrogate, which Spark strings cannot represent."""
    return not any(
        "\ud800" <= char <= "\udfff" for char in json.dumps(fields, ensure_ascii=False)
    )


def parse(payload):
    """Parse a payload as a strict JSON object, returning None for anything else."""
    try:
        fields = json.loads(payload, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return fields if isinstance(fields, dict) else None


def parse_expected_order(payload):
    fields = parse(payload)
    if fields is None:
        return "bad_payload"
    symbol, price, amount = map(fields.get, ("symbol", "price", "amount"))
    has_price = type(price) in (int, float) and math.isfinite(float(str(price)))
    has_amount = type(amount) is int and -(2**63) <= amount < 2**63
    is_valid = type(symbol) is str and has_price and has_amount
    return (symbol, float(price), amount) if is_valid else "bad_field"


@pytest.fixture(scope="module")
def payloads():
    return make_payloads()


@pytest.fixture
def messages(spark, payloads):
    return frame(
        spark,
        BUS_MESSAGES.schema,
        [(seq, "Buy", text) for seq, text in enumerate(payloads)],
    )


def test_decoding_matches_strict_json_parser(messages, payloads):
    decoded_df = decode_messages(messages).select(
        "seq", "reason", "symbol", "price", "amount"
    )
    actual = {
        payloads[seq]: reason or tuple(values)
        for seq, reason, *values in to_tuples(decoded_df)
    }
    assert actual == {payload: parse_expected_order(payload) for payload in payloads}


def test_field_kinds_match_strict_json_parser(messages, payloads):
    json_types = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    for seq, actual in to_tuples(
        with_field_kinds(messages, "payload", "found").select("seq", "found")
    ):
        fields = parse(payloads[seq])
        assert (actual is None) == (fields is None), payloads[seq]
        expected = [
            (name, json_types.get(type(value), "number"))
            for name, value in (fields or {}).items()
        ]
        assert_rows([tuple(field.values()) for field in actual or []], expected)


def test_decodes_custom_event_types(spark):
    event_schemas = {"Halt": "seq BIGINT, minutes BIGINT"}
    rows = [(1, "Halt", '{"minutes":26}'), (2, "Price", '{"minutes":3}')]
    decoded_df = decode_messages(frame(spark, BUS_MESSAGES.schema, rows), event_schemas)
    assert_rows(accepted(decoded_df, "Halt", event_schemas), [(1, 26)])


def test_split_feed_writes_one_table_per_type_and_preserves_raw_rejects(
    spark, tmp_path
):
    payload = '{"symbol":"A","price":1,"amount":2}'
    rows = [
        (1, "Price", payload),
        (2, "Sell", payload),
        (3, "sell ", payload),
        (3, "sell ", payload),
    ]
    split_feed(spark, append_rows(tmp_path, BUS_MESSAGES, rows), f"{tmp_path}/out")

    def read_output(name):
        return spark.read.parquet(
            VersionedDirectory(spark, f"{tmp_path}/out/{name}").current().path
        )

    assert_rows(read_output("Price"), [(1, "A", 1.0)])
    assert_rows(read_output("Buy"), [])
    assert_rows(read_output("Sell"), [(2, "A", 1.0, 2)])
    assert_rows(read_output("rejects"), [(3, "sell ", payload, "undeclared_type")])


def test_parse_price_lines_assigns_statuses(spark):
    bad_prices = [
        "price",
        "NaN",
        "$5",
        "5d",
        "5.",
        ".5",
        "0x1p3",
        "1e999",
        "\t5",
        "5\n",
        "٥",
        "",
        "1 2",
    ]
    expected = [
        (" A , +1.5E2 ", "ok", " A ", 150.0),
        ("A,-0", "ok", "A", 0.0),
        ('"A,B",1', "field_count", None, None),
        ("", "field_count", None, None),
        (",x", "empty_symbol", None, None),
        *[(f"A,{text}", "bad_price", None, None) for text in bad_prices],
    ]
    assert_rows(parse_price_lines(frame(spark, "line STRING", expected)), expected)


def test_load_ticker_lines_registers_view_and_quarantines_invalid_lines(
    spark, tmp_path
):
    lines_path = append_rows(
        tmp_path, TICKER_LINES, [(1, "f", "A,2"), (2, "f", "A,2"), (3, "f", "A;2")]
    )
    load_ticker_lines(spark, lines_path, f"{tmp_path}/out", view="LoadedPrice")
    assert_rows(spark.table("LoadedPrice"), [(1, "A", 2.0), (2, "A", 2.0)])
    quarantine_path = (
        VersionedDirectory(spark, f"{tmp_path}/out/quarantine").current().path
    )
    assert_rows(spark.read.parquet(quarantine_path), [(3, "f", "A;2", "field_count")])


@pytest.mark.parametrize(
    "name, header, record",
    [
        ("ticks.csv", "seq,symbol,price,ts\n", "%s,%s,%s,2025-03-09T02:30:00\n"),
        ("ticks.jsonl", "", '{"seq": %s, "symbol": "%s", "price": %s}\n'),
    ],
    ids=["csv", "json"],
)
def test_jobs_enforce_declared_schema_on_text_formats(
    spark, tmp_path, name, header, record
):
    ticks_path = tmp_path / "in" / name
    order = (6, "BP", 7.67, 1000)
    ticks_path.parent.mkdir()
    ticks_path.write_text(header + "".join(record % tick for tick in SIX_PRICES))
    assert_rows(
        write_chunk_orders(spark, str(ticks_path), f"{tmp_path}/batch"), [order]
    )
    assert_rows(
        chunk_orders_job(spark, str(ticks_path), f"{tmp_path}/stream").drain(), [order]
    )

    ticks_path.write_text(header + record % (1, "BP", "cheap"))
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        write_chunk_orders(spark, str(ticks_path), f"{tmp_path}/batch")
