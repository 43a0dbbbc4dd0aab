"""Small synthetic market tables with a high proportion of edge-case rows."""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import append_rows
from tickloom.sources import tables

# Canonical example: six prices, where the four BP prices trigger one order.
SIX_PRICES = [
    (1, "BP", 7.61),
    (2, "RDSA", 2101.00),
    (3, "RDSA", 2209.00),
    (4, "BP", 7.66),
    (5, "BP", 7.64),
    (6, "BP", 7.67),
]

SYMBOL_WEIGHTS = {
    "HOT": 40,
    None: 14,
    "": 14,
    "hot": 8,
    " HOT": 6,
    'Ü,"株"\r\n': 6,
    "RARE": 0.5,
}
# Greater than 2^53, so any cast to double causes detectable precision loss.
FIRST_SEQ = 2**60 + 1
# Shortly before daylight saving time starts in the test session's time zone.
MARKET_OPEN = datetime(2025, 3, 9, 0, 30)

RULES = [
    (7, "Late", "delay", 2, None, 2),
    (2, None, "average", 2, None, None),
    (3, "Buy", "tumbling", 4, 1000, None),
    (4, "Buy", "sliding", 3, 2_000_000_000, 7),
    (5, "", "tumbling", 20, 5, None),
    (6, "a/b ü", "sliding", 19, 5, None),
    (8, "Loop", "delay", 1, None, 8),
    (9, "Typo", "Delay", 1, None, None),
]


def write_edge_case_market_data(data_dir: Path, size: int = 500) -> str:
    random = Random(5)

    def random_symbol() -> str | None:
        return random.choices(list(SYMBOL_WEIGHTS), list(SYMBOL_WEIGHTS.values()))[0]

    def sample_value(typical: object, *edge_cases: object) -> object:
        return typical if random.random() < 0.88 else random.choice(edge_cases)

    def random_price(step: int) -> float | None:
        typical = round(10 + math.sin(step / 9) + random.randint(-1, 1) / 10, 1)
        return sample_value(
            typical, None, None, math.nan, math.inf, 0.0, -3.5, 100.0, 0.5
        )

    def random_time(step: int) -> datetime | None:
        sent_at = MARKET_OPEN + timedelta(minutes=step // 2)
        return sample_value(
            sent_at,
            None,
            *[sent_at - timedelta(minutes=delay) for delay in (3, 5, 6, 3000)],
        )

    def random_amount() -> int | None:
        return sample_value(
            random.choice([1, 500, 2500, 5000]), None, 0, -7, 10_000, 2**53 + 1
        )

    def shuffle_with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + random.choices(rows, k=len(rows) // 8)
        return random.sample(rows, len(rows))

    def random_message(step: int) -> tuple:
        fields = {
            "symbol": random_symbol(),
            "price": round(10 + math.sin(step), 1),
            "amount": random_amount(),
        }
        payload = json.dumps(fields)
        tag = sample_value("Price", "Buy", "Buy", "Sell", "price", None)
        return (
            FIRST_SEQ + step,
            tag,
            sample_value(payload, None, payload[:-1], "[]", '{"price":"1"}'),
        )

    ticks = [
        (FIRST_SEQ + step, random_symbol(), random_price(step), random_time(step))
        for step in range(size)
    ]
    append_rows(data_dir, tables.PRICE_TICKS, shuffle_with_duplicates(ticks))
    for table in (tables.BUY_ORDERS, tables.SELL_ORDERS):
        steps = random.sample(range(size), size // 2)
        orders = [
            (*ticks[step][:2], random_price(step), random_amount(), random_time(step))
            for step in steps
        ]
        append_rows(
            data_dir,
            table,
            shuffle_with_duplicates(
                [*orders, (5, "UNQUOTED", 1.0, 1), (6, "HOT", 9.0, 1)]
            ),
        )
    append_rows(
        data_dir,
        tables.BUS_MESSAGES,
        shuffle_with_duplicates([random_message(step) for step in range(size)]),
    )

    event_types = ["view", "click", "purchase", "View", None]
    events = [
        (
            step // 3,
            random_time(step // 3),
            sample_value(1, 2, None),
            random.choice(event_types),
            random_price(step),
        )
        for step in range(size)
    ]
    append_rows(data_dir, tables.USER_EVENTS, shuffle_with_duplicates(events))

    lines = [
        "A,1",
        " A , -2.5e1 ",
        "",
        "A",
        "A,1,",
        ",1",
        "A,",
        "A,1.",
        "A,NaN",
        "A,1e999",
    ]
    append_rows(
        data_dir,
        tables.TICKER_LINES,
        [(seq, "a.txt", line) for seq, line in enumerate(lines)],
    )
    stored_prices = [
        ("HOT", 1, None),
        ("", FIRST_SEQ + size, 4.0),
        ("RETIRED", 2, None),
    ]
    append_rows(data_dir, tables.STORED_PRICES, stored_prices)
    append_rows(data_dir, tables.RULE_SETTINGS, RULES)
    subscriptions = [
        ("a/b ü", "Buy"),
        ("a/b ü", "Buy"),
        ("", "Averages"),
        ("x", "Delayed"),
        ("x", "Buy"),
    ]
    append_rows(
        data_dir,
        tables.SUBSCRIPTIONS,
        [*subscriptions, ("y", "buy"), ("y", None), ("z" * 300, "Feed")],
    )
    event_fields = [
        ("Price", "symbol", "string"),
        ("Price", "price", "double"),
        ("Buy", "x", "long"),
    ]
    append_rows(data_dir, tables.EVENT_FIELDS, event_fields)
    return str(data_dir)
