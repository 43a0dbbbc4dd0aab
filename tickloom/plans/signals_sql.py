"""DuckDB SQL equivalents of the queries that generate the trend rule's orders."""

from tickloom.plans.ticks_sql import (
    ALL_TICKS,
    TICKS_WITH_SYMBOL,
    VALID_TICKS,
    greater_than_sql,
    windows,
)

_ORDER_COLUMNS = "seq, symbol, price, 1000::BIGINT AS amount"
_IS_RISING_WINDOW = (
    f"list_count(prices) = 4 AND {greater_than_sql('total', '4 * oldest')}"
)

CHUNK_ORDERS = f"SELECT {_ORDER_COLUMNS} FROM {windows(ALL_TICKS)} WHERE signal"

JOIN_ORDERS = f"SELECT {_ORDER_COLUMNS} FROM {windows(TICKS_WITH_SYMBOL)} WHERE signal"

PATTERN_ORDERS = f"SELECT {_ORDER_COLUMNS} FROM {windows(TICKS_WITH_SYMBOL)} WHERE {_IS_RISING_WINDOW}"

SPACED_ORDERS = f"""
WITH RECURSIVE candidates AS MATERIALIZED (
    SELECT seq, symbol, price, n FROM {windows(VALID_TICKS)} WHERE {_IS_RISING_WINDOW}
), successors AS MATERIALIZED (
    SELECT c.seq, later.seq AS next_seq
    FROM candidates c ASOF JOIN candidates later ON c.symbol = later.symbol AND c.n + 4 <= later.n
), placed AS (
    SELECT min(seq) AS seq FROM candidates GROUP BY symbol
    UNION ALL
    SELECT next_seq FROM placed JOIN successors USING (seq)
)
SELECT {_ORDER_COLUMNS} FROM placed JOIN candidates USING (seq)
"""

_USER_EVENTS = (
    "(SELECT DISTINCT event_id AS seq, user_id AS symbol, value AS price FROM events)"
)

USER_VALUE_TRENDS = f"""
SELECT symbol AS user_id, n // 4 - 1 AS batch_no, seq AS event_id, price AS value,
       1000::BIGINT AS amount
FROM {windows(_USER_EVENTS, order="seq, price NULLS FIRST")} WHERE signal
"""
