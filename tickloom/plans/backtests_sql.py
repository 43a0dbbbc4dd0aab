"""DuckDB SQL reference queries for the backtests."""

from tickloom.plans.ticks_sql import SYMBOL_WINDOW, VALID_TICKS, windows

FORWARD_RETURNS = f"""
WITH signals AS (
    SELECT seq, symbol, price, lead(price, 1) OVER w / price AS ratio_1,
           lead(price, 4) OVER w / price AS ratio_4, lead(price, 16) OVER w / price AS ratio_16,
           ts + INTERVAL 1 HOUR AS due
    FROM {windows(VALID_TICKS)} {SYMBOL_WINDOW} QUALIFY signal
), timed AS (
    SELECT symbol, ts, arg_max(price, seq) AS price FROM {VALID_TICKS} GROUP BY symbol, ts
)
SELECT s.* EXCLUDE (due), t.price / s.price AS ratio_hour
FROM signals s ASOF LEFT JOIN timed t ON s.symbol = t.symbol AND s.due >= t.ts
"""

TRADES = f"""
WITH moves AS (
    SELECT seq, symbol, price, signal FROM {windows(VALID_TICKS)}
    WHERE n % 4 = 0 AND mean != oldest
), paired AS (
    SELECT up.*, down.seq AS exit_seq, down.price AS exit_price
    FROM (SELECT * FROM moves WHERE signal) up
    ASOF LEFT JOIN (SELECT * FROM moves WHERE NOT signal) down
      ON up.symbol = down.symbol AND up.seq < down.seq
)
SELECT symbol, min(seq) AS entry_seq, arg_min(price, seq) AS entry_price, exit_seq, exit_price,
       (exit_price - entry_price) * 1000 AS profit
FROM paired GROUP BY symbol, exit_seq, exit_price
"""


def _sweep_row_sql(variant: str, size: int) -> str:
    window_filter = f"n % {size} = 0" if variant == "tumbling" else f"n >= {size}"
    signal_condition = "signal" if variant == "tumbling" else f"total > {size} * oldest"
    return f"""
    SELECT '{variant}' AS variant, {size} AS window_size, count(*) AS window_count,
           count(*) FILTER (fires) AS signals, count(DISTINCT symbol) FILTER (fires) AS symbols,
           count(won) FILTER (fires) AS settled, count(*) FILTER (fires AND won) AS wins
    FROM (
        SELECT symbol, n, {signal_condition} AS fires, lead(price, {size}) OVER w > price AS won
        FROM {windows(VALID_TICKS, size)} {SYMBOL_WINDOW}
    ) WHERE {window_filter}
    """


SIZE_SWEEP = " UNION ALL ".join(
    _sweep_row_sql(variant, size)
    for variant in ("tumbling", "sliding")
    for size in (2, 3, 4, 8, 16, 32, 64)
)


def _train_test_counts_sql(size: int) -> str:
    return f"""
    SELECT name AS symbol, {size} AS window_size,
           count(won) FILTER (signal AND train) AS train_signals,
           count(*) FILTER (signal AND train AND won) AS train_wins,
           count(won) FILTER (signal AND NOT train) AS test_signals,
           count(*) FILTER (signal AND NOT train AND won) AS test_wins
    FROM (
        SELECT name, train, signal, lead(price, {size}) OVER w > price AS won
        FROM {windows("spans", size)} {SYMBOL_WINDOW}
    ) GROUP BY name
    """


SELECTED_SIZES = f"""
WITH marked AS (
    SELECT seq, price, symbol AS name,
           row_number() OVER w <= 3 * count(*) OVER (PARTITION BY symbol) // 4 AS train
    FROM {VALID_TICKS} {SYMBOL_WINDOW} QUALIFY count(*) OVER (PARTITION BY symbol) >= 100
), spans AS (
    SELECT *, struct_pack(name, train) AS symbol FROM marked
)
SELECT * FROM ({" UNION ALL ".join(_train_test_counts_sql(size) for size in (2, 3, 4, 8, 16))})
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY (train_wins + 1) / (train_signals + 2) DESC, window_size
) = 1
"""
