"""DuckDB reference queries for the final output of the signal streaming jobs."""

from tickloom.plans.ticks_sql import SYMBOL_WINDOW, VALID_TICKS, windows

REORDERED_ORDERS = f"""
WITH released AS (
    SELECT * FROM {VALID_TICKS} WHERE ts IS NOT NULL {SYMBOL_WINDOW}
    QUALIFY ts + INTERVAL 300 SECOND BETWEEN max(ts) OVER w AND max(ts) OVER (PARTITION BY symbol)
)
SELECT seq, symbol, price, 1000::BIGINT AS amount, ts
FROM {windows("released", order="ts, seq")} WHERE signal
"""

SIGNAL_CONFIDENCE = f"""
WITH signals AS (
    SELECT seq, symbol, price, lead(price, 4) OVER w > price AS won
    FROM {windows(VALID_TICKS)} {SYMBOL_WINDOW} QUALIFY signal
)
SELECT seq, symbol, price, count(*) OVER earlier AS settled,
       count(*) FILTER (won) OVER earlier AS wins, (wins + 1) / (settled + 2) AS confidence
FROM signals
{SYMBOL_WINDOW}, earlier AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
