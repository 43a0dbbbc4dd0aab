"""DuckDB SQL equivalents of the report queries."""

from tickloom.plans.ticks_sql import SYMBOL_WINDOW, VALID_TICKS, windows

DAILY_LEADERS = f"""
WITH days AS (
    SELECT ts::DATE AS trade_date, symbol, count(*) AS batches, count(*) FILTER (signal) AS signals
    FROM {windows(VALID_TICKS)} WHERE n % 4 = 0 AND ts IS NOT NULL GROUP BY ALL
)
SELECT trade_date,
       row_number() OVER (
           PARTITION BY trade_date ORDER BY signals / batches DESC, batches DESC, symbol
       )::INT AS rank_no,
       symbol, batches, signals, signals / batches AS signal_share
FROM days WHERE batches >= 5 AND signals >= 1 QUALIFY rank_no <= 10
"""

FEED_QUALITY = f"""
WITH ticks AS (
    SELECT *, epoch_us(max(ts) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
              - epoch_us(ts) AS delay
    FROM (SELECT *, count(*) AS copies FROM price_ticks GROUP BY ALL) {SYMBOL_WINDOW}
)
SELECT symbol, count(*) AS ticks, sum(copies - 1)::BIGINT AS repeats,
       count(*) - count(price) AS null_prices,
       count(*) FILTER (NOT isfinite(price) OR price <= 0) AS bad_prices,
       count(*) - count(ts) AS null_times, count(*) FILTER (delay > 0) AS late_ticks,
       greatest(max(delay), 0) AS max_late_micros, count(*) % 4 AS pending_ticks
FROM ticks GROUP BY symbol
"""

# Exact reference values for the two approximate reports.

SORTED_STRENGTHS = f"""
SELECT symbol, list_sort(list(mean / oldest)) AS strengths
FROM {windows(VALID_TICKS)} WHERE n >= 4 GROUP BY symbol
"""

SIGNALLING_SYMBOLS = f"""
SELECT grain, period_start, count(*) AS signals, count(DISTINCT symbol) AS symbols
FROM (
    SELECT unnest(['hour', 'day', 'all']) AS grain, symbol,
           unnest([date_trunc('hour', ts), ts::DATE::TIMESTAMP, NULL]) AS period_start
    FROM {windows(VALID_TICKS)} WHERE signal AND ts IS NOT NULL
) GROUP BY ALL
"""
