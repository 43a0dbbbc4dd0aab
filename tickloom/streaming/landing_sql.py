"""DuckDB reference queries for the price feed ingestion jobs."""

from tickloom.plans.ticks_sql import VALID_TICKS

LANDED_TICKS = (
    "SELECT DISTINCT seq, symbol, price, ts, ts::DATE AS trade_date FROM price_ticks"
)

ROWS_PER_SYMBOL = (
    "SELECT symbol, count(*) FROM price_ticks WHERE symbol IS NOT NULL GROUP BY ALL"
)

HOURLY_BARS = f"""
SELECT symbol, date_trunc('hour', ts) AS bar_start, first(price ORDER BY ts, seq) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY ts, seq) AS close_price, avg(price) AS mean_price, count(*) AS tick_count
FROM {VALID_TICKS} WHERE ts IS NOT NULL GROUP BY ALL
"""
