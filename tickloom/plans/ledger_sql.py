"""DuckDB SQL equivalent of the daily ledger query."""

from tickloom.plans.ticks_sql import VALID_TICKS, windows

DAILY_LEDGER = f"""
WITH timed AS (SELECT *, ts::DATE AS trade_date FROM {VALID_TICKS} WHERE ts IS NOT NULL),
closes AS (
    SELECT symbol, trade_date, last(price ORDER BY ts, seq) AS close_price FROM timed GROUP BY ALL
), holdings AS (
    SELECT dates.trade_date, symbol,
           count(*) FILTER (bought.trade_date = dates.trade_date) AS orders,
           1000 * count(*) AS shares, sum(price * 1000) AS cost
    FROM (SELECT DISTINCT trade_date FROM timed) dates
    JOIN (FROM {windows("timed")} WHERE signal) bought ON bought.trade_date <= dates.trade_date
    GROUP BY dates.trade_date, symbol
)
SELECT holdings.*, close_price, shares * close_price AS market_value,
       market_value / cost AS value_ratio
FROM holdings ASOF JOIN closes USING (symbol, trade_date)
"""
