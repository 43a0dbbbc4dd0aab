"""DuckDB SQL reference queries for the rolling statistics."""

from tickloom.plans.ticks_sql import (
    SYMBOL_WINDOW,
    VALID_TICKS,
    ordered_sum_sql,
    windows,
)

LONG_WINDOW_STATS = f"""
SELECT seq, symbol, count(*) OVER w AS tick_count, avg(price) OVER w AS mean_price,
       min(price) OVER w AS low_price, max(price) OVER w AS high_price
FROM {VALID_TICKS} WINDOW w AS (PARTITION BY symbol ORDER BY seq ROWS 999 PRECEDING)
"""

EXPONENTIAL_AVERAGES = f"""
SELECT seq, symbol, price,
       list_reduce(history, lambda average, p: 0.4e0 * p + (1 - 0.4e0) * average) AS fast_average,
       list_reduce(history, lambda average, p: 2e-3 * p + (1 - 2e-3) * average) AS slow_average
FROM (SELECT *, list(price) OVER w AS history FROM {VALID_TICKS} {SYMBOL_WINDOW})
"""

CROSSOVERS = f"""
WITH means AS (
    SELECT seq, symbol, price, {ordered_sum_sql("prices[13:16]")} / 4 AS fast_mean, mean AS slow_mean,
           fast_mean > slow_mean * 1.000000001e0 AS high
    FROM {windows(VALID_TICKS, 16)} WHERE n >= 16
)
SELECT seq, symbol, if(high, 'Buy', 'Sell') AS side, price, 1000::BIGINT AS amount, fast_mean,
       slow_mean
FROM means {SYMBOL_WINDOW} QUALIFY high != lag(high) OVER w
"""

SPIKES = f"""
SELECT seq, symbol, price, list_sort(prices[1:15])[8] AS median_price,
       if(price > median_price, 'up', 'down') AS direction
FROM {windows(VALID_TICKS, 16)}
WHERE n >= 16 AND (price > 2 * median_price OR price < median_price / 2)
"""

AVERAGE_CASCADE = f"""
WITH RECURSIVE levels AS (
    SELECT 0 AS level_no, seq, symbol, price, false AS rising FROM {VALID_TICKS}
    UNION ALL
    SELECT level_no + 1, seq, symbol, mean, signal FROM {windows("levels")} WHERE n % 4 = 0
)
SELECT * FROM levels WHERE level_no > 0
"""
