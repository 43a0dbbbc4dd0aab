"""DuckDB SQL equivalent of the momentum fit."""

from tickloom.plans.ticks_sql import VALID_TICKS, windows

MOMENTUM_FIT = f"""
WITH pairs AS (
    SELECT seq, symbol, price, ln(prices[2] / prices[1]) AS x, ln(prices[3] / prices[2]) AS y
    FROM {windows(VALID_TICKS, 3)} WHERE n >= 3
)
SELECT symbol, count(*) AS pair_count, sum(x * y) / nullif(sum(x * x), 0) AS slope,
       arg_max(price, seq) * exp(slope * arg_max(y, seq)) AS next_price
FROM pairs GROUP BY symbol HAVING count(*) >= 30
"""
