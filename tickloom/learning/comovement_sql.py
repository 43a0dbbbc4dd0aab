"""DuckDB SQL equivalent of the co-moving symbol groups."""

from tickloom.plans.ticks_sql import VALID_TICKS

COMOVING_GROUPS = f"""
WITH RECURSIVE closes AS (
    SELECT symbol, date_trunc('hour', ts) AS hour, arg_max(price, (ts, seq)) AS price
    FROM {VALID_TICKS} WHERE ts IS NOT NULL GROUP BY ALL
), returns AS (
    SELECT c.symbol, c.hour, ln(c.price / before.price) AS change
    FROM closes c JOIN closes before
      ON c.symbol = before.symbol AND c.hour = before.hour + INTERVAL 1 HOUR
    QUALIFY count(*) OVER (PARTITION BY c.symbol) >= 40
), linked AS MATERIALIZED (
    SELECT a.symbol, b.symbol AS other
    FROM returns a JOIN returns b ON a.hour = b.hour AND a.symbol != b.symbol GROUP BY ALL
    HAVING count(*) >= 40 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)
       AND corr(a.change, b.change) >= 0.75
), reachable AS (
    SELECT symbol, other FROM linked
    UNION
    SELECT r.symbol, l.other FROM reachable r JOIN linked l ON r.other = l.symbol
)
SELECT symbol, links, min(other) AS group_symbol, count(*) AS group_size
FROM reachable JOIN (SELECT symbol, count(*) AS links FROM linked GROUP BY symbol) USING (symbol)
GROUP BY ALL
"""
