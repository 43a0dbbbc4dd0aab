"""DuckDB SQL equivalents of the order accounting queries."""

from tickloom.plans.ticks_sql import IS_VALID_TICK, ORDERS, VALID_TICKS

VALUED_POSITIONS = f"""
WITH positions AS (
    SELECT symbol, sum(if(side = 'Buy', amount, 0))::BIGINT AS bought,
           sum(if(side = 'Sell', amount, 0))::BIGINT AS sold,
           sum(if(side = 'Buy', price * amount, 0)) AS buy_value,
           sum(if(side = 'Sell', price * amount, 0)) AS sell_value, bought - sold AS net_amount
    FROM {ORDERS} WHERE {IS_VALID_TICK} AND amount > 0 GROUP BY symbol
), prices AS (
    SELECT symbol, arg_max(price, seq) AS latest_price FROM {VALID_TICKS} GROUP BY symbol
)
SELECT *, net_amount * latest_price AS market_value FROM positions LEFT JOIN prices USING (symbol)
"""

LIMIT_DECISIONS = f"""
WITH histories AS (
    SELECT *, list(if(side = 'Buy', amount, -amount)::HUGEINT) OVER w AS changes
    FROM {ORDERS} WHERE symbol IS NOT NULL AND amount > 0
    WINDOW w AS (PARTITION BY symbol ORDER BY seq, side)
), holdings AS (
    SELECT *, list_reduce(
        list_prepend(0, changes),
        lambda held, change: if(held + change BETWEEN 0 AND 10000, held + change, held)
    )::BIGINT AS holding
    FROM histories
)
SELECT side, seq, symbol, amount, holding != lag(holding, 1, 0) OVER w AS accepted, holding
FROM holdings WINDOW w AS (PARTITION BY symbol ORDER BY seq, side)
"""

SHARE_PAIRINGS = f"""
WITH ranges AS (
    SELECT *, sum(amount) OVER (PARTITION BY symbol, side ORDER BY seq) AS last_share
    FROM {ORDERS} WHERE {IS_VALID_TICK} AND amount > 0
)
SELECT b.symbol, b.seq AS buy_seq, s.seq AS sell_seq, b.price AS buy_price, s.price AS sell_price,
       (least(b.last_share, s.last_share)
        - greatest(b.last_share - b.amount, s.last_share - s.amount))::BIGINT AS matched_amount,
       (s.price - b.price) * matched_amount AS profit
FROM ranges b JOIN ranges s
  ON b.symbol = s.symbol AND b.last_share - b.amount < s.last_share
 AND s.last_share - s.amount < b.last_share
WHERE b.side = 'Buy' AND s.side = 'Sell'
"""
