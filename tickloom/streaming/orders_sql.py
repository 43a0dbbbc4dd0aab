"""DuckDB reference queries for the final output of the order streaming jobs."""

from tickloom.plans.ticks_sql import BUYS, IS_VALID_TICK, ORDERS, VALID_TICKS

RUNNING_POSITIONS = f"""
SELECT side, seq, symbol, amount,
       sum(if(side = 'Buy', amount, -amount)) OVER (PARTITION BY symbol ORDER BY seq, side)::BIGINT
           AS net_amount
FROM {ORDERS} WHERE symbol IS NOT NULL AND amount > 0
"""

EXIT_ALERTS = f"""
SELECT b.seq, b.symbol, b.price, b.amount, min(t.seq) AS exit_seq,
       arg_min(t.price, t.seq) AS exit_price,
       if(exit_price >= b.price * 1.02e0, 'take_profit', 'stop_loss') AS reason
FROM (SELECT * FROM {BUYS} WHERE {IS_VALID_TICK}) b JOIN {VALID_TICKS} t
  ON b.symbol = t.symbol AND t.seq > b.seq
 AND (t.price >= b.price * 1.02e0 OR t.price <= b.price * 0.99e0)
GROUP BY b.seq, b.symbol, b.price, b.amount
"""
