"""DuckDB SQL equivalents of the as-of join queries."""

from tickloom.plans.ticks_sql import (
    ALL_TICKS,
    BUYS,
    SYMBOL_WINDOW,
    SELLS,
    VALID_TICKS,
    greater_than_sql,
    windows,
)

BUYS_WITH_LATEST_TICK = f"""
SELECT b.seq, b.symbol, b.price, b.amount, t.seq AS tick_seq, t.price AS tick_price
FROM {BUYS} b ASOF JOIN {ALL_TICKS} t ON b.symbol = t.symbol AND b.seq >= t.seq
"""

SELLS_ABOVE_LAST_BUY = f"""
WITH joined AS MATERIALIZED (
    SELECT s.seq, s.symbol, s.price, s.amount, t.seq AS tick_seq, t.price AS tick_price,
           b.seq AS buy_seq, b.price AS buy_price
    FROM {SELLS} s
    ASOF JOIN {ALL_TICKS} t ON s.symbol = t.symbol AND s.seq >= t.seq
    ASOF JOIN {BUYS} b ON s.symbol = b.symbol AND s.seq >= b.seq
)
SELECT * FROM joined WHERE {greater_than_sql("tick_price", "buy_price")}
"""

BUYS_WITH_NEXT_SELL = f"""
SELECT b.symbol, b.seq AS buy_seq, b.price AS buy_price, b.amount AS buy_amount,
       s.seq AS sell_seq, s.price AS sell_price, s.amount AS sell_amount
FROM {BUYS} b ASOF JOIN {SELLS} s ON b.symbol = s.symbol AND b.seq < s.seq
"""

USER_FUNNELS = """
WITH steps AS (
    SELECT DISTINCT user_id, event_type, struct_pack(ts, event_id) AS place
    FROM events WHERE ts IS NOT NULL
), clicked AS (
    SELECT v.user_id, v.place AS viewed, min(c.place) AS clicked_at
    FROM steps v JOIN steps c ON v.user_id = c.user_id AND c.place > v.place
    WHERE v.event_type = 'view' AND c.event_type = 'click' GROUP BY ALL
), bought AS (
    SELECT c.*, min(p.place) AS bought_at
    FROM clicked c JOIN steps p ON c.user_id = p.user_id AND p.place > c.clicked_at
    WHERE p.event_type = 'purchase' GROUP BY ALL
)
SELECT user_id, viewed.event_id AS view_id, viewed.ts AS view_ts,
       clicked_at.event_id AS click_id, clicked_at.ts AS click_ts,
       bought_at.event_id AS purchase_id, bought_at.ts AS purchase_ts
FROM bought
"""

UNANSWERED_SIGNALS = f"""
SELECT seq, symbol, price, deadline_seq
FROM (SELECT *, lead(seq, 4) OVER w AS deadline_seq FROM {windows(VALID_TICKS)} {SYMBOL_WINDOW}) s
WHERE signal AND deadline_seq IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM buy_orders b
    WHERE b.symbol = s.symbol AND b.seq >= s.seq AND b.seq < s.deadline_seq
)
"""
