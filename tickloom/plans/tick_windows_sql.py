"""DuckDB reference SQL for the count-based window queries over price ticks."""

from tickloom.plans.ticks_sql import ALL_TICKS, SYMBOL_WINDOW, ordered_sum_sql

_TICK_STRUCT = "struct_pack(seq, price)"

NUMBERED_TICKS = f"""
SELECT seq, symbol, price, row_number() OVER w AS tick_no FROM {ALL_TICKS} {SYMBOL_WINDOW}
"""

NUMBERED_WINDOWS = f"""
SELECT seq, symbol, row_number() OVER w AS tick_no,
       list({_TICK_STRUCT}) OVER (w ROWS 2 PRECEDING) AS items
FROM {ALL_TICKS} {SYMBOL_WINDOW}
"""

SLIDING_WINDOWS = f"SELECT seq, symbol, items FROM ({NUMBERED_WINDOWS})"

EVICTED_TICKS = f"""
SELECT seq, symbol, lag(seq, 3) OVER w AS evicted_seq, lag(price, 3) OVER w AS price
FROM {ALL_TICKS} {SYMBOL_WINDOW} QUALIFY evicted_seq IS NOT NULL
"""

RELEASED_TICKS = f"""
SELECT seq, symbol, price, (tick_no - 1) // 4 AS batch_no, ((tick_no - 1) % 4 + 1)::INT AS slot_no,
       max(seq) OVER batch AS released_seq
FROM ({NUMBERED_TICKS}) WINDOW batch AS (PARTITION BY symbol, (tick_no - 1) // 4)
QUALIFY count(*) OVER batch = 4
"""

CHUNKS = f"""(
    SELECT *, {ordered_sum_sql("prices")} AS price_sum,
           price_sum / nullif(list_count(prices), 0) AS mean_price
    FROM (
        SELECT max(t.seq) AS seq, symbol, (tick_no - 1) // 4 AS batch_no,
               count(*)::INT AS item_count,
               list(struct_pack(seq := t.seq, price := price) ORDER BY tick_no) AS items,
               list(price ORDER BY tick_no) AS prices,
               max(price) FILTER (NOT isnan(price)) AS high_price,
               min(price) FILTER (NOT isnan(price)) AS low_price
        FROM ({NUMBERED_TICKS}) t GROUP BY symbol, batch_no
    )
)"""

BATCH_BARS = f"""
SELECT seq, symbol, batch_no, mean_price, prices[1] AS open_price, high_price, low_price,
       prices[4] AS close_price
FROM {CHUNKS} WHERE item_count = 4
"""

FULL_BATCHES = f"SELECT seq, symbol, batch_no, items, mean_price FROM {CHUNKS} WHERE item_count = 4"

CHUNK_LISTS = f"""
SELECT seq, symbol, batch_no, items, item_count, prices[1] AS first_price,
       prices[-1] AS last_price, price_sum
FROM {CHUNKS}
"""

LATEST_TICKS = f"""
SELECT symbol, seq, price, ts FROM {ALL_TICKS} QUALIFY seq = max(seq) OVER (PARTITION BY symbol)
"""
