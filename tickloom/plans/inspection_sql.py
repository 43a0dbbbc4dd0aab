"""DuckDB SQL reference queries for the individual steps of the trend rule."""

from tickloom.plans.price_patterns_sql import TICK_MATCHES
from tickloom.plans.tick_windows_sql import CHUNKS
from tickloom.plans.ticks_sql import ALL_TICKS, IS_VALID_TICK, greater_than_sql, windows

DELIVERED_TICKS = "SELECT * FROM price_ticks"

VALID_DELIVERIES = f"SELECT * FROM price_ticks WHERE {IS_VALID_TICK}"

POSSIBLE_ORDERS = f"SELECT seq, symbol, price, 1000::BIGINT AS amount FROM {ALL_TICKS}"

LATEST_AVERAGES = f"""
SELECT symbol, n // 4 AS batches, seq, mean AS price FROM {windows(ALL_TICKS)} WHERE n % 4 = 0
QUALIFY n = max(n) OVER (PARTITION BY symbol)
"""

MATCH_STRENGTHS = f"""
SELECT d_seq AS seq, symbol, a_price + b_price + c_price + d_price AS price_sum,
       4 * a_price AS threshold, price_sum / nullif(threshold, 0) AS strength
FROM ({TICK_MATCHES})
"""

BATCH_VERDICTS = f"""
SELECT seq, symbol, coalesce(mean = oldest AND NOT isnan(mean), false) AS tied, signal AS rising,
       signal AND {greater_than_sql("price", "oldest")} AS confirmed
FROM {windows(ALL_TICKS)} WHERE n % 4 = 0
"""

CHUNK_SUMS = f"SELECT seq, symbol, price_sum, mean_price FROM {CHUNKS}"

UNFINISHED_CHUNKS = f"""
SELECT seq, symbol, item_count, prices[1] AS first_price, prices[-1] AS last_price
FROM {CHUNKS} WHERE item_count < 4
"""
