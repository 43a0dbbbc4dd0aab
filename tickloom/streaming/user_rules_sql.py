"""DuckDB reference queries for user-defined rules and rule rollouts."""

from tickloom.plans.ticks_sql import SYMBOL_WINDOW, VALID_TICKS, windows

_FINITE_TICKS = (
    "(SELECT DISTINCT * FROM price_ticks WHERE symbol IS NOT NULL AND isfinite(price))"
)

SLOW_TREND_EVENTS = f"""
WITH batches AS (FROM {windows(_FINITE_TICKS)} WHERE n % 4 = 0),
buys AS (SELECT seq, symbol, price, 1000::BIGINT AS amount FROM batches WHERE signal),
smooth AS (
    SELECT seq, symbol, mean AS price
    FROM {windows("(SELECT seq, symbol, mean AS price FROM batches)", 3)} WHERE n >= 3
)
SELECT 'Buy' AS topic, * FROM buys
UNION ALL (SELECT 'Fading', *, NULL FROM smooth {SYMBOL_WINDOW} QUALIFY price < lag(price) OVER w)
UNION ALL SELECT 'Confirmed', buys.* FROM buys ASOF JOIN smooth USING (symbol, seq)
          WHERE buys.price > smooth.price
"""

DEEP_FALL_ALERTS = f"""
WITH chunked AS (
    SELECT *, (row_number() OVER w - 1) // 16 AS chunk FROM {VALID_TICKS} {SYMBOL_WINDOW}
), falls AS (
    SELECT *, max({{'price': price, 'age': -seq}}) OVER w AS peak,
           (max(price) OVER w - price) / max(price) OVER w AS fall
    FROM chunked WINDOW w AS (PARTITION BY symbol, chunk ORDER BY seq)
)
SELECT max(seq) AS seq, symbol, arg_max(price, seq) AS price, max(fall) AS drawdown,
       first(-peak.age ORDER BY fall DESC, seq) AS peak_seq,
       first(seq ORDER BY fall DESC, seq) AS low_seq
FROM falls GROUP BY symbol, chunk HAVING count(*) = 16 AND max(fall) > 0.01
"""

_CUTOVER_SEQ = (
    "(SELECT min(seq) + (max(seq)::HUGEINT - min(seq)) // 2 FROM price_ticks)"
)

ROLLOUT_ORDERS = " UNION ALL ".join(
    f"""SELECT '{name}' AS rule_name, seq, symbol, price, 1000::BIGINT AS amount
        FROM {windows(f"(FROM {_FINITE_TICKS} WHERE {predicate})", size)} WHERE signal"""
    for name, size, predicate in [
        ("kept", 4, "true"),
        ("retired", 8, f"seq <= {_CUTOVER_SEQ}"),
        ("added", 6, f"seq > {_CUTOVER_SEQ}"),
    ]
)
