"""DuckDB reference SQL for the price upsert and signal restatement jobs."""

from tickloom.plans.ticks_sql import VALID_TICKS, windows

UPSERTED_PRICES = f"""
WITH newest AS (
    SELECT * FROM {VALID_TICKS} QUALIFY seq = max(seq) OVER (PARTITION BY symbol)
), compared AS (
    SELECT symbol, s.seq AS old_seq, s.price AS old_price, t.seq AS new_seq, t.price AS new_price,
           CASE WHEN s.seq IS NULL THEN 'inserted' WHEN t.seq > s.seq THEN 'updated'
                ELSE 'kept' END AS outcome
    FROM stored_prices s FULL JOIN newest t USING (symbol)
)
SELECT symbol, if(outcome = 'kept', old_seq, new_seq) AS seq,
       if(outcome = 'kept', old_price, new_price) AS price, outcome
FROM compared
"""

_TIMESTAMPED_TICKS = f"(SELECT * FROM {VALID_TICKS} WHERE ts IS NOT NULL)"

RESTATED_SIGNALS = f"""
SELECT seq, symbol, price FROM {windows(_TIMESTAMPED_TICKS, order="ts, seq")} WHERE signal
"""

SIGNAL_CORRECTIONS = f"""
WITH original AS (
    SELECT seq, symbol, price FROM {windows(VALID_TICKS)} WHERE signal
), restated AS ({RESTATED_SIGNALS})
SELECT *, 'withdrawn' AS correction FROM (FROM original EXCEPT FROM restated)
UNION ALL SELECT *, 'added' FROM (FROM restated EXCEPT FROM original)
"""
