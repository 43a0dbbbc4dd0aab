"""DuckDB SQL for the batches labelled by the regime model."""

from tickloom.plans.ticks_sql import VALID_TICKS, windows

BATCH_SIGNALS = f"""
SELECT seq, symbol, n // 4 - 1 AS batch_no, mean AS mean_price, signal
FROM {windows(VALID_TICKS)} WHERE n % 4 = 0
"""
