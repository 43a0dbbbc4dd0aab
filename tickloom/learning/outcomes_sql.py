"""DuckDB SQL for the labelled signals scored by the outcome model, with their train/test folds."""

from tickloom.plans.ticks_sql import SYMBOL_WINDOW, VALID_TICKS, windows

LABELLED_SIGNALS = f"""
SELECT seq, symbol,
       if(row_number() OVER (ORDER BY seq) <= 4 * count(*) OVER () // 5, 'train', 'test') AS fold,
       won
FROM (
    SELECT *, lead(price, 4) OVER w > price AS won
    FROM {windows(VALID_TICKS)} {SYMBOL_WINDOW} QUALIFY signal AND won IS NOT NULL
)
"""
