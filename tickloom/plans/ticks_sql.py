"""Shared fragments for the DuckDB reference SQL that defines each query's expected result.

The statements live in the `*_sql` module next to each query. They are written for clarity, not for
scale, and the tests compare the Spark results against them.
"""

from __future__ import annotations

SYMBOL_WINDOW = "WINDOW w AS (PARTITION BY symbol ORDER BY seq)"
IS_VALID_TICK = "symbol IS NOT NULL AND isfinite(price) AND price > 0"

ALL_TICKS = "(SELECT DISTINCT * FROM price_ticks)"
TICKS_WITH_SYMBOL = "(SELECT DISTINCT * FROM price_ticks WHERE symbol IS NOT NULL)"
VALID_TICKS = f"(SELECT DISTINCT * FROM price_ticks WHERE {IS_VALID_TICK})"
BUYS = "(SELECT DISTINCT * FROM buy_orders)"
SELLS = "(SELECT DISTINCT * FROM sell_orders)"
ORDERS = (
    f"(SELECT 'Buy' AS side, * FROM {BUYS} UNION ALL SELECT 'Sell', * FROM {SELLS})"
)


def ordered_sum_sql(list_expr: str) -> str:
    """Build SQL that sums the non-null values of a list from left to right."""
    non_null_values = f"list_filter({list_expr}, lambda v: v IS NOT NULL)"
    return (
        f"list_reduce(list_prepend(0::DOUBLE, {non_null_values}), lambda a, b: a + b)"
    )


def greater_than_sql(left: str, right: str) -> str:
    return f"coalesce({left} > {right} AND NOT isnan({left}), false)"


def windows(ticks_sql: str, size: int = 4, order: str = "seq") -> str:
    """Build SQL that adds each tick's row number `n`, last `size` `prices` and their aggregates."""
    return f"""(
        SELECT *, prices[1] AS oldest, {ordered_sum_sql("prices")} AS total,
               total / nullif(list_count(prices), 0) AS mean,
               n % {size} = 0 AND {greater_than_sql("mean", "oldest")} AS signal
        FROM (
            SELECT *, row_number() OVER w AS n,
                   list(price) OVER (w ROWS {size - 1} PRECEDING) AS prices
            FROM {ticks_sql} WINDOW w AS (PARTITION BY symbol ORDER BY {order})
        )
    )"""
