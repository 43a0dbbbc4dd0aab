"""DuckDB SQL reference queries for the trading rule results delivered to subscribers."""

from tickloom.plans.intake_sql import TYPED_MESSAGES
from tickloom.plans.signals_sql import JOIN_ORDERS
from tickloom.plans.ticks_sql import ALL_TICKS, BUYS, windows


def rule_results_sql(ticks: str) -> str:
    """Build a subquery for the four topics that the trading rules publish for the given ticks."""
    return f"""(
        WITH windowed AS {windows(ticks)}
        SELECT 'Feed' AS topic, seq, symbol, price, NULL::BIGINT AS amount FROM windowed
        UNION ALL SELECT 'Delayed', seq, symbol, oldest, NULL FROM windowed WHERE n >= 4
        UNION ALL SELECT 'Averages', seq, symbol, mean, NULL FROM windowed WHERE n % 4 = 0
        UNION ALL SELECT 'Buy', seq, symbol, price, 1000 FROM windowed
                  WHERE signal AND symbol IS NOT NULL
    )"""


RULE_RESULTS = f"SELECT * FROM {rule_results_sql(ALL_TICKS)}"

_FEED_PRICES = (
    f"(SELECT seq, symbol, price FROM ({TYPED_MESSAGES}) WHERE target = 'Price')"
)

FEED_DELIVERIES = f"""
SELECT if(topic = 'Buy', 'buyer', 'debugger') AS subscriber, * FROM {rule_results_sql(_FEED_PRICES)}
"""

SUBSCRIBER_DELIVERIES = f"""
SELECT * FROM (SELECT DISTINCT subscriber, topic FROM subscriptions)
JOIN {rule_results_sql(ALL_TICKS)} USING (topic)
"""

EXPORTED_AVERAGES = f"""
SELECT unnest(['parquet', 'json', 'csv']) AS file_format, seq, symbol, mean AS price
FROM {windows(ALL_TICKS)} WHERE n % 4 = 0
"""

MERGED_BUYS = f"""
SELECT 'rule' AS origin, * FROM ({JOIN_ORDERS})
UNION ALL SELECT 'outside', seq, symbol, price, amount FROM {BUYS}
"""
