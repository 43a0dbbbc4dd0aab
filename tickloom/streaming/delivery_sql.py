"""DuckDB SQL for the expected deliveries to the module's listeners after the stream is drained."""

from tickloom.plans.delivery_sql import FEED_DELIVERIES, rule_results_sql
from tickloom.plans.ticks_sql import ALL_TICKS

MODULE_FEED_DELIVERIES = f"SELECT * FROM ({FEED_DELIVERIES}) WHERE topic != 'Feed'"

LISTENER_DELIVERIES = f"""
SELECT if(topic = 'Buy', 'buyer', 'debugger') AS subscriber, * FROM {rule_results_sql(ALL_TICKS)}
WHERE topic IN ('Buy', 'Delayed')
"""
