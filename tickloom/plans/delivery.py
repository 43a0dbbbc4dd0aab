"""Batch jobs that run the trading rules and deliver the results to subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit

from tickloom.functions.number_text import with_number_text
from tickloom.operators.conform import conform_to_schema, union_all
from tickloom.plans.module import RuleModule
from tickloom.plans.ticks import sequence_by_symbol, has_symbol
from tickloom.plans.trend_rule import (
    ALL_TOPICS,
    ORDER_SIZE,
    WINDOW_SIZE,
    TrendRule,
    compute_batch_averages,
)
from tickloom.sinks.topics import (
    ENVELOPE_SCHEMA,
    TopicRouter,
    to_envelopes,
    with_topic,
    subscriber_table,
    topic_table,
    find_unmatched_subscriptions,
)
from tickloom.sources.messages import (
    REJECTED_MESSAGE_SCHEMA,
    accepted,
    decode_messages,
    rejected,
)
from tickloom.sources.tables import (
    BUS_MESSAGES,
    BUY_SCHEMA,
    BUY_ORDERS,
    PRICE_SCHEMA,
    PRICE_TICKS,
    SUBSCRIPTIONS,
)
from tickloom.storage.formats import LOSSLESS_FORMATS, TEXT
from tickloom.storage.scratch import cached, new_scratch_path
from tickloom.storage.tables import SnapshotTable, write_concurrently

# Default routing: orders go to the buyer, and all intermediate results go to the debugger.
SUBSCRIBER_BY_TOPIC = {
    "Buy": "buyer",
    "Feed": "debugger",
    "Delayed": "debugger",
    "Averages": "debugger",
}

# Message templates. The buyer's takes an order's amount, symbol and price; the debugger's takes a
# result's topic and payload.
ORDER_MESSAGE = "Buyer got a new order: %s %s @ $%s"
DEBUG_MESSAGE = "Got a %s: %s"


def trade_stored_feed(
    spark: SparkSession,
    messages: str,
    output: str,
    window_size: int = WINDOW_SIZE,
    order_size: int = ORDER_SIZE,
) -> DataFrame:
    """Run all four rules on a stored mixed feed and deliver the results to the buyer and debugger.

    Buy and Sell messages in the feed are validated, but only the rules' own results are delivered.
    """
    rule = TrendRule(window_size, order_size)
    router = TopicRouter.from_listeners(spark, SUBSCRIBER_BY_TOPIC, ALL_TOPICS)
    table = subscriber_table(SnapshotTable, spark, f"{output}/deliveries", BUY_SCHEMA)
    with cached(
        decode_messages(BUS_MESSAGES.read(spark, messages).distinct())
    ) as decoded:
        SnapshotTable(spark, f"{output}/rejects", REJECTED_MESSAGE_SCHEMA).write(
            rejected(decoded)
        )
        with cached(
            rule.windows(sequence_by_symbol(accepted(decoded, "Price")))
        ) as windows:
            module = rule.trading_module(windows, ALL_TOPICS)
            return table.write(router.deliveries(module.outputs))


def route_results(
    spark: SparkSession,
    ticks: str,
    subscriptions: str,
    output: str,
    window_size: int = WINDOW_SIZE,
    order_size: int = ORDER_SIZE,
) -> DataFrame:
    """Deliver rule results to their subscribers and report subscriptions that match no topic."""
    rule = TrendRule(window_size, order_size)
    subscriptions_df = SUBSCRIPTIONS.read(spark, subscriptions)
    unmatched_table = SnapshotTable(spark, f"{output}/unserved", SUBSCRIPTIONS.schema)
    unmatched_table.write(find_unmatched_subscriptions(subscriptions_df, ALL_TOPICS))
    router = TopicRouter.from_subscriptions(subscriptions_df, ALL_TOPICS)
    table = subscriber_table(SnapshotTable, spark, f"{output}/deliveries", BUY_SCHEMA)
    with cached(
        rule.windows(sequence_by_symbol(PRICE_TICKS.read(spark, ticks)))
    ) as windows:
        return table.write(
            router.deliveries(rule.trading_module(windows, ALL_TOPICS).outputs)
        )


def write_topic_log(
    spark: SparkSession,
    ticks: str,
    output: str,
    window_size: int = WINDOW_SIZE,
    order_size: int = ORDER_SIZE,
) -> DataFrame:
    """Write the results of all four rules to a single log of topic, seq and JSON payload."""
    rule = TrendRule(window_size, order_size)
    with cached(
        rule.windows(sequence_by_symbol(PRICE_TICKS.read(spark, ticks)))
    ) as windows:
        envelopes = to_envelopes(rule.trading_module(windows, ALL_TOPICS).outputs)
        return topic_table(SnapshotTable, spark, output, ENVELOPE_SCHEMA).write(
            envelopes
        )


def export_averages(
    spark: SparkSession, ticks: str, output: str, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Write the batch averages as Parquet, JSON Lines and CSV, and read each export back."""
    tables = [
        SnapshotTable(spark, f"{output}/{fmt.name}", PRICE_SCHEMA, file_format=fmt)
        for fmt in LOSSLESS_FORMATS
    ]
    with cached(
        compute_batch_averages(
            sequence_by_symbol(PRICE_TICKS.read(spark, ticks)), window_size
        )
    ) as averages:
        exports = write_concurrently(*[(table, averages) for table in tables])
    return union_all(
        df.select(lit(fmt.name).alias("file_format"), "*")
        for fmt, df in zip(LOSSLESS_FORMATS, exports)
    )


def merge_buy_streams(
    spark: SparkSession,
    ticks: str,
    buys: str,
    output: str,
    window_size: int = WINDOW_SIZE,
    order_size: int = ORDER_SIZE,
) -> DataFrame:
    """Merge rule-generated and external buy orders into one stream; publish only the rule's."""
    rule = TrendRule(window_size, order_size)
    prices = sequence_by_symbol(PRICE_TICKS.read(spark, ticks).filter(has_symbol()))
    external_orders = conform_to_schema(
        BUY_ORDERS.read(spark, buys), BUY_SCHEMA
    ).dropDuplicates(["seq", "symbol"])
    with cached(rule.chunk_orders(prices)) as orders:
        module = RuleModule(Buy=external_orders.withColumn("origin", lit("outside")))
        module.publish(orders.withColumn("origin", lit("rule")), into="Buy")
        topics = topic_table(SnapshotTable, spark, f"{output}/topics", BUY_SCHEMA)
        topics.write(with_topic(module.outputs["Buy"], "Buy"))
        return SnapshotTable(
            spark, f"{output}/Buy", f"origin STRING, {BUY_SCHEMA}"
        ).write(module["Buy"])


def format_order_messages(orders: DataFrame) -> DataFrame:
    """Return the seq, symbol and formatted buyer message for each order."""
    message = format_string(ORDER_MESSAGE, "amount", "symbol", "price_text").alias(
        "message"
    )
    return with_number_text(orders, "price", "price_text").select(
        "seq", "symbol", message
    )


def format_debug_messages(envelopes: DataFrame) -> DataFrame:
    """Format a message for each envelope on a topic the debugger subscribes to."""
    topics = [
        topic
        for topic, subscriber in SUBSCRIBER_BY_TOPIC.items()
        if subscriber == "debugger"
    ]
    message = format_string(DEBUG_MESSAGE, "topic", "payload").alias("message")
    return envelopes.filter(col("topic").isin(topics)).select("topic", "seq", message)


def write_order_log(
    spark: SparkSession,
    ticks: str,
    output: str,
    window_size: int = WINDOW_SIZE,
    order_size: int = ORDER_SIZE,
) -> DataFrame:
    """Write the buyer's messages as UTF-8 text and as a table that also includes their seq."""
    rule = TrendRule(window_size, order_size)
    prices = sequence_by_symbol(PRICE_TICKS.read(spark, ticks).filter(has_symbol()))
    table = SnapshotTable(spark, f"{output}/messages", "seq BIGINT, message STRING")
    with cached(rule.chunk_orders(prices)) as orders:
        messages = table.write(format_order_messages(orders))
    SnapshotTable(spark, f"{output}/text", "message STRING", file_format=TEXT).write(
        messages
    )
    return messages


def bus_rules_trader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored mixed feed and return the deliveries to the buyer and debugger."""
    return trade_stored_feed(
        spark, BUS_MESSAGES.path_in(data_dir), new_scratch_path(spark, "trader")
    )


def route_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each rule result to every subscriber of its topic."""
    input_paths = PRICE_TICKS.path_in(data_dir), SUBSCRIPTIONS.path_in(data_dir)
    return route_results(spark, *input_paths, new_scratch_path(spark, "routed"))


def topic_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log of all rule results, with JSON payloads."""
    return write_topic_log(
        spark, PRICE_TICKS.path_in(data_dir), new_scratch_path(spark, "log")
    )


def result_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch averages after a round trip through each file format."""
    return export_averages(
        spark, PRICE_TICKS.path_in(data_dir), new_scratch_path(spark, "averages")
    )


def merge_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Buy stream of rule-generated and external orders, tagged with their origin."""
    input_paths = PRICE_TICKS.path_in(data_dir), BUY_ORDERS.path_in(data_dir)
    return merge_buy_streams(spark, *input_paths, new_scratch_path(spark, "buys"))


def format_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer message for each order placed by the trend rule."""
    return write_order_log(
        spark, PRICE_TICKS.path_in(data_dir), new_scratch_path(spark, "order-log")
    )


def debug_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the debug message for each price, delayed price and average in the topic log."""
    return format_debug_messages(topic_envelope(spark, data_dir))
