"""Streaming jobs that run a rule module and deliver its output topics exactly once."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get_json_object

from tickloom.functions.columns import ColumnNames
from tickloom.operators.sequences import WindowContext, KeyedSequences
from tickloom.plans.configured_rules import (
    MAX_RULES,
    RESULT_COLUMNS,
    RULE_OUTPUT_SCHEMA,
    RuleSet,
)
from tickloom.plans.delivery import SUBSCRIBER_BY_TOPIC
from tickloom.plans.ticks import sequence_by_symbol
from tickloom.plans.trend_rule import (
    ALL_TOPICS,
    MODULE_TOPICS,
    ORDER_SIZE,
    WINDOW_SIZE,
    TrendRule,
)
from tickloom.sinks.topics import TopicRouter, subscriber_table, topic_table
from tickloom.sources.messages import (
    REJECTED_MESSAGE_SCHEMA,
    accepted,
    decode_messages,
    rejected,
)
from tickloom.sources.tables import (
    BUS_MESSAGES,
    BUY_SCHEMA,
    PRICE_TICKS,
    RULE_SETTINGS,
    SUBSCRIPTIONS,
)
from tickloom.storage.tables import AppendTable
from tickloom.streaming.increments import Increment
from tickloom.streaming.job import StreamJob, drain_stored
from tickloom.streaming.state import resume_frame
from tickloom.streaming.tick_windows import read_price_stream


def _compute_deliveries(
    increment: Increment, ticks: DataFrame, rule: TrendRule, router: TopicRouter
) -> DataFrame:
    """Run the trading module on the new ticks and route its outputs to subscribers."""
    window_context = resume_frame(
        increment, "ticks", sequence_by_symbol(ticks), rule.reach
    )
    return router.deliveries(
        rule.trading_module(rule.windows(window_context), ALL_TOPICS).outputs
    )


def feed_trader_job(
    spark: SparkSession,
    messages: str,
    output: str,
    window_size: int = WINDOW_SIZE,
    order_size: int = ORDER_SIZE,
) -> StreamJob:
    """Build a job that runs the trading module on a mixed feed for a buyer and a debugger.

    Messages with an undeclared type or invalid payload are written to `rejects` with the reason.
    """
    rule = TrendRule(window_size, order_size)
    listeners = {topic: SUBSCRIBER_BY_TOPIC[topic] for topic in MODULE_TOPICS}
    router = TopicRouter.from_listeners(spark, listeners, MODULE_TOPICS)
    deliveries_table = subscriber_table(
        AppendTable, spark, f"{output}/deliveries", BUY_SCHEMA
    )
    rejects_table = AppendTable(spark, f"{output}/rejects", REJECTED_MESSAGE_SCHEMA)

    def process_increment(increment: Increment, messages: DataFrame) -> None:
        decoded_df = increment.cache(decode_messages(messages.distinct()))
        increment.append(rejects_table, rejected(decoded_df))
        increment.append(
            deliveries_table,
            _compute_deliveries(increment, accepted(decoded_df, "Price"), rule, router),
        )

    inputs = {"messages": BUS_MESSAGES.stream(spark, messages)}
    return StreamJob(
        inputs,
        output,
        process_increment,
        deliveries_table,
        get_json_object("payload", "$.symbol"),
    )


def listener_trader_job(
    spark: SparkSession,
    ticks: str,
    output: str,
    listeners: Mapping[str, ColumnNames],
    window_size: int = WINDOW_SIZE,
    order_size: int = ORDER_SIZE,
) -> StreamJob:
    """Build a job that routes trading module topics to `listeners`, dropping unmapped topics."""
    rule = TrendRule(window_size, order_size)
    router = TopicRouter.from_listeners(spark, listeners, MODULE_TOPICS)
    deliveries_table = subscriber_table(
        AppendTable, spark, f"{output}/deliveries", BUY_SCHEMA
    )

    def process_increment(increment: Increment, ticks: DataFrame) -> None:
        increment.append(
            deliveries_table, _compute_deliveries(increment, ticks, rule, router)
        )

    return StreamJob(
        {"ticks": read_price_stream(spark, ticks)},
        output,
        process_increment,
        deliveries_table,
    )


def routing_job(
    spark: SparkSession,
    ticks: str,
    subscriptions: str,
    output: str,
    window_size: int = WINDOW_SIZE,
    order_size: int = ORDER_SIZE,
) -> StreamJob:
    """Build a job that routes all four topics, reloading the subscriptions for each micro-batch."""
    rule = TrendRule(window_size, order_size)
    deliveries_table = subscriber_table(
        AppendTable, spark, f"{output}/deliveries", BUY_SCHEMA
    )

    def process_increment(increment: Increment, ticks: DataFrame) -> None:
        subscriptions_df = SUBSCRIPTIONS.read(ticks.sparkSession, subscriptions)
        router = TopicRouter.from_subscriptions(subscriptions_df, ALL_TOPICS)
        increment.append(
            deliveries_table, _compute_deliveries(increment, ticks, rule, router)
        )

    return StreamJob(
        {"ticks": read_price_stream(spark, ticks)},
        output,
        process_increment,
        deliveries_table,
    )


def rule_module_job(
    spark: SparkSession,
    ticks: str,
    settings: str,
    output: str,
    max_rules: int = MAX_RULES,
) -> StreamJob:
    """Build a job that runs a configured module of dependent rules and appends its topics."""
    rules = RuleSet.read(spark, settings, max_rules)
    rules.report_refusals(spark, f"{output}/refused")
    topics_table = topic_table(
        AppendTable, spark, f"{output}/topics", RULE_OUTPUT_SCHEMA
    )

    def process_increment(increment: Increment, ticks: DataFrame) -> None:
        def build_window_context(
            source: int | None, sequences: KeyedSequences, lookback: int
        ) -> WindowContext:
            state_name = "ticks" if source is None else f"rule-{source}"
            return resume_frame(increment, state_name, sequences, lookback)

        increment.append(topics_table, rules.run(ticks, build_window_context))

    return StreamJob(
        {"ticks": read_price_stream(spark, ticks)},
        output,
        process_increment,
        topics_table,
    )


def bus_module_trader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trading module on the mixed feed and return the buyer and debugger deliveries."""
    return drain_stored(spark, data_dir, feed_trader_job, BUS_MESSAGES)


def module_listener_trader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the module's deliveries for the price stream, with no listener on Averages."""
    listeners = {"Buy": "buyer", "Delayed": "debugger"}
    return drain_stored(
        spark, data_dir, listener_trader_job, PRICE_TICKS, listeners=listeners
    )


def stream_route_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber's deliveries for the price stream."""
    subscriptions_path = SUBSCRIPTIONS.path_in(data_dir)
    return drain_stored(
        spark, data_dir, routing_job, PRICE_TICKS, subscriptions=subscriptions_path
    )


def stream_rule_module(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the configured module on the price stream and return its published outputs."""
    settings_path = RULE_SETTINGS.path_in(data_dir)
    results_df = drain_stored(
        spark, data_dir, rule_module_job, PRICE_TICKS, settings=settings_path
    )
    return results_df.select(*RESULT_COLUMNS)
