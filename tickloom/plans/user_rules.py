"""User-defined rules that extend the trading module, in both batch and streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.arrays import array_mean
from tickloom.functions.columns import ColumnNames, as_names
from tickloom.operators.asof import asof_join_backward
from tickloom.operators.conform import conform_to_schema, empty_dataframe, union_all
from tickloom.operators.sequences import WindowContext, OrderedRows, KeyedSequences
from tickloom.operators.windows import get_evicted_rows, sliding
from tickloom.plans.module import RuleModule
from tickloom.plans.ticks import TICK_FIELDS, sequence_by_symbol, has_finite_price
from tickloom.plans.trend_rule import BATCH_CLOSE_STREAMS, MODULE_TOPICS, TrendRule
from tickloom.sinks.topics import with_topic, topic_table
from tickloom.sources.tables import BUY_SCHEMA, PRICE_TICKS
from tickloom.storage.scratch import scratch_scope, materialize
from tickloom.storage.tables import SnapshotTable

MODULE_STREAMS = ("Price", *MODULE_TOPICS)


@dataclass(frozen=True)
class NamedStream:
    """An input stream for a rule. Can be passed directly to the count-window operators."""

    events: KeyedSequences

    @property
    def rows(self) -> DataFrame:
        """The events to filter or project. In a streaming job, only the new events."""
        return self.events.rows

    def frame(self, before: int = 0, after: int = 0) -> WindowContext:
        return self.events.frame(before, after)

    def with_latest(self, **right_streams: NamedStream) -> DataFrame:
        """As-of join by symbol, adding each right stream's latest event as a struct once it exists."""
        right_dfs = {
            name: stream.rows_for(self.rows) for name, stream in right_streams.items()
        }
        unsplit_segments = self.events.segments.if_uncut()
        return asof_join_backward(
            self.rows, right_dfs, "symbol", "seq", segments=unsplit_segments
        )

    def rows_for(self, left_df: DataFrame) -> DataFrame:
        """Return the candidate events for an as-of join with `left_df`."""
        return self.rows


@dataclass(frozen=True)
class UserRule:
    """A rule that calls `compute` on the streams in `reads` to produce the stream `name`.

    Each result row must have the seq and symbol of the event that triggered it; price and amount
    are optional. The result is published only if `topic` is set.
    """

    name: str
    reads: ColumnNames
    compute: Callable[..., DataFrame]
    topic: str | None = None


# Builds a rule's input stream from the rule, the stream name and the stream's events.
StreamFactory = Callable[[UserRule, str, KeyedSequences], NamedStream]


def validate_rules(
    rules: Sequence[UserRule], streams: Collection[str] = MODULE_STREAMS
) -> None:
    """Raise ValueError if a rule reuses a stream name or reads a stream not yet defined."""
    known_streams = set(streams)
    for rule in rules:
        if unknown_streams := sorted(set(as_names(rule.reads)) - known_streams):
            raise ValueError(
                f"{rule.name} reads {unknown_streams}, but the streams are {sorted(known_streams)}"
            )
        if rule.name in known_streams:
            raise ValueError(f"there already is a stream named {rule.name}")
        known_streams.add(rule.name)


def build_trading_module(
    prices: OrderedRows,
    trend: TrendRule,
    rules: Sequence[UserRule],
    stream_factory: StreamFactory = lambda rule, name, events: NamedStream(events),
    batch_close_df: DataFrame | None = None,
) -> RuleModule:
    """Build the trading module with only Buy published, then add `rules` in order.

    Pass `batch_close_df` if the window rows that close a batch are already cached.
    """
    context = prices.frame(before=trend.reach)
    module = trend.trading_module(trend.windows(context), ["Buy"], batch_close_df)
    dependencies, cached_streams = {
        rule.name: as_names(rule.reads) for rule in rules
    }, ()
    if batch_close_df is not None:
        dependencies["Buy"], cached_streams = ("Averages",), BATCH_CLOSE_STREAMS

    @cache
    def get_events(name: str) -> KeyedSequences:
        """Compute a stream once for all readers. Its size is bounded by the number of ticks."""
        df = module[name] if name in cached_streams else materialize(module[name])
        segments = context.events.segments.if_uncut()
        if len(dependencies.get(name, ())) == 1:
            # Each event has an upstream event's symbol and seq, so reuse the upstream segments.
            segments = get_events(*dependencies[name]).segments
        return KeyedSequences.of(df, "symbol", "seq", segments)

    for rule in rules:
        input_streams = [
            stream_factory(rule, name, get_events(name))
            for name in as_names(rule.reads)
        ]
        result_df = module.derive(rule.name, rule.compute(*input_streams))
        if rule.topic is not None:
            orders_df = union_all(
                [empty_dataframe(result_df.sparkSession, BUY_SCHEMA), result_df]
            )
            module.publish(conform_to_schema(orders_df, BUY_SCHEMA), label=rule.topic)
    return module


def union_published_topics(module: RuleModule) -> DataFrame:
    return union_all(with_topic(df, topic) for topic, df in module.outputs.items())


def run_user_rules(
    spark: SparkSession,
    ticks: str,
    output: str,
    rules: Sequence[UserRule],
    trend: TrendRule = TrendRule(),
) -> DataFrame:
    """Run the trading module and `rules` over stored ticks, and write the published topics."""
    validate_rules(rules)
    with scratch_scope(spark):
        prices = sequence_by_symbol(
            PRICE_TICKS.read(spark, ticks).filter(has_finite_price())
        )
        table = topic_table(SnapshotTable, spark, output, BUY_SCHEMA)
        return table.write(
            union_published_topics(build_trading_module(prices, trend, rules))
        )


def _smooth_averages(averages: NamedStream) -> DataFrame:
    windows_df = sliding(averages, 3, recent="price")
    return windows_df.select("seq", "symbol", array_mean("recent", 3).alias("price"))


def _filter_declining_trend(smooth: NamedStream) -> DataFrame:
    lagged_df = get_evicted_rows(smooth, 1, previous="price")
    return lagged_df.filter(col("price") < col("previous")).select(*TICK_FIELDS)


def _filter_confirmed_buys(buys: NamedStream, smooth: NamedStream) -> DataFrame:
    return (
        buys.with_latest(trend=smooth)
        .filter(col("price") > col("trend.price"))
        .drop("trend")
    )


# A moving average of the batch averages, an alert when it falls, and the buys priced above it.
SLOW_TREND_RULES = (
    UserRule("Smooth", "Averages", _smooth_averages),
    UserRule("Fading", "Smooth", _filter_declining_trend, topic="Fading"),
    UserRule("Confirmed", ["Buy", "Smooth"], _filter_confirmed_buys, topic="Confirmed"),
)
