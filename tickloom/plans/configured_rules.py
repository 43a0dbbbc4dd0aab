"""Parameterised rules, configured in a settings table, that can consume each other's output."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.operators.conform import empty_dataframe, union_all
from tickloom.operators.sequences import WindowContext, KeyedSequences
from tickloom.plans.ticks import TICK_FIELDS, sequence_by_symbol, has_finite_price
from tickloom.plans.trend_rule import TrendRule, compute_batch_averages, lag_prices
from tickloom.sinks.topics import with_topic, with_mapped_topic, topic_table
from tickloom.sources.tables import BUY_SCHEMA, PRICE_TICKS, RULE_SETTINGS
from tickloom.storage.scratch import (
    cached,
    new_scratch_path,
    scratch_scope,
    materialize,
)
from tickloom.storage.tables import SnapshotTable

RULE_OUTPUT_SCHEMA = f"rule_id BIGINT, {BUY_SCHEMA}"
RESULT_COLUMNS = ("rule_id", "topic", "seq", "symbol", "price", "amount")
ORDERING_KINDS = ("tumbling", "sliding")
RULE_KINDS = ("delay", "average", *ORDERING_KINDS)
# Each rule adds a branch to the query plan, so the number of rules must be bounded.
MAX_RULES = 10_000


@dataclass(frozen=True)
class Rule:
    """One row of the settings table. A rule without a source reads the ticks; a rule without a
    topic is unpublished, so only other rules can consume its output."""

    rule_id: int
    topic: str | None
    kind: str | None
    window_size: int | None
    order_size: int | None
    source_rule_id: int | None

    def fault(self) -> str | None:
        """Return the validation error for this rule's own settings, or None if they are valid."""
        places_orders = self.kind in ORDERING_KINDS
        if self.kind not in RULE_KINDS:
            return "unknown_kind"
        if (self.window_size or 0) < (2 if places_orders else 1):
            return "bad_window_size"
        if places_orders and (self.order_size or 0) < 1:
            return "bad_order_size"
        return None

    @property
    def reach(self) -> int:
        return self.window_size if self.kind == "delay" else self.window_size - 1

    def apply(self, prices: WindowContext) -> DataFrame:
        match self.kind:
            case "delay":
                result = lag_prices(prices, self.window_size)
            case "average":
                result = compute_batch_averages(prices, self.window_size)
            case "tumbling":
                result = TrendRule(self.window_size, self.order_size).chunk_orders(
                    prices
                )
            case _:
                result = TrendRule(self.window_size, self.order_size).pattern_orders(
                    prices
                )
        return result.withColumn("rule_id", lit(self.rule_id).cast("long"))


# Builds the window context shared by a source's consumers from (source ID, rows, max lookback).
WindowContextFactory = Callable[[int | None, KeyedSequences, int], WindowContext]


class RuleSet:
    """The rules of a module, validated before any events are read."""

    def __init__(self, rules: list[Rule]):
        self._by_id = {rule.rule_id: rule for rule in rules}
        reasons = {rule.rule_id: self._refusal(rule) for rule in rules}
        self.refused = {
            rule_id: reason for rule_id, reason in reasons.items() if reason
        }

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, max_rules: int = MAX_RULES
    ) -> RuleSet:
        rows = RULE_SETTINGS.read(spark, path).take(max_rules + 1)
        if len(rows) > max_rules:
            raise ValueError(f"the module has more than max_rules={max_rules} rules")
        return cls([Rule(**row.asDict()) for row in rows])

    def report_refusals(self, spark: SparkSession, path: str) -> DataFrame:
        """Write the ID and rejection reason of each rejected rule."""
        rejections = pa.table(
            {"rule_id": list(self.refused), "reason": list(self.refused.values())},
            pa.schema({"rule_id": pa.int64(), "reason": pa.string()}),
        )
        table = SnapshotTable(spark, path, "rule_id BIGINT, reason STRING")
        return table.write(spark.createDataFrame(rejections))

    def run(self, ticks: DataFrame, context_factory: WindowContextFactory) -> DataFrame:
        """Return the output of every published rule, tagged with its topic.

        Rules with the same source share one shuffle. Output consumed by other rules is materialized
        and partitioned by rule ID, so the plan stays small however long the dependency chains are.
        """
        prices = sequence_by_symbol(ticks.filter(has_finite_price()))
        generations = list(self._generations())
        source_ids = set(chain.from_iterable(generations))
        materialized = empty_dataframe(ticks.sparkSession, RULE_OUTPUT_SCHEMA)
        outputs = [materialized]
        for generation in generations:
            intermediates = []
            for source_id, consumers in generation.items():
                rows = (
                    prices
                    if source_id is None
                    else _get_rule_output(source_id, materialized, prices)
                )
                context = context_factory(
                    source_id, rows, max(rule.reach for rule in consumers)
                )
                for rule in consumers:
                    (intermediates if rule.rule_id in source_ids else outputs).append(
                        rule.apply(context)
                    )
            if intermediates:
                materialized = materialize(
                    union_all(intermediates), partition_by=["rule_id"]
                )
                outputs.append(materialized)
        valid_rules = (
            rule for rule in self._by_id.values() if rule.rule_id not in self.refused
        )
        topics = {
            rule.rule_id: rule.topic for rule in valid_rules if rule.topic is not None
        }
        return (
            with_mapped_topic(union_all(outputs), "rule_id", topics)
            if topics
            else with_topic(materialized, "")
        )

    def _lineage(self, rule: Rule) -> list[Rule]:
        """Return the rule and its upstream rules, nearest first, stopping at any cycle."""
        lineage: dict[int, Rule] = {}
        while rule is not None and rule.rule_id not in lineage:
            lineage[rule.rule_id] = rule
            rule = self._by_id.get(rule.source_rule_id)
        return list(lineage.values())

    def _refusal(self, rule: Rule) -> str | None:
        lineage = self._lineage(rule)
        root_source_id = lineage[-1].source_rule_id
        if rule.fault():
            return rule.fault()
        if root_source_id == rule.rule_id:
            return "circular_source"
        if root_source_id is not None and len(lineage) == 1:
            return "missing_source"
        if root_source_id is not None or any(source.fault() for source in lineage):
            return "refused_source"
        return None

    def _generations(self) -> Iterator[dict[int | None, list[Rule]]]:
        """Yield the rules that topics depend on, one topological level at a time, keyed by source."""
        required_rules = {
            source.rule_id: source
            for rule in self._by_id.values()
            if rule.topic is not None and rule.rule_id not in self.refused
            for source in self._lineage(rule)
        }
        consumers = defaultdict(list)
        for _, rule in sorted(required_rules.items()):
            consumers[rule.source_rule_id].append(rule)
        source_ids = [None]
        while generation := {
            source_id: consumers[source_id]
            for source_id in source_ids
            if source_id in consumers
        }:
            yield generation
            source_ids = [
                rule.rule_id for rules in generation.values() for rule in rules
            ]


def _get_rule_output(
    rule_id: int, results: DataFrame, ticks: KeyedSequences
) -> KeyedSequences:
    """Return a rule's output for downstream rules. It is never larger than the ticks, often smaller."""
    rows = results.filter(col("rule_id") == rule_id).select(*TICK_FIELDS)
    return KeyedSequences.of(
        rows, "symbol", "seq", ticks.segments.if_uncut()
    ).with_rows(rows)


def run_rule_module(
    spark: SparkSession,
    ticks: str,
    settings: str,
    output: str,
    max_rules: int = MAX_RULES,
) -> DataFrame:
    """Run a configured rule module over stored ticks and write its topics and rejected rules."""
    rules = RuleSet.read(spark, settings, max_rules)
    rules.report_refusals(spark, f"{output}/refused")
    topics = topic_table(SnapshotTable, spark, f"{output}/topics", RULE_OUTPUT_SCHEMA)
    with scratch_scope(spark), ExitStack() as caches:

        def build_context(
            source_id: int | None, rows: KeyedSequences, lookback: int
        ) -> WindowContext:
            context = rows.frame(before=lookback)
            # Only the ticks are large enough to make caching the shared sort worthwhile.
            if source_id is None:
                caches.enter_context(cached(context.rows))
            return context

        results = rules.run(PRICE_TICKS.read(spark, ticks), build_context)
        return topics.write(results).select(*RESULT_COLUMNS)


def rule_module_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published outputs of the module defined in the rule settings table."""
    input_paths = PRICE_TICKS.path_in(data_dir), RULE_SETTINGS.path_in(data_dir)
    return run_rule_module(spark, *input_paths, new_scratch_path(spark, "module"))
