"""Test configured rule modules, in batch and streaming, against a per-rule Python reference."""

import math
from functools import partial, reduce
from operator import add

import pyarrow.parquet as pq
import pytest

from tests.replay import replay_stored
from tests.support import (
    assert_rows,
    append_rows,
    make_tick_series,
    read_ticks_by_symbol,
    to_tuples,
)
from tickloom.plans.configured_rules import rule_module_outputs, run_rule_module
from tickloom.sources.tables import PRICE_TICKS, RULE_SETTINGS
from tickloom.storage.tables import SnapshotTable
from tickloom.streaming import delivery


def evaluate_rule(rules, rule_id, ticks, visiting=()):
    """Return a rule's (seq, price) output for one symbol, or None if the rule is invalid."""
    if rule_id is None:
        return ticks
    if rule_id not in rules or rule_id in visiting:
        return None
    _, kind, size, amount, source = rules[rule_id]
    min_size = {"delay": 1, "average": 1, "tumbling": 2, "sliding": 2}.get(kind)
    inputs = evaluate_rule(rules, source, ticks, (*visiting, rule_id))
    has_invalid_amount = min_size == 2 and (amount or 0) < 1
    if inputs is None or not min_size or (size or 0) < min_size or has_invalid_amount:
        return None
    if kind == "delay":
        return [(seq, price) for (seq, _), (_, price) in zip(inputs[size:], inputs)]
    outputs = []
    for end in range(size, len(inputs) + 1, 1 if kind == "sliding" else size):
        prices = [price for _, price in inputs[end - size : end]]
        total = reduce(add, prices)
        if kind == "average":
            outputs.append((inputs[end - 1][0], total / size))
        elif (
            total > size * prices[0] if kind == "sliding" else total / size > prices[0]
        ):
            outputs.append(inputs[end - 1])
    return outputs


def compute_expected_outputs(data_dir):
    rules = {
        row[0]: row[1:]
        for row in to_tuples(pq.read_table(RULE_SETTINGS.path_in(data_dir)))
    }
    for symbol, rows in read_ticks_by_symbol(data_dir).items():
        ticks = [
            (seq, price)
            for seq, _, price, _ in rows
            if price is not None and math.isfinite(price)
        ]
        for rule_id, (topic, kind, _, order_size, _) in rules.items():
            if symbol is not None and topic is not None:
                amount = order_size if kind in ("tumbling", "sliding") else None
                for seq, price in evaluate_rule(rules, rule_id, ticks) or []:
                    yield rule_id, topic, seq, symbol, price, amount


@pytest.mark.parametrize("query", [rule_module_outputs, delivery.stream_rule_module])
def test_module_outputs_match_python_reference(
    spark, data_dir, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(delivery, "drain_stored", partial(replay_stored, tmp_path))
    assert_rows(query(spark, data_dir), compute_expected_outputs(data_dir))


def test_rejected_rules_are_reported_with_reasons(spark, tmp_path):
    rejections = {
        (1, "T", "Average", 2, None, None): "unknown_kind",
        (2, "T", "tumbling", 1, 5, None): "bad_window_size",
        (3, "T", "sliding", 2, 0, None): "bad_order_size",
        (4, "T", "delay", 1, None, 99): "missing_source",
        (5, "T", "delay", 1, None, 6): "circular_source",
        (6, "T", "delay", 1, None, 5): "circular_source",
        (7, "T", "delay", 1, None, 5): "refused_source",
        (8, "T", "delay", 1, None, 1): "refused_source",
        (9, "T", "delay", 1, None, 4): "refused_source",
    }
    ticks_dir = append_rows(tmp_path, PRICE_TICKS, make_tick_series([1.0, 2.0]))
    settings_dir = append_rows(tmp_path, RULE_SETTINGS, rejections)
    assert_rows(run_rule_module(spark, ticks_dir, settings_dir, f"{tmp_path}/out"), [])
    report = SnapshotTable(
        spark, f"{tmp_path}/out/refused", "rule_id BIGINT, reason STRING"
    )
    assert_rows(
        report.read(), [(rule[0], reason) for rule, reason in rejections.items()]
    )


def test_max_window_size_emits_no_rows_and_does_not_affect_other_rules(spark, tmp_path):
    kinds = ["delay", "average", "tumbling", "sliding"]
    rules = [(rule_id, "T", kind, 2**31 - 1, 1) for rule_id, kind in enumerate(kinds)]
    append_rows(tmp_path, RULE_SETTINGS, [*rules, (9, "T", "average", 1)])
    append_rows(tmp_path, PRICE_TICKS, make_tick_series([1.0, 2.0]))
    assert_rows(
        rule_module_outputs(spark, tmp_path), compute_expected_outputs(tmp_path)
    )
