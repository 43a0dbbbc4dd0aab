"""Tests for source mixing against iteratively computed reference targets."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import documents, with_conflicting_columns, split_words
from tests.support import assert_rows, append_rows, frame, get_physical_plan, to_tuples
from tickloom.llm.mixing import (
    compute_document_sizes,
    compute_golden_ratio_stride,
    mix_sources,
    compute_source_targets,
)
from tickloom.llm.queries import source_mix
from tickloom.llm.tables import DOCUMENTS

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def compute_expected_targets(sizes, weights):
    capped = {}
    while True:
        budget = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def test_query_meets_targets_to_nearest_word(spark, tmp_path):
    rng = Random(0)
    names = ["", "B", "a", "blank", "hot", "tiny", "é", "\uffff", "𝛽", None]
    doc_sources = rng.choices(names, [4, 1, 3, 0, 40, 0, 2, 6, 1, 5], k=600)
    rows = [
        (n, "w\t" * rng.randrange(200), "en", source)
        for n, source in enumerate(doc_sources)
    ]
    rows += [(600, None, None, "blank"), (601, "one", None, "tiny")]
    rows += [(602, "x " * 50_000, None, "hot")]
    append_rows(tmp_path, DOCUMENTS, rows)
    sizes = {
        name: sum(len(split_words(row[1])) for row in rows if row[3] == name)
        for name in names
    }
    targets = compute_expected_targets(
        sizes, {name: index % 3 + 1 for index, name in enumerate(names)}
    )

    result = source_mix(spark, tmp_path)
    sampled_words = Counter()
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Python", "Arrow", "NestedLoop")
    )
    for (doc_id, text, _, source), actual in zip(
        rows, sorted(to_tuples(result)), strict=True
    ):
        size = len(split_words(text))
        assert actual[:4] == (
            doc_id,
            size,
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert actual[4] <= 3 * size
        sampled_words[source] += actual[4]
    assert all(abs(sampled_words[name] - targets[name]) <= 0.5 + 1e-6 for name in names)


def test_schedule_maintains_target_proportions_throughout(spark):
    rows = [(n, "w " * (5 + n % 40), None, "aabc"[n % 4]) for n in range(800)]
    sizes = compute_document_sizes(
        documents(spark, [*rows, *rows[:50], (None, "unweighted", None, "d")])
    )
    weights = frame(
        spark, WEIGHTS_SCHEMA, [("a", 1), ("b", 3), ("c", 3), ("c", 3), ("z", 9)]
    )
    targets = compute_source_targets(sizes, with_conflicting_columns(weights))
    mix = sorted(to_tuples(mix_sources(sizes, targets, block_words=16)))
    assert mix == sorted(
        to_tuples(mix_sources(sizes.repartition(3), targets, block_words=16))
    )

    slot_sizes = Counter()
    words_read = Counter()
    source_by_slot = {}
    epochs = defaultdict(list)
    for slot, offset, doc_id, epoch, start, length in mix:
        assert (offset, start) == (slot_sizes[slot], words_read[doc_id, epoch])
        slot_sizes[slot] += length
        words_read[doc_id, epoch] += length
        assert source_by_slot.setdefault(slot, rows[doc_id][3]) == rows[doc_id][3]
        epochs[source_by_slot[slot]].append(epoch)
    assert (
        list(slot_sizes) == list(range(len(slot_sizes)))
        and sum(n != 16 for n in slot_sizes.values()) <= 3
    )
    assert (
        all(source_epochs == sorted(source_epochs) for source_epochs in epochs.values())
        and max(epochs["c"]) == 2
    )
    for source, share in {"a": 0.1, "b": 0.3, "c": 0.6}.items():
        deviation = np.cumsum(
            [(name == source) - share for name in source_by_slot.values()]
        )
        assert np.abs(deviation).max() < 4


def test_meets_targets_for_thousands_of_skewed_sources(spark, tmp_path):
    rng = Random(1)
    sizes = {
        f"host{index}": int(rng.paretovariate(0.8)) % 9000 for index in range(3000)
    }
    rows = [
        (n, "w " * size, None, name) for n, (name, size) in enumerate(sizes.items())
    ]
    append_rows(tmp_path, DOCUMENTS, rows)
    targets = compute_expected_targets(
        sizes, {name: index % 3 + 1 for index, name in enumerate(sorted(sizes))}
    )
    for name, actual in zip(
        sizes, sorted(to_tuples(source_mix(spark, tmp_path))), strict=True
    ):
        assert actual[3] == pytest.approx(targets[name])
        assert abs(actual[4] - targets[name]) <= 0.5 + 1e-6


def test_uses_only_positive_finite_weights_even_if_budget_is_unmet(spark):
    weights = {"a": 1.0, "b": math.nan, "c": math.inf, "d": -1.0, "e": 0.0, "f": None}
    sizes = frame(spark, "source STRING, size BIGINT", [(name, 10) for name in weights])
    targets = compute_source_targets(
        sizes, frame(spark, WEIGHTS_SCHEMA, list(weights.items()))
    )
    assert_rows(targets, [(name, 10, 30.0 * (name == "a")) for name in weights])


@pytest.mark.parametrize("points", [1, 2, 30, 1024, 30_030])
def test_stride_visits_every_point(points):
    stride = compute_golden_ratio_stride(points)
    assert len({slot * stride % points for slot in range(points)}) == points


@pytest.mark.parametrize("rows", [[], [(1, None, None, "a")]])
def test_empty_input_or_null_text(spark, tmp_path, rows):
    append_rows(tmp_path, DOCUMENTS, rows)
    assert_rows(source_mix(spark, tmp_path), [(1, 0, 0, 0.0, 0)] * len(rows))
