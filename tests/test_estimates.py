"""Tests that the approximate reports stay within their error bounds."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from tests.support import assert_rows, append_rows, frame, run_sql, to_tuples
from tickloom.operators.frequent import get_frequent_keys, update_counters
from tickloom.plans import reports
from tickloom.plans.reports_sql import SIGNALLING_SYMBOLS, SORTED_STRENGTHS
from tickloom.sources.tables import PRICE_TICKS
from tickloom.storage.scratch import materialize
from tickloom.streaming.landing import stream_approx_hot_symbols
from tickloom.streaming.landing_sql import ROWS_PER_SYMBOL


@pytest.fixture(params=["awkward_dir", "large_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_within_rank_error_bound(spark, tables):
    strengths = dict(to_tuples(run_sql(tables, SORTED_STRENGTHS)))
    estimates = to_tuples(reports.approx_trend_quantiles(spark, tables))
    assert {row[:2] for row in estimates} == {
        (name, len(symbol_strengths)) for name, symbol_strengths in strengths.items()
    }
    for symbol, count, *values in estimates:
        assert values == sorted(values)
        for quantile, value in zip(reports.QUANTILES.values(), values):
            ranks = 1 + np.flatnonzero(np.array(strengths[symbol]) == value)
            assert np.abs(ranks - quantile * count).min() <= 0.005 * count + 1


def test_approx_distinct_symbol_counts_are_within_five_percent(spark, tables):
    exact = {row[:3]: row[3] for row in to_tuples(run_sql(tables, SIGNALLING_SYMBOLS))}
    estimated = {
        row[:3]: row[3]
        for row in to_tuples(reports.approx_signalling_symbols(spark, tables))
    }
    assert estimated == pytest.approx(exact, rel=0.05)


def test_grand_total_row_is_present_without_signals(spark, tmp_path):
    append_rows(tmp_path, PRICE_TICKS, [])
    assert_rows(
        reports.approx_signalling_symbols(spark, tmp_path), [("all", None, 0, 0)]
    )


def test_hot_symbol_estimates_are_within_error_bounds(spark, tables):
    exact = dict(to_tuples(run_sql(tables, ROWS_PER_SYMBOL)))
    total = sum(exact.values())
    reported = to_tuples(stream_approx_hot_symbols(spark, tables))
    assert {
        name for name, row_count in exact.items() if row_count >= 0.002 * total
    } <= {r[0] for r in reported}
    for symbol, estimate, total_rows in reported:
        assert total_rows == total and exact[symbol] >= 0.0015 * total
        assert 0 <= exact[symbol] - estimate <= 0.0005 * total


def test_bounded_counters_retain_heavy_hitter_that_is_never_top_key_in_a_batch(spark):
    rng, summary, exact = Random(2), None, Counter()
    for batch in range(5):
        keys = (
            [f"burst {batch}"] * 30
            + ["steady"] * 25
            + [str(rng.random()) for _ in range(45)]
        )
        keys = keys if batch else []
        exact.update(keys)
        summary = materialize(
            update_counters(summary, frame(spark, "key STRING", zip(keys)), "key", 4)
        )
    [(total, max_undercount, counters)] = to_tuples(summary)
    assert total == 400 and len(counters) <= 4 and max_undercount <= total / 5
    assert all(
        0 <= exact[counter["key"]] - counter["n"] <= max_undercount
        for counter in counters
    )
    assert [row[0] for row in to_tuples(get_frequent_keys(summary, "key", 0.25))] == [
        "steady"
    ]
