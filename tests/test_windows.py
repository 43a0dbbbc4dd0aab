"""Tests for count windows and running aggregates, compared with plain Python implementations."""

import math
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import coalesce, lit

from tests.support import assert_rows, frame, group_rows_by_key
from tickloom.operators import windows
from tickloom.operators.running import (
    max_aggregate,
    last_non_null_aggregate,
    running,
    total,
)
from tickloom.operators.sequences import POSITION, KeyedSequences

SCHEMA = "seq BIGINT, key STRING, value DOUBLE"


def make_rows():
    rng = Random(1)
    keys = rng.choices(["a", None, "", "b"], [30, 8, 2, 0.3], k=420)
    values = [None, *map(float, range(9))]
    rows = [(2**55 + 3 * n, key, rng.choice(values)) for n, key in enumerate(keys)]
    return rng.sample(rows + rows[::7], len(rows) + len(rows[::7]))


ROWS = make_rows()


@pytest.fixture
def events(spark, whole_or_split):
    return KeyedSequences.of(frame(spark, SCHEMA, ROWS), "key", "seq")


def compute_key_histories():
    """Yield each row's seq with all values for its key up to and including that row."""
    for rows in group_rows_by_key(ROWS).values():
        for row_number, (seq, _, _) in enumerate(rows, start=1):
            yield seq, [value for _, _, value in rows[:row_number]]


def test_split_keys_fixture_splits_both_hot_keys(spark, split_keys):
    counts = KeyedSequences.of(frame(spark, SCHEMA, ROWS), "key", "seq").segments.counts
    assert len(counts) >= 2 and max(counts) > 50


@pytest.mark.parametrize("size", [1, 16, 17, 260])
def test_sliding_windows(events, size):
    result = windows.sliding(events, size, keep_short=True, held="value")
    expected = [
        (seq, len(values), values[-size:]) for seq, values in compute_key_histories()
    ]
    assert_rows(result.select("seq", POSITION, "held"), expected)


@pytest.mark.parametrize("size", [1, 50, 2**31 - 1])
def test_get_evicted_rows(events, size):
    expected = [
        (seq, values[-size - 1])
        for seq, values in compute_key_histories()
        if len(values) > size
    ]
    assert_rows(
        windows.get_evicted_rows(events, size, left="value").select("seq", "left"),
        expected,
    )


@pytest.mark.parametrize(
    "size, keep_short", [(1, False), (5, True), (23, False), (23, True)]
)
def test_batches(events, size, keep_short):
    chunks = [
        (start // size, rows[start : start + size])
        for rows in group_rows_by_key(ROWS).values()
        for start in range(0, len(rows), size)
    ]
    expected = [
        (*chunk[-1], chunk_index, [value for _, _, value in chunk])
        for chunk_index, chunk in chunks
        if keep_short or len(chunk) == size
    ]
    assert_rows(
        windows.batches(events, size, keep_short, held="value").drop(POSITION), expected
    )


@pytest.mark.parametrize("size", [1, 2, 37])
def test_sliding_stats(events, size):
    expected = []
    for seq, values in compute_key_histories():
        non_null = [value for value in values[-size:] if value is not None]
        expected.append(
            (
                seq,
                len(non_null),
                *[agg(non_null) if non_null else None for agg in (sum, min, max)],
            )
        )
    result = windows.sliding_stats(events, size, "value")
    assert_rows(result.select("seq", "count", "total", "low", "high"), expected)


@pytest.mark.parametrize("reverse", [False, True])
def test_running_aggregates(events, reverse):
    aggregates = {
        "sum": total(coalesce("value", lit(0.0))),
        "max": max_aggregate(coalesce("value", lit(0.0))),
        "near": last_non_null_aggregate("value", reverse),
        "rows": total(lit(1)).of_whole_key(),
    }
    expected = []
    for rows in group_rows_by_key(ROWS).values():
        seqs, _, values = zip(*(rows[::-1] if reverse else rows))
        filled = [value or 0.0 for value in values]
        last_non_null = accumulate(values, lambda acc, x: acc if x is None else x)
        expected += zip(
            seqs,
            accumulate(filled),
            accumulate(filled, max),
            last_non_null,
            [len(rows)] * len(rows),
        )
    assert_rows(
        running(events, aggregates, reverse).select("seq", *aggregates), expected
    )


def test_supports_composite_partition_and_sort_keys(spark, whole_or_split):
    rows = [("x", n % 2 or None, f"{n // 20:03d}", n % 20) for n in range(300)]
    df = frame(spark, "venue STRING, book INT, day STRING, step INT", rows)
    result = windows.add_row_numbers(
        KeyedSequences.of(df, ["venue", "book"], ["day", "step"])
    )
    assert_rows(result, [(*row, n // 2 + 1) for n, row in enumerate(rows)])


def test_apply_to_chunks_preserves_large_integers_nulls_and_nans(spark):
    rows = [
        (2**53 + 1, "a", None),
        (2**53 + 3, "a", math.nan),
        (2**53 + 5, "a", 1.0),
        (1, "b", 2.0),
    ]
    result = windows.apply_to_chunks(
        KeyedSequences.of(frame(spark, SCHEMA, rows[::-1]), "key", "seq"),
        2,
        ["seq", "value"],
        predicate=lambda chunk: chunk["key"] == "a",
        mapper=lambda chunk: {"first": chunk["seq"][0], "seen": repr(chunk["value"])},
        schema="first BIGINT, seen STRING",
    )
    assert_rows(result, [(2**53 + 1, "[None, nan]"), (2**53 + 5, "[1.0]")])


def test_rejects_invalid_window_sizes(spark):
    events = KeyedSequences.of(frame(spark, SCHEMA, []), "key", "seq")
    with pytest.raises(ValueError, match="at least 1"):
        windows.sliding(events, 0)
    with pytest.raises(ValueError, match="sees 2 rows back"):
        windows.get_evicted_rows(events.frame(before=2), 3)
