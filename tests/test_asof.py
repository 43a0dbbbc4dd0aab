"""Tests for as-of joins, followed-by patterns, latest-row selection and upserts."""

import math

import pytest

from tests.support import assert_rows, frame
from tickloom.operators.asof import (
    match_followed_by,
    asof_join_backward,
    asof_join_forward,
)
from tickloom.operators.latest import get_latest_rows, upsert_latest

SCHEMA = "seq BIGINT, key STRING, value DOUBLE"
SIDE_ROWS = [
    (2, "a", 1.0),
    (5, "a", None),
    (5, "a", None),
    (3, None, 9.0),
    (4, "A", 9.0),
]
TRIGGER_ROWS = [(1, "a"), (2, "a"), (4, "a"), (4, "a"), (6, "a"), (7, None)]


def test_asof_join_backward_is_inclusive_and_does_not_skip_null_values(spark):
    sides = {"side": frame(spark, SCHEMA, SIDE_ROWS)}
    joined = asof_join_backward(frame(spark, SCHEMA, TRIGGER_ROWS), sides, "key", "seq")
    assert_rows(joined.select("seq", "side.value"), [(2, 1.0), (4, 1.0), (6, None)])


@pytest.mark.parametrize("inclusive, partner_of_2", [(True, 2), (False, 5)])
def test_asof_join_forward(spark, inclusive, partner_of_2):
    triggers = frame(spark, SCHEMA, TRIGGER_ROWS)
    sides = {"side": frame(spark, SCHEMA, SIDE_ROWS)}
    joined = asof_join_forward(
        triggers, sides, "key", "seq", inclusive=inclusive, keep_unmatched=True
    )
    expected = [(1, 2), (2, partner_of_2), (4, 5), (6, None), (7, None)]
    assert_rows(joined.selectExpr("seq", "side.seq AS partner"), expected)


def test_followed_by_does_not_reuse_a_row_within_a_match(spark):
    df = frame(spark, SCHEMA, [(seq, "a") for seq in range(1, 5)])
    matches = match_followed_by({"x": df, "y": df, "z": df}, "key", "seq")
    assert_rows(
        matches.selectExpr("x.seq x", "y.seq y", "z.seq z"), [(1, 2, 3), (2, 3, 4)]
    )


def test_get_latest_rows_takes_all_values_from_one_row(spark):
    df = frame(spark, SCHEMA, [*SIDE_ROWS, (8, None, math.nan)])
    assert_rows(
        get_latest_rows(df, "key", "seq"),
        [("a", 5, None), (None, 8, math.nan), ("A", 4, 9.0)],
    )


def test_upsert_overwrites_only_with_strictly_newer_rows(spark):
    target = frame(
        spark, SCHEMA, [(5, "tie", 1.0), (5, "old", 1.0), (5, "new", 1.0), (5, "idle")]
    )
    updates = frame(
        spark,
        SCHEMA,
        [(5, "tie", 2.0), (4, "old", 2.0), (6, "new", 2.0), (1, "added", 2.0)],
    )
    expected = [
        (5, "tie", 1.0),
        (5, "old", 1.0),
        (6, "new", 2.0),
        (5, "idle", None),
        (1, "added", 2.0),
    ]
    assert_rows(upsert_latest(target, updates, "key", "seq"), expected)
