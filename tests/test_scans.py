"""Tests that recurrences and first crossings match sequential results for any segmentation."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows, frame
from tickloom.learning.regimes import RegimeModel
from tickloom.operators.crossings import MaxTree, find_first_crossing
from tickloom.operators.recurrences import (
    BoundedTotal,
    ExponentialAverages,
    MinGapSelector,
    scan,
)
from tickloom.operators.sequences import KeyedSequences

SPLIT_POINTS = st.sets(st.integers(1, 60))
property_test_settings = settings(deadline=None, database=None)


@pytest.fixture
def small_arrow_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def run_in_segments(recurrence, values, split_points):
    """Run the recurrence per segment, seeding its state from the preceding segments' summaries."""
    state, states = None, []
    for segment in np.split(
        np.array(values), sorted(point for point in split_points if point < len(values))
    ):
        states.append(recurrence.run(state, segment))
        state = recurrence.leap(state, recurrence.summarise(segment))
    return np.concatenate(states)


def compute_bounded_totals(deltas, limit):
    def step(total, delta):
        return total + delta if 0 <= total + delta <= limit else total

    return list(accumulate(deltas, step, initial=0))[1:]


@property_test_settings
@given(
    st.lists(st.floats(1e-6, 1e12), min_size=1, max_size=60),
    st.floats(1e-3, 1),
    SPLIT_POINTS,
)
def test_exponential_average(values, weight, split_points):
    expected = list(
        accumulate(values, lambda mean, value: weight * value + (1 - weight) * mean)
    )
    averages = run_in_segments(ExponentialAverages((weight,)), values, split_points)[
        :, 0
    ]
    assert averages == pytest.approx(expected, rel=1e-12)


@property_test_settings
@given(
    st.lists(st.integers(-12, 12) | st.just(2**63 - 1), min_size=1, max_size=60),
    SPLIT_POINTS,
)
def test_bounded_total(deltas, split_points):
    assert run_in_segments(BoundedTotal(10), deltas, split_points)[
        :, 0
    ].tolist() == compute_bounded_totals(deltas, 10)


def test_bounded_total_when_all_start_states_converge_within_a_segment():
    deltas = np.random.default_rng(0).integers(-40, 41, 6000).tolist()
    totals = run_in_segments(BoundedTotal(50), deltas, {2500, 5000})[:, 0]
    assert totals.tolist() == compute_bounded_totals(deltas, 50)


@property_test_settings
@given(
    st.sets(st.integers(1, 90), min_size=1, max_size=60),
    st.integers(1, 6),
    SPLIT_POINTS,
)
def test_min_gap_selector(positions, gap, split_points):
    expected = accumulate(
        sorted(positions), lambda last, new: new if new - last >= gap else last
    )
    assert run_in_segments(MinGapSelector(gap), sorted(positions), split_points)[
        :, 0
    ].tolist() == list(expected)


@property_test_settings
@given(st.lists(st.integers(0, 4), min_size=1, max_size=60), SPLIT_POINTS)
def test_regime_filter(observations, split_points):
    model = RegimeModel.fit(np.zeros((0, 5), int), np.zeros(0))
    belief, expected = model.start, []
    for observation in observations:
        belief = belief @ model.transition * model.emission[:, observation]
        expected.append(belief / belief.sum())
    assert run_in_segments(model, observations, split_points) == pytest.approx(
        np.array(expected)
    )


@property_test_settings
@given(st.lists(st.integers(0, 9) | st.just(np.nan), max_size=40), st.integers(-1, 9))
def test_max_tree(levels, threshold):
    starts = np.arange(len(levels) + 1)
    actual = MaxTree(np.array(levels, float)).first_above(
        starts, np.full(len(starts), threshold)
    )
    indices_above = [
        index for index, level in enumerate(levels) if level > threshold
    ] + [len(levels)]
    assert actual.tolist() == [
        min(index for index in indices_above if index >= start) for start in starts
    ]


def test_scan_carries_state_across_arrow_batches(
    spark, whole_or_split, small_arrow_batches
):
    deltas = np.random.default_rng(1).integers(-6, 8, 150).tolist()
    rows = [
        (key, seq, delta) for key in ("a", None) for seq, delta in enumerate(deltas)
    ]
    events = KeyedSequences.of(
        frame(spark, "key STRING, seq INT, change BIGINT", rows), "key", "seq"
    )
    result_df = scan(
        events, "change", BoundedTotal(10), "held BIGINT, applied BIGINT"
    ).drop("applied")
    assert_rows(
        result_df,
        [
            (*row, total)
            for row, total in zip(rows, compute_bounded_totals(deltas, 10) * 2)
        ],
    )


@pytest.mark.parametrize("inclusive", [False, True])
def test_single_spike_resolves_pending_crossings_after_long_decline(
    spark, whole_or_split, small_arrow_batches, inclusive
):
    levels = [*range(200, 0, -1), 50, 50, 150, 3]
    rows = [
        (key, seq, float(level), level + 1.0)
        for key in "ab"
        for seq, level in enumerate(levels)
    ]
    df = frame(spark, "key STRING, seq INT, level DOUBLE, target DOUBLE", rows)
    crossings_df = find_first_crossing(
        KeyedSequences.of(df, "key", "seq"), {"level": "target"}, [], inclusive
    )

    def find_expected_crossing(seq, target):
        later_seqs = range(seq + 1, len(levels))
        return next(
            (
                n
                for n in later_seqs
                if levels[n] > target or inclusive and levels[n] == target
            ),
            None,
        )

    expected = [
        (key, seq, find_expected_crossing(seq, target)) for key, seq, _, target in rows
    ]
    assert_rows(crossings_df.selectExpr("key", "seq", "hit.seq AS hit"), expected)
