"""Tests that task count scales with row count, with unchanged results and no extra shuffles or sorts."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_matches_sql, get_physical_plan, to_tuples
from tickloom.operators.recurrences import ExponentialAverages, scan
from tickloom.operators.running import running, total
from tickloom.operators.sequences import POSITION, KeyedSequences
from tickloom.operators.windows import get_evicted_rows, add_row_numbers, sliding_stats
from tickloom.plans import indicators, indicators_sql

ROWS_PER_TASK = 5000
OPERATORS = {
    "sliding_stats": lambda events: sliding_stats(events, 50, "value"),
    "running": lambda events: running(events, {"sum": total("value")}),
    "scan": lambda events: scan(
        events, "value", ExponentialAverages((0.5,)), "mean DOUBLE"
    ),
}


@pytest.fixture
def session(spark):
    """Return a session with too few shuffle partitions for the test data."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def small_tasks(session):
    session.conf.set("spark.tickloom.rowsPerTask", str(ROWS_PER_TASK))


def make_events(session, num_rows, key="id % 500"):
    df = session.range(num_rows).selectExpr(
        "id AS seq", f"{key} AS key", "double(id % 7) AS value"
    )
    return KeyedSequences.of(df, "key", "seq")


def get_partition_sizes(df):
    return [size for _, size in to_tuples(df.groupBy(spark_partition_id()).count())]


def test_partition_count_scales_by_default(session):
    sizes = get_partition_sizes(add_row_numbers(make_events(session, 3_000_000)))
    assert sum(sizes) == 3_000_000 and max(sizes) < 1_000_000


@pytest.mark.parametrize("operator", OPERATORS)
@pytest.mark.parametrize(
    "key", ["id % 500", "if(id % 4 = 0, -1, id % 500)"], ids=["even", "hot"]
)
def test_partition_sizes_stay_below_twice_the_target(
    session, small_tasks, operator, key
):
    sizes = get_partition_sizes(OPERATORS[operator](make_events(session, 64_000, key)))
    assert sum(sizes) == 64_000 and max(sizes) < 2 * ROWS_PER_TASK


def test_chained_operators_share_one_shuffle(session, small_tasks):
    events = make_events(session, 64_000)
    lagged = events.derive(get_evicted_rows(events, 3, earlier="value").drop(POSITION))
    assert (
        get_physical_plan(running(lagged, {"sum": total("earlier")})).count("Exchange")
        == 1
    )


def test_long_window_stats_match_sql_with_extra_partitions(
    session, small_tasks, medium_dir
):
    result = indicators.long_window_stats(session, medium_dir)
    assert_matches_sql(result, medium_dir, indicators_sql.LONG_WINDOW_STATS)


def test_long_window_stats_plan_has_three_sorts(spark, sample_dir):
    assert (
        get_physical_plan(indicators.long_window_stats(spark, sample_dir)).count(
            "Sort ["
        )
        == 3
    )
