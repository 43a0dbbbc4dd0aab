"""Test that a join side is broadcast only if its schema or measured size shows that it fits."""

import pytest
from pyspark.sql.functions import expr

from tests.support import assert_rows, get_physical_plan
from tickloom.storage import scratch


@pytest.mark.parametrize(
    "value, is_measured, is_broadcast",
    [
        ("struct(id, id / 2 AS half, localtimestamp() AS ts)", False, True),
        ("struct(id, 'short' AS note)", True, True),
        ("struct(id, repeat('long', 1000) AS note)", True, False),
        ("sequence(id, id + 1000)", True, False),
    ],
)
def test_size_is_measured_only_for_variable_width_rows(
    spark, setting, monkeypatch, value, is_measured, is_broadcast
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 10_000)
    lookup_df = scratch.broadcast_if_size_fits(
        spark.range(10).withColumn("value", expr(value)), 10
    )
    joined = spark.range(100).join(lookup_df, "id")
    assert bool(lookup_df.inputFiles()) == is_measured
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast
    assert_rows(joined.select("id"), [(row_id,) for row_id in range(10)])
