"""Tests for hash-based sampling, checked against a full sort on the driver."""

import pytest
from pyspark.sql.functions import xxhash64

from tests.support import assert_rows, get_physical_plan, to_tuples
from tickloom.operators.samples import hash_sample


@pytest.mark.parametrize("count", [0, 7, 50_000])
def test_hash_sample_returns_rows_with_lowest_hashes(spark, count):
    df = spark.range(count, numPartitions=16)
    lowest_hash_rows = sorted(to_tuples(df.select(xxhash64("id"), "id")))[:100]
    assert_rows(
        hash_sample(df, "id", 100), [(row_id,) for _, row_id in lowest_hash_rows]
    )


def test_hash_sample_prefilters_rows(spark):
    assert "Filter" in get_physical_plan(hash_sample(spark.range(50_000), "id", 100))
