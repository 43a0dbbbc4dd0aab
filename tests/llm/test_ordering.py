"""Tests for distributed ranking against a local sort. Each list of values is in ascending order."""

from random import Random

import pytest

from tests.support import assert_rows, frame
from tickloom.llm.ordering import with_rank


@pytest.mark.parametrize(
    "kind, values",
    [
        (
            "STRING",
            ["", "\0", " ", '"', "10", "9", "B", "\\", "a", "é", "\uffff", "𝛽", None],
        ),
        ("STRING", [None]),
        ("BIGINT", [-(2**63), -1, 0, 2**53, 2**53 + 1, 2**63 - 1, None]),
        ("DOUBLE", [-1e300, -0.5, 0.0, 1e-300, 0.1, 3.0, None]),
    ],
)
def test_ranks_ascending_with_nulls_last(spark, kind, values):
    indices = Random(0).choices(range(len(values)), k=300)
    df = frame(
        spark, f"id BIGINT, value {kind}", enumerate(values[index] for index in indices)
    )
    sorted_ids = sorted(range(len(indices)), key=indices.__getitem__)
    ranked = with_rank(df, "rank", "value", "id")
    assert_rows(ranked.select("rank", "id"), list(enumerate(sorted_ids)))
