"""Tests for correlation graph edges and connected components."""

from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.support import assert_matches_sql, assert_rows, append_rows, frame
from tickloom.learning.comovement import comoving_symbol_groups
from tickloom.learning.comovement_sql import COMOVING_GROUPS
from tickloom.operators import correlation
from tickloom.operators.components import connected_components
from tickloom.sources.tables import PRICE_TICKS


def test_groups_match_reference_sql_on_sample_data(spark, medium_dir):
    assert_matches_sql(
        comoving_symbol_groups(spark, medium_dir), medium_dir, COMOVING_GROUPS
    )


def test_groups_across_tiles_with_gaps_duplicate_series_and_constant_prices(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(correlation, "BLOCK", 4)
    monkeypatch.setattr(correlation, "MIN_TILE_SERIES", 4)
    random, hours = np.random.default_rng(4), 80
    factors = random.normal(size=(4, hours))
    returns = [
        factors[n % 4] + random.normal(size=hours) * (n % 5) / 4 for n in range(60)
    ]
    returns += [
        np.zeros(hours),
        *[np.where(np.arange(hours) > 70, factors[0], 0.0)] * 6,
    ]
    ticks = []
    for index, symbol_returns in enumerate(returns):
        prices = np.exp(np.cumsum(symbol_returns) / 100)[: 68 if index % 3 else hours]
        for hour in np.flatnonzero(random.random(len(prices)) < 0.92).tolist():
            timestamp = datetime(2025, 3, 8, 0, 30) + timedelta(hours=hour)
            ticks.append(
                (
                    len(ticks),
                    f"{'é𝛽Ｚz'[index // 4 % 4]}{index}",
                    prices[hour],
                    timestamp,
                )
            )
    append_rows(tmp_path, PRICE_TICKS, ticks)
    assert_matches_sql(
        comoving_symbol_groups(spark, tmp_path), tmp_path, COMOVING_GROUPS
    )


@pytest.mark.parametrize("in_jvm", [False, True])
def test_connected_components_on_chain_and_star_graphs(spark, in_jvm):
    chain = Random(1).sample(range(200), 200)
    edges = [
        *pairwise(chain),
        *[(1050, leaf) for leaf in range(1000, 1050)],
        (5000, 5000),
    ]
    expected = [(node, 0, 200) for node in chain] + [
        (node, 1000, 51) for node in range(1000, 1051)
    ]
    result = connected_components(frame(spark, "a INT, b INT", edges), in_jvm=in_jvm)
    assert_rows(result, [*expected, (5000, 5000, 1)])
