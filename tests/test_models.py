"""Tests for the outcome and regime models, evaluated on held-out data."""

from fractions import Fraction

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_rows,
    frame,
    run_sql,
    make_tick_series,
    to_tuples,
)
from tickloom.learning import outcomes, regimes
from tickloom.learning.outcomes_sql import LABELLED_SIGNALS
from tickloom.learning.regimes_sql import BATCH_SIGNALS
from tickloom.operators.ranks import exact_quantile
from tickloom.plans.ticks import sequence_by_symbol, load_valid_ticks
from tickloom.sources.tables import PRICE_TICKS


def test_signals_folds_and_outcomes_match_reference_sql(spark, data_dir):
    scored = to_tuples(outcomes.signal_outcome_model(spark, data_dir))
    assert_rows(
        [row[:4] for row in scored], to_tuples(run_sql(data_dir, LABELLED_SIGNALS))
    )
    assert all(0 < row[4] < 1 for row in scored)


def test_outcome_model_beats_base_rate_on_test_fold(spark, large_dir):
    scored = outcomes.signal_outcome_model(spark, large_dir).toArrow().to_pandas()
    train = scored[scored.fold == "train"]
    test = scored[scored.fold == "test"]

    def log_loss(probability):
        return -np.log(np.where(test.won, probability, 1 - probability)).mean()

    assert log_loss(test.probability) < log_loss(train.won.mean()) - 0.005


def test_features_have_no_lookahead_leakage(spark, sample_dir):
    ticks = load_valid_ticks(spark, sample_dir)
    median_seq = exact_quantile(ticks.rows, "seq", Fraction(1, 2))
    perturbed_df = ticks.rows.selectExpr(
        "seq", "symbol", f"if(seq > {median_seq}, 1e6, price) AS price"
    )

    def build_early_features(prices):
        return (
            outcomes.build_signal_examples(prices)
            .where(f"seq <= {median_seq}")
            .select("seq", "features")
        )

    assert_rows(
        build_early_features(sequence_by_symbol(perturbed_df)),
        to_tuples(build_early_features(ticks)),
    )


@pytest.mark.parametrize("ticks", [8, 40])
def test_single_signal_or_single_class_yields_valid_probabilities(
    spark, tmp_path, ticks
):
    append_rows(
        tmp_path, PRICE_TICKS, make_tick_series(map(float, range(1, ticks + 1)))
    )
    probabilities = to_tuples(
        outcomes.signal_outcome_model(spark, tmp_path).select("probability")
    )
    assert len(probabilities) == ticks // 4 - 1 and all(
        0 < p < 1 for (p,) in probabilities
    )


@pytest.mark.parametrize("share", [Fraction(0), Fraction(1, 3), Fraction(99, 100)])
def test_exact_quantile_matches_sorted_values(spark, share):
    values = sorted(
        [-(2**63), 2**63 - 1, *range(-20, 20), *[3**power for power in range(39)]]
    )
    df = frame(spark, "n BIGINT", zip(values))
    assert exact_quantile(df, "n", share) == values[int(share * len(values))]


def test_every_batch_is_assigned_a_regime(spark, data_dir):
    labelled_df = regimes.trend_regimes(spark, data_dir)
    batches_df = labelled_df.select("seq", "symbol", "batch_no", "mean_price", "signal")
    assert_matches_sql(batches_df, data_dir, BATCH_SIGNALS)
    assert labelled_df.where("abs(p_falling + p_calm + p_rising - 1) > 1e-12").isEmpty()


def test_recovers_true_regimes_from_synthetic_prices(spark, tmp_path):
    rng, true_regimes = np.random.default_rng(0), {}
    for symbol_id in range(30):
        drifts = np.repeat(rng.integers(-1, 2, 25), 32)
        prices = (symbol_id + 1) * np.exp(
            np.cumsum(drifts + rng.normal(size=800) / 2) / 1000
        )
        append_rows(
            tmp_path,
            PRICE_TICKS,
            make_tick_series(prices, str(symbol_id), start=1000 * symbol_id),
        )
        true_regimes |= {
            1000 * symbol_id + step: regimes.REGIMES[d + 1]
            for step, d in enumerate(drifts)
        }
    predictions = to_tuples(
        regimes.trend_regimes(spark, tmp_path).select("seq", "regime")
    )
    assert np.mean([regime == true_regimes[seq] for seq, regime in predictions]) > 0.75


def test_rising_regime_signals_have_higher_hit_rate_on_test_fold(spark, large_dir):
    won_by_seq = {
        seq: outcome
        for seq, _, _, outcome in to_tuples(run_sql(large_dir, LABELLED_SIGNALS))
    }
    test_df = regimes.trend_regimes(spark, large_dir).where("signal AND fold = 'test'")
    signals = to_tuples(test_df.select("seq", "trade"))

    def hit_rate(traded):
        return np.mean(
            [
                won_by_seq[seq]
                for seq, trade in signals
                if trade == traded and seq in won_by_seq
            ]
        )

    assert hit_rate(True) > hit_rate(False) + 0.01


def test_regime_model_warns_when_fit_does_not_converge(monkeypatch):
    monkeypatch.setattr(regimes, "MAX_ITERATIONS", 1)
    with pytest.warns(RuntimeWarning, match="did not settle"):
        regimes.RegimeModel.fit(np.array([[0, 0, 4, 4, 2]]), np.array([100]))
