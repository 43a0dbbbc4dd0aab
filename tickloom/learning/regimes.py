"""Detect falling, calm and rising regimes in batch mean prices with a hidden Markov model.

Each log return between batch means is discretised into a grade relative to the symbol's recent
returns, so one model fits all symbols and is robust to bad ticks. Spark counts the n-grams of
grades. The count table is bounded regardless of history length and is all that Baum-Welch needs.
The model is trained on the earlier batches. Labels come from forward filtering, which has no
look-ahead, so the labels of the later batches could have been used in live trading.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    get,
    greatest,
    lit,
    shiftright,
    sort_array,
    when,
)

from tickloom.functions.numbers import log_ratio
from tickloom.operators.ranks import exact_quantile
from tickloom.operators.recurrences import State, scan
from tickloom.operators.sequences import KeyedSequences
from tickloom.operators.trends import compute_batch_trends
from tickloom.operators.windows import sliding
from tickloom.plans.ticks import sequence_by_symbol, is_valid_tick
from tickloom.plans.trend_rule import WINDOW_SIZE
from tickloom.sources.tables import PRICE_TICKS
from tickloom.storage.scratch import new_scratch_path, materialize
from tickloom.storage.tables import SnapshotTable

REGIMES = ("falling", "calm", "rising")
# Boundaries between flat, moderate and sharp returns, as multiples of the median absolute return.
GRADE_THRESHOLDS = (0.5, 1.5)
NUM_GRADES = 2 * len(GRADE_THRESHOLDS) + 1
BASELINE_MOVE_BATCHES = 15
RUN_LENGTH = 5
MAX_ITERATIONS = 500
# The fit has converged when every emission probability changes by less than this.
TOLERANCE = 1e-4
TRAINING_SHARE = Fraction(7, 10)


@dataclass(frozen=True)
class RegimeModel:
    """Hidden Markov model defined by its initial, transition and emission probabilities.

    When used as a recurrence, its state is the posterior over regimes given the grades so far.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> RegimeModel:
        """Run Baum-Welch on grade n-gram counts, from a prior that favours self-transitions."""
        emission_weights = np.exp(
            -0.5 * (np.arange(NUM_GRADES) - np.array([[0.5], [2.0], [3.5]])) ** 2
        )
        model = prior = cls(
            np.full(3, 1 / 3), 0.1 + 0.7 * np.eye(3), _normalise(emission_weights)
        )
        for _ in range(MAX_ITERATIONS):
            previous = model
            model = model._improved(ngrams, counts, prior)
            if np.abs(model.emission - previous.emission).max() < TOLERANCE:
                break
        else:
            message = f"the regimes did not settle in {MAX_ITERATIONS} iterations"
            warnings.warn(message, RuntimeWarning, stacklevel=2)
        order = np.argsort(model.emission @ np.arange(NUM_GRADES))
        return cls(
            model.start[order], model.transition[order][:, order], model.emission[order]
        )

    def _improved(
        self, ngrams: np.ndarray, counts: np.ndarray, prior: RegimeModel
    ) -> RegimeModel:
        """Run one EM step. The prior adds one pseudo-observation to avoid zero probabilities."""
        likelihoods = self.emission.T[ngrams.T]
        forward = np.empty_like(likelihoods)
        backward = np.ones_like(likelihoods)
        forward[0] = self.start * likelihoods[0]
        for step in range(1, len(likelihoods)):
            forward[step] = (forward[step - 1] @ self.transition) * likelihoods[step]
            backward[-1 - step] = (
                backward[-step] * likelihoods[-step]
            ) @ self.transition.T
        forward *= (counts / forward[-1].sum(axis=1))[:, None]
        state_counts = forward * backward
        transition_counts = self.transition * np.einsum(
            "tri,trj->ij", forward[:-1], (backward * likelihoods)[1:]
        )
        emission_counts = np.einsum(
            "tri,trg->ig", state_counts, np.eye(NUM_GRADES)[ngrams.T]
        )
        return RegimeModel(
            _normalise(state_counts[0].sum(axis=0) + prior.start),
            _normalise(transition_counts + prior.transition),
            _normalise(emission_counts + prior.emission),
        )

    def run(self, state: State, values: np.ndarray) -> np.ndarray:
        return _normalise(self._belief(state) @ self._products(values))

    def summarise(self, values: np.ndarray) -> bytes:
        return self._products(values)[-1].tobytes()

    def leap(self, state: State, summary: bytes) -> State:
        return _normalise(self._belief(state) @ np.frombuffer(summary).reshape(3, 3))

    def _belief(self, state: State) -> np.ndarray:
        return self.start if state is None else np.asarray(state)

    def _products(self, grades: np.ndarray) -> np.ndarray:
        """Compute the normalised prefix products of the per-step matrices by recursive doubling."""
        products = self.transition * self.emission.T[grades][:, None, :]
        offset = 1
        while offset < len(grades):
            products[offset:] = products[:-offset] @ products[offset:]
            products /= products.sum(axis=(1, 2), keepdims=True)
            offset *= 2
        return products

    def as_table(self) -> pa.Table:
        return pa.table(
            {
                "regime": REGIMES,
                "share": self.start,
                "next_regime": self.transition.tolist(),
                "grades": self.emission.tolist(),
            }
        )


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def grade_batches(prices: KeyedSequences, size: int = WINDOW_SIZE) -> KeyedSequences:
    """Discretise each batch's log return into a `grade` from 0 (sharp fall) to 4 (sharp rise)."""
    columns = ["seq", "symbol", "batch_no", "mean_price", "signal"]
    trends_df = compute_batch_trends(prices, size, "price")
    renamed_df = trends_df.withColumnsRenamed(
        {"mean": "mean_price", "rising": "signal"}
    )
    frame = prices.derive(renamed_df.select(*columns)).frame(
        before=BASELINE_MOVE_BATCHES
    )
    frame = frame.with_columns({"previous": frame.lag("mean_price")})
    frame = frame.with_columns({"move": log_ratio("mean_price", "previous")})

    log_return = coalesce("move", lit(0.0))
    num_exceeded = sum(
        (F.abs(log_return) > threshold * col("usual")).cast("int")
        for threshold in GRADE_THRESHOLDS
    )
    grade = len(GRADE_THRESHOLDS) + coalesce(
        when(log_return > 0, num_exceeded).otherwise(-num_exceeded), lit(0)
    )
    graded_df = (
        frame.with_recent(BASELINE_MOVE_BATCHES, sizes=F.abs("move"))
        .emit()
        .withColumn("sizes", sort_array(array_compact("sizes")))
        .withColumn("usual", get("sizes", shiftright(F.size("sizes"), 1)))
        .select(*columns, grade.alias("grade"))
    )
    return prices.with_rows(materialize(graded_df))


def fit_regime_model(batches: KeyedSequences) -> RegimeModel:
    """Fit the model to grade n-gram counts, collecting at most NUM_GRADES^RUN_LENGTH rows."""
    ngram_counts = (
        sliding(batches, RUN_LENGTH, run="grade").groupBy("run").count().collect()
    )
    count_table = np.array(
        sorted([*ngram, count] for ngram, count in ngram_counts), np.int64
    )
    count_table = count_table.reshape(-1, RUN_LENGTH + 1)
    return RegimeModel.fit(count_table[:, :-1], count_table[:, -1])


def label_regimes(batches: KeyedSequences, model: RegimeModel) -> DataFrame:
    """Label each batch with its most likely regime, and flag signals in a rising one as `trade`."""
    probability_cols = [f"p_{regime}" for regime in REGIMES]
    posteriors_df = scan(
        batches,
        "grade",
        model,
        ", ".join(f"{name} DOUBLE" for name in probability_cols),
    )
    max_probability = greatest(*probability_cols)
    regime = coalesce(
        *[when(col(f"p_{name}") == max_probability, name) for name in REGIMES]
    )
    return (
        posteriors_df.withColumn("regime", regime)
        .withColumn("trade", col("signal") & (col("regime") == "rising"))
        .select(
            "seq",
            "symbol",
            "batch_no",
            "mean_price",
            "regime",
            *probability_cols,
            "signal",
            "trade",
        )
    )


def learn_regimes(spark: SparkSession, ticks: str, output: str) -> DataFrame:
    """Train on the earlier batches of all symbols, write the model, and label every batch."""
    batches = grade_batches(
        sequence_by_symbol(PRICE_TICKS.read(spark, ticks).filter(is_valid_tick()))
    )
    is_train = col("seq") < (exact_quantile(batches.rows, "seq", TRAINING_SHARE) or 0)
    model = fit_regime_model(batches.with_rows(batches.rows.filter(is_train)))
    parameters_df = spark.createDataFrame(model.as_table())
    SnapshotTable(spark, f"{output}/model", parameters_df.schema).write(parameters_df)
    fold = when(is_train, "train").otherwise("test")
    return label_regimes(batches, model).withColumn("fold", fold)


def trend_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every four-tick batch with its regime and whether the rule should trade on it."""
    return learn_regimes(
        spark, PRICE_TICKS.path_in(data_dir), new_scratch_path(spark, "regimes")
    )
