"""Predict the probability of a higher price after a trend signal, trained on earlier signals."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    least,
    lit,
    reverse,
    signum,
    tanh,
    transform,
    when,
    zip_with,
)

from tickloom.functions.arrays import array_mean, array_sum
from tickloom.functions.numbers import log_ratio
from tickloom.operators.ranks import exact_quantile
from tickloom.operators.sequences import OrderedRows
from tickloom.operators.trends import find_rising_batches
from tickloom.plans.ticks import sequence_by_symbol, is_valid_tick
from tickloom.plans.trend_rule import WINDOW_SIZE
from tickloom.sources.tables import PRICE_TICKS
from tickloom.storage.scratch import new_scratch_path, materialize
from tickloom.storage.tables import VersionedDirectory

TRAIN_SHARE = Fraction(4, 5)
LOOKBACK = 16
# Cap on absolute log returns in the volatility estimate; larger ones are likely bad ticks.
MAX_MOVE = 0.05
# Keeps predicted probabilities away from exactly 0 and 1.
MIN_PROBABILITY = 1e-6


def build_signal_examples(prices: OrderedRows, size: int = WINDOW_SIZE) -> DataFrame:
    """Return each signal with a known outcome, its `won` label and `features` with no look-ahead.

    The features are bounded and independent of the price level, so one model fits all symbols:
    the last three returns scaled by volatility, the mean return sign, the fraction of zero returns,
    the last scaled return times the sign autocorrelation, and a jump term (the last two returns).
    """
    frame = prices.frame(before=max(LOOKBACK, size - 1), after=size)
    frame = frame.with_columns(
        {
            "previous": frame.lag("price"),
            "won": frame.lead("price", size) > col("price"),
        }
    )
    frame = frame.with_columns({"move": log_ratio("price", "previous")})
    frame = frame.with_recent(LOOKBACK, moves="move")

    def mean_over_returns(term_fn: Callable[[Column], Column]) -> Column:
        return array_mean(transform("moves", term_fn))

    def get_lagged_return(lag: int) -> Column:
        return coalesce(get("moves", lag), lit(0.0))

    volatility = mean_over_returns(lambda x: least(F.abs(x), lit(MAX_MOVE)))
    scaled_returns = [
        tanh(get_lagged_return(lag) / (2 * col("usual") + 1e-12)) for lag in range(3)
    ]
    sign_products = zip_with(
        "moves", F.slice("moves", 2, LOOKBACK), lambda a, b: signum(a * b)
    )
    features = array(
        *scaled_returns,
        mean_over_returns(lambda x: signum(x)),
        mean_over_returns(lambda x: (x == 0).cast("double")),
        scaled_returns[0] * array_sum(sign_products) / (LOOKBACK - 1),
        tanh(get_lagged_return(0) + get_lagged_return(1)),
    )
    return (
        find_rising_batches(frame, size, "price")
        .filter(col("won").isNotNull())
        .withColumn("moves", reverse(array_compact("moves")))
        .withColumn("usual", volatility)
        .select("seq", "symbol", "won", features.alias("features"))
    )


def fit_outcome_model(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit a lightly regularised logistic regression of `won` on `features`."""
    labelled_df = train_df.select(
        col("won").cast("double").alias("label"),
        array_to_vector("features").alias("features"),
    )
    return LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(labelled_df)


def score_outcomes(model: LogisticRegressionModel, examples_df: DataFrame) -> DataFrame:
    """Score the examples, replacing `features` with the predicted win `probability`."""
    scored_df = model.transform(
        examples_df.withColumn("features", array_to_vector("features"))
    )
    win_probability = (
        MIN_PROBABILITY + (1 - 2 * MIN_PROBABILITY) * vector_to_array("probability")[1]
    )
    return scored_df.select(
        *examples_df.drop("features").columns, win_probability.alias("probability")
    )


def train_and_score(spark: SparkSession, ticks: str, output: str) -> DataFrame:
    """Train on the earliest 80% of the signals, save the model, and score all signals."""
    prices = sequence_by_symbol(PRICE_TICKS.read(spark, ticks).filter(is_valid_tick()))
    examples_df = materialize(build_signal_examples(prices))
    is_train = col("seq") < lit(exact_quantile(examples_df, "seq", TRAIN_SHARE))
    fold = when(is_train, "train").otherwise("test").alias("fold")
    examples_df = examples_df.select("seq", "symbol", fold, "won", "features")
    train_df = examples_df.filter(is_train)
    if train_df.isEmpty():
        return examples_df.drop("features").withColumn("probability", lit(0.5))
    model_version = VersionedDirectory(spark, f"{output}/model").add(
        fit_outcome_model(train_df).save
    )
    return score_outcomes(LogisticRegressionModel.load(model_version.path), examples_df)


def signal_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every labelled signal with its fold, outcome and predicted win probability."""
    return train_and_score(
        spark, PRICE_TICKS.path_in(data_dir), new_scratch_path(spark, "outcomes")
    )
