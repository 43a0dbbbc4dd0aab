"""Per-symbol momentum, estimated with an AR(1) model of log returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, max_by, try_divide

from tickloom.functions.numbers import log_ratio
from tickloom.operators.sequences import POSITION, OrderedRows
from tickloom.plans.ticks import load_valid_ticks


def fit_momentum(prices: OrderedRows, min_pairs: int = 30) -> DataFrame:
    """Regress each log return on the previous one (no intercept) and forecast the next price."""
    frame = prices.frame(before=2)
    frame = frame.with_columns({"previous": frame.lag("price")})
    frame = frame.with_columns({"y": log_ratio("price", "previous")})
    x, y = col("x"), col("y")
    slope = try_divide(F.sum(x * y), F.sum(x * x))
    forecast = max_by("price", POSITION) * exp(slope * max_by(y, POSITION))
    return (
        frame.emit({"x": frame.lag("y")})
        .filter(col(POSITION) > 2)
        .groupBy("symbol")
        .agg(
            count("*").alias("pair_count"),
            slope.alias("slope"),
            forecast.alias("next_price"),
        )
        .filter(col("pair_count") >= min_pairs)
    )


def symbol_momentum_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the momentum and price forecast of each symbol with at least 30 return pairs."""
    return fit_momentum(load_valid_ticks(spark, data_dir))
