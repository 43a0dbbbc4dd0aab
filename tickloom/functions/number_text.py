"""Format doubles as the shortest strings that round-trip to the same value."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pandas_udf

from tickloom.functions.numbers import is_finite

# Magnitudes in this range use decimal notation (12.0, 3.25); others use scientific (1.5E-4).
PLAIN_FROM, PLAIN_BELOW = 1e-3, 1e7


def with_number_text(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the string representation of the double column `input_col`, preserving nulls.

    Spark's cast produces this format, but before Java 19 it emits extra digits for some very large
    and very small values. Only the rare rows that need scientific notation go through a pandas UDF.
    """
    magnitude = F.abs(input_col)
    has_exponent = (
        is_finite(input_col)
        & (magnitude > 0)
        & ((magnitude < PLAIN_FROM) | (magnitude >= PLAIN_BELOW))
    )
    has_exponent = has_exponent.eqNullSafe(True)
    plain_df = df.where(~has_exponent).withColumn(
        output_col, col(input_col).cast("string")
    )
    scientific_text = pandas_udf(_format_scientific, "string")(input_col)
    return plain_df.unionByName(
        df.where(has_exponent).withColumn(output_col, scientific_text)
    )


def _format_scientific(values: pd.Series) -> pd.Series:
    formatted = values.map(
        lambda value: np.format_float_scientific(value, trim="0", exp_digits=1)
    )
    return formatted.str.replace(r"e\+?", "E", regex=True)
