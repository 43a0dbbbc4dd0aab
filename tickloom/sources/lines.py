"""Parse price events from `symbol,price` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, size, split, when

from tickloom.functions.numbers import is_finite

STATUS_OK = "ok"
# Stricter than Spark's cast, which also accepts NaN, hexadecimal and suffixes such as 5d.
DECIMAL_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)? *+\z"


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Parse the `line` column of a batch or streaming DataFrame into `status`, `symbol` and `price`.

    The status is the first match among field_count (not exactly one comma; quoting is not
    supported), empty_symbol, bad_price and ok. Symbol and price are null unless the status is ok.
    """
    fields = split("line", ",", 3)
    symbol = get(fields, 0)
    price_text = get(fields, 1)
    price = when(price_text.rlike(DECIMAL_PATTERN), price_text.try_cast("double"))
    status = (
        when(~size(fields).eqNullSafe(2), "field_count")
        .when(symbol == "", "empty_symbol")
        .when(is_finite(price), STATUS_OK)
        .otherwise("bad_price")
    )
    is_ok = col("status") == STATUS_OK
    parsed_cols = {
        "symbol": when(is_ok, symbol),
        "price": when(is_ok, price_text.cast("double")),
    }
    return lines.withColumn("status", status).withColumns(parsed_cols)
