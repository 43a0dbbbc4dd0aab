"""Array expressions for computing spans within a row, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    lit,
    sequence,
    size,
    transform,
)

_CHUNK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions across lambdas.
    """
    return transform(array(value), body)[0]


def scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return a prefix scan: element i is the first i integers folded with `merge`, starting from 0.

    The result has one more element than `values`. It is built in chunks because each append copies
    the array.
    """

    def append(acc: Column, value: Column) -> Column:
        return concat(acc, array(merge(element_at(acc, -1), value)))

    def append_chunk(acc: Column, start: Column) -> Column:
        chunk = aggregate(
            F.slice(values, start, _CHUNK_SIZE), F.slice(acc, -1, 1), append
        )
        return concat(acc, F.slice(chunk, 2, _CHUNK_SIZE))

    chunk_starts = sequence(lit(1), size(values) + 1, lit(_CHUNK_SIZE))
    return aggregate(chunk_starts, array(lit(0)), append_chunk)
