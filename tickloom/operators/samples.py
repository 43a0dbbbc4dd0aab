"""Deterministic, bounded-size sampling that is independent of a table's partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

_HASH_SPACE_SIZE = 1 << 64


def hash_sample(df: DataFrame, column: str, size: int) -> DataFrame:
    """Return up to `size` rows with the lowest hashes of `column`. `df` is read twice.

    A plain top-k would send `size` rows from every partition to a single node. Filtering on a hash
    threshold first leaves about twice `size` rows in total, regardless of the partition count.
    """
    row_hash = xxhash64(column)
    hash_range = min(
        _HASH_SPACE_SIZE * (2 * size + 64) // max(df.count(), 1), _HASH_SPACE_SIZE - 1
    )
    return (
        df.filter(row_hash <= hash_range - _HASH_SPACE_SIZE // 2)
        .orderBy(row_hash)
        .limit(size)
    )
