"""Process fixed-length array columns as NumPy matrices, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert `vectors` to a matrix with one row per vector. The input must not be empty."""
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between rows, using one matrix product."""
    distances = left @ (-2 * right.T)
    distances += np.einsum("ij,ij->i", right, right)
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    return distances


def sum_over_vectors(
    df: DataFrame, vector_col: str, statistic: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute a fixed-size statistic on each batch's matrix and return the flattened sum.

    The result is empty if `df` has no rows.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            statistic(to_matrix(batch[vector_col]))
            for batch in batches
            if batch.num_rows
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"place": np.arange(total.size), "value": total.ravel()}
            )

    partial_sums_df = df.select(vector_col).mapInArrow(
        sum_partition, "place BIGINT, value DOUBLE"
    )
    sums = partial_sums_df.groupBy("place").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(sums)])
