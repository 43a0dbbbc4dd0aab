"""Similarity search, anomaly scoring and clustering of shapes (z-normalised price chunks)."""

from __future__ import annotations

from collections.abc import Callable
from operator import sub, truediv

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    col,
    desc,
    lit,
    row_number,
    sqrt,
    zip_with,
)

from tickloom.operators.clustering import Points, fit_clusters
from tickloom.operators.conform import empty_dataframe
from tickloom.operators.neighbours import find_nearest_neighbours
from tickloom.operators.sequences import OrderedRows
from tickloom.operators.vectors import to_matrix, sum_over_vectors
from tickloom.operators.windows import batches
from tickloom.plans.ticks import sequence_by_symbol, is_valid_tick, load_valid_ticks
from tickloom.sources.tables import PRICE_TICKS
from tickloom.storage.scratch import new_scratch_path, materialize
from tickloom.storage.tables import SnapshotTable

CHUNK_SIZE = 16
# Scores below this are floating-point error and are set to zero.
NEGLIGIBLE_SCORE = 1e-9

CENTROIDS_SCHEMA = "cluster_no INT, size BIGINT, centre ARRAY<DOUBLE>"
MEMBERSHIP_SCHEMA = "cluster_no INT, distance DOUBLE"


def compute_chunk_shapes(prices: OrderedRows, size: int = CHUNK_SIZE) -> DataFrame:
    """Return the seq, symbol and `shape` (price z-scores) of each complete, non-constant chunk.

    Prices are first min-max scaled to [0, 1] to avoid overflow and underflow on extreme values.
    """
    min_value = array_min("shape")
    max_value = array_max("shape")
    zero = lit(0.0)
    mean = aggregate("shape", zero, lambda acc, value: acc + value) / size
    variance = aggregate("shape", zero, lambda acc, value: acc + value * value) / size
    return (
        batches(prices, size, shape="price")
        .filter(max_value > min_value)
        .withColumn("shape", _transform_with_operand("shape", min_value, sub))
        .withColumn("shape", _transform_with_operand("shape", max_value, truediv))
        .withColumn("shape", _transform_with_operand("shape", mean, sub))
        .withColumn("shape", _transform_with_operand("shape", sqrt(variance), truediv))
        .select("seq", "symbol", "shape")
    )


def _transform_with_operand(
    array_col: str, operand: Column, operation: Callable[..., Column]
) -> Column:
    """Combine each element with `operand`, which inside a lambda would be evaluated per element."""
    operands = array_repeat(operand, F.size(array_col))
    return zip_with(array_col, operands, lambda left, right: operation(left, right))


def similar_shapes(shapes_df: DataFrame, count: int = 5) -> DataFrame:
    """Find `count` approximate nearest neighbours of each symbol's latest shape in other symbols."""
    chunks_df = shapes_df.select("seq", "symbol", "shape").toDF("id", "owner", "vector")
    recency_rank = row_number().over(Window.partitionBy("owner").orderBy(desc("id")))
    latest_df = materialize(
        chunks_df.withColumn("age", recency_rank).filter(col("age") == 1).drop("age")
    )
    return find_nearest_neighbours(latest_df, chunks_df, count).select(
        col("owner").alias("symbol"),
        col("id").alias("seq"),
        "rank_no",
        col("match_owner").alias("match_symbol"),
        col("match_id").alias("match_seq"),
        "distance",
    )


def unusual_shapes(shapes_df: DataFrame, num_components: int = 3) -> DataFrame:
    """Score each shape by its squared reconstruction error from the top principal components."""

    def compute_moments(points: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(points)), points])
        return augmented.T @ augmented

    moment_sums = sum_over_vectors(shapes_df, "shape", compute_moments)
    if not moment_sums.size:
        return shapes_df.select("seq", "symbol", lit(0.0).alias("score"))
    moments = moment_sums.reshape(round(moment_sums.size**0.5), -1) / moment_sums[0]
    mean = moments[0, 1:]
    _, eigenvectors = np.linalg.eigh(moments[1:, 1:] - np.outer(mean, mean))
    minor_components = eigenvectors[:, ::-1][:, num_components:]

    @arrow_udf("double")
    def compute_reconstruction_error(shape: pa.Array) -> pa.Array:
        scores = (((to_matrix(shape) - mean) @ minor_components) ** 2).sum(axis=1)
        return pa.array(np.where(scores < NEGLIGIBLE_SCORE, 0.0, scores))

    return shapes_df.select(
        "seq", "symbol", compute_reconstruction_error("shape").alias("score")
    )


def cluster_shapes(
    spark: SparkSession, ticks: str, output: str, count: int = 8
) -> DataFrame:
    """Fit `count` shape clusters, write their centroids and sizes, and label every chunk."""
    shapes_df = materialize(
        compute_chunk_shapes(
            sequence_by_symbol(PRICE_TICKS.read(spark, ticks).filter(is_valid_tick()))
        )
    )
    centroids_table = SnapshotTable(spark, f"{output}/centres", CENTROIDS_SCHEMA)
    if shapes_df.isEmpty():
        centroids_table.write(empty_dataframe(spark, CENTROIDS_SCHEMA))
        return empty_dataframe(spark, f"seq BIGINT, symbol STRING, {MEMBERSHIP_SCHEMA}")

    clusters = fit_clusters(Points(shapes_df, "seq", "shape"), count)
    cluster_ids = np.arange(len(clusters.sizes), dtype=np.int32)
    centroids = {
        "cluster_no": cluster_ids,
        "size": clusters.sizes,
        "centre": clusters.centres.tolist(),
    }
    centroids_table.write(spark.createDataFrame(pa.table(centroids)))

    @arrow_udf(MEMBERSHIP_SCHEMA)
    def assign_cluster(shape: pa.Array) -> pa.Array:
        labels, distances = clusters.assign(to_matrix(shape))
        fields = [pa.array(labels, pa.int32()), pa.array(distances)]
        return pa.StructArray.from_arrays(fields, ["cluster_no", "distance"])

    return shapes_df.withColumn("member", assign_cluster("shape")).select(
        "seq", "symbol", "member.*"
    )


def similar_window_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each symbol's latest shape, return the five most similar chunks of other symbols."""
    return similar_shapes(
        materialize(compute_chunk_shapes(load_valid_ticks(spark, data_dir)))
    )


def unusual_window_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's anomaly score: its three-component PCA reconstruction error."""
    return unusual_shapes(
        materialize(compute_chunk_shapes(load_valid_ticks(spark, data_dir)))
    )


def window_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each chunk to one of eight shape clusters, which are candidates for new patterns."""
    return cluster_shapes(
        spark, PRICE_TICKS.path_in(data_dir), new_scratch_path(spark, "clusters")
    )
