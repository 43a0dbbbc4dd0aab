"""Exact all-pairs search for series correlated above a threshold over their overlapping slots.

With missing values, a pair's correlation depends on which slots overlap, so no per-series signature
can prune pairs and an exact result requires evaluating all of them. This is done with matrix
products between tiles of series. Pairs are never materialized as rows: each task returns only a
degree and a component representative per linked series, so output is linear even for a huge clique.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickloom.operators.components import merge_labels
from tickloom.storage.scratch import materialize

# Maximum number of cells in a tile's dense matrix.
MAX_TILE_CELLS = 2_000_000
# Tiles with fewer series do not justify the task overhead.
MIN_TILE_SERIES = 512
# Number of series on each side of a matrix product, small enough to fit in the CPU cache.
BLOCK = 96
# The one-pass formula is numerically unreliable this close to the threshold or to zero variance.
RECOMPUTE_TOLERANCE = 1e-6


def find_correlation_links(
    points: DataFrame,
    key: str,
    slot: str,
    value: str,
    min_overlap: int,
    threshold: float,
) -> DataFrame:
    """Link keys that share at least `min_overlap` slots and have a correlation >= `threshold`.

    Returns the key, `links` and `mate` columns. Summing `links` per key gives its degree, and the
    key-to-`mate` edges form the same connected components as the full correlation graph.
    """
    series = materialize(
        points.groupBy(key)
        .agg(collect_list(struct(slot, value)).alias("_points"))
        .filter(size("_points") >= min_overlap)
        .select(
            key,
            col("_points")[slot].alias("slots"),
            col("_points")[value].alias("values"),
        )
        .filter(array_max("values") > array_min("values"))
    )
    num_tiles = _tile_count(series)

    def correlate_tile_pair(
        tile_pair: tuple[pa.Scalar, ...], table: pa.Table
    ) -> pa.Table:
        values = _to_dense_matrix(table)
        tile_ids = table["tile"].to_numpy()
        low, high = (tile_id.as_py() for tile_id in tile_pair)
        blocks = _split_into_blocks(values, np.flatnonzero(tile_ids == low))
        if low == high:
            block_pairs = combinations_with_replacement(blocks, 2)
        else:
            block_pairs = product(
                blocks, _split_into_blocks(values, np.flatnonzero(tile_ids == high))
            )
        degrees = np.zeros(len(values), np.int64)
        labels = np.arange(len(values))
        for left, right in block_pairs:
            adjacency = _adjacency_matrix(left, right, min_overlap, threshold)
            rows, columns = np.nonzero(
                np.triu(adjacency, 1) if left is right else adjacency
            )
            endpoints = left.indexes[rows], right.indexes[columns]
            np.add.at(degrees, np.concatenate(endpoints), 1)
            labels = merge_labels(labels, *endpoints)
        result = pa.table(
            {key: table[key], "links": degrees, "mate": table[key].take(labels)}
        )
        return result.filter(degrees > 0)

    key_type = series.schema[key].dataType
    schema = StructType().add(key, key_type).add("links", "long").add("mate", key_type)
    return (
        series.withColumn("tile", pmod(xxhash64(key), lit(num_tiles)))
        .withColumn("other", explode(sequence(lit(0), lit(num_tiles - 1))))
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        .repartition(num_tiles * num_tiles, "low", "high")
        .groupBy("low", "high")
        .applyInArrow(correlate_tile_pair, schema)
    )


def _tile_count(series: DataFrame) -> int:
    """Choose enough tiles for each to fit in memory and, given enough work, to use all cores."""
    slots_df = series.select(posexplode("slots").alias("place", "slot"))
    is_first = col("place") == 0
    num_series, num_slots = slots_df.agg(
        count_if(is_first), approx_count_distinct("slot")
    ).first()
    num_cores = series.sparkSession.sparkContext.defaultParallelism
    tiles_for_parallelism = min(2 * math.sqrt(num_cores), num_series / MIN_TILE_SERIES)
    return max(
        1,
        math.ceil(num_series * num_slots / MAX_TILE_CELLS),
        math.ceil(tiles_for_parallelism),
    )


def _to_dense_matrix(table: pa.Table) -> np.ndarray:
    """Pivot to one row per series and one column per slot, with NaN for missing values."""
    slots, column_indices = np.unique(
        pc.list_flatten(table["slots"]).to_numpy(), return_inverse=True
    )
    row_indices = np.repeat(
        np.arange(table.num_rows), pc.list_value_length(table["slots"]).to_numpy()
    )
    values = np.full((table.num_rows, len(slots)), np.nan)
    values[row_indices, column_indices] = pc.list_flatten(table["values"]).to_numpy()
    return values


class _SeriesBlock:
    """A block of series with precomputed matrices for pairwise sums over overlapping slots."""

    def __init__(self, values: np.ndarray, indexes: np.ndarray):
        self.indexes = indexes
        self.values = values[indexes]
        self.present = 1.0 - np.isnan(self.values)
        self.centred = np.nan_to_num(
            self.values - np.nanmean(self.values, axis=1, keepdims=True)
        )
        self.squares = self.centred**2


def _split_into_blocks(values: np.ndarray, indexes: np.ndarray) -> list[_SeriesBlock]:
    starts = range(0, len(indexes), BLOCK)
    return [_SeriesBlock(values, indexes[start : start + BLOCK]) for start in starts]


def _adjacency_matrix(
    x: _SeriesBlock, y: _SeriesBlock, min_overlap: int, threshold: float
) -> np.ndarray:
    """Return a boolean matrix marking which series in `x` are linked to which series in `y`."""
    overlap = x.present @ y.present.T
    sum_x = x.centred @ y.present.T
    sum_y = x.present @ y.centred.T
    sum_sq_x = x.squares @ y.present.T
    sum_sq_y = x.present @ y.squares.T
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_x, mean_y = sum_x / overlap, sum_y / overlap
        sq_dev_x = sum_sq_x - sum_x * mean_x
        sq_dev_y = sum_sq_y - sum_y * mean_y
        correlation = (x.centred @ y.centred.T - sum_x * mean_y) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
    is_reliable = (sq_dev_x > RECOMPUTE_TOLERANCE * sum_sq_x) & (
        sq_dev_y > RECOMPUTE_TOLERANCE * sum_sq_y
    )
    is_reliable &= np.abs(correlation - threshold) > RECOMPUTE_TOLERANCE
    adjacency = (overlap >= min_overlap) & is_reliable & (correlation >= threshold)
    needs_recompute = (overlap >= min_overlap) & ~is_reliable
    for row in np.flatnonzero(needs_recompute.any(axis=1)):
        adjacency[row, needs_recompute[row]] = (
            _two_pass_correlation(x.values[row], y.values[needs_recompute[row]])
            >= threshold
        )
    return adjacency


def _two_pass_correlation(series: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Pearson correlation of `series` with each of `others`; NaN if either is constant."""
    is_missing = np.isnan(series + others)
    x, y = (np.where(is_missing, np.nan, values) for values in (series, others))
    # Subtract the minimum so that a constant series becomes exactly zero.
    x, y = (values - np.nanmin(values, axis=1, keepdims=True) for values in (x, y))
    x, y = (
        np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))
        for values in (x, y)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
