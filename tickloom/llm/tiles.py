"""Run pairwise comparisons within each cell, using tiling to bound the task size.

A cell that fits in one task is a single tile. Larger cells are split into blocks, and each pair of
blocks forms a tile, so no cell is truncated. Rows in the same `clique` need not be compared. Blocks
of a cell's largest clique are never paired, which keeps the cost linear for a huge group of
near-duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tickloom.storage.scratch import broadcast_if_small, materialize

_TILE_KEY_COLUMNS = ("cell", "low", "high")
OUTPUT_BATCH_ROWS = 10_000

TileFunction = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def map_tiles(
    members_df: DataFrame, capacity: int, tile_fn: TileFunction, schema: str
) -> DataFrame:
    """Apply `tile_fn` to each tile with at least two rows.

    Input rows have a `cell`, an `id`, a nullable `clique` and an integer `load`. Each block has a
    total load of about `capacity`. Rows in a tile also carry their `block` and the tile's block pair,
    `low` and `high`. If those two differ, only cross-block pairs belong to the tile.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = (tile for tile in _rebatch_by_tile(batches) if tile.num_rows > 1)
        return _coalesce_batches(batch for tile in tiles for batch in tile_fn(tile))

    replicated_df = _replicate_to_tiles(members_df, capacity)
    return (
        replicated_df.repartition(*_TILE_KEY_COLUMNS)
        .sortWithinPartitions(*_TILE_KEY_COLUMNS, "id")
        .mapInArrow(process_partition, schema)
    )


def _find_oversized_cells(members_df: DataFrame, capacity: int) -> DataFrame:
    """Return each cell over capacity with its largest clique (`core`) and its block counts."""
    clique_loads_df = members_df.groupBy("cell", "clique").agg(
        F.sum("load").alias("load")
    )
    largest_clique = F.max(when(col("clique").isNotNull(), struct("load", "clique")))
    core_load = coalesce("largest.load", lit(0))
    return (
        clique_loads_df.groupBy("cell")
        .agg(F.sum("load").alias("load"), largest_clique.alias("largest"))
        .filter(col("load") > capacity)
        .select(
            "cell",
            col("largest.clique").alias("core"),
            ceil(core_load / capacity).alias("core_blocks"),
            ceil((col("load") - core_load) / capacity).alias("other_blocks"),
        )
    )


def _replicate_to_tiles(members_df: DataFrame, capacity: int) -> DataFrame:
    oversized_df = broadcast_if_small(
        materialize(_find_oversized_cells(members_df, capacity)), row_bytes=64
    )
    num_other_blocks = coalesce("other_blocks", lit(1))
    num_core_blocks = coalesce("core_blocks", lit(0))
    in_core = col("clique") == col("core")
    row_hash = xxhash64("id", "cell")
    block = when(in_core, num_other_blocks + pmod(row_hash, num_core_blocks)).otherwise(
        pmod(row_hash, num_other_blocks)
    )
    num_partners = when(in_core, num_other_blocks).otherwise(
        num_other_blocks + num_core_blocks
    )
    return (
        members_df.join(oversized_df, "cell", "left")
        .withColumn("block", block)
        .withColumn(
            "partner",
            explode(when(num_partners > 0, sequence(lit(0), num_partners - 1))),
        )
        .select(
            *members_df.drop("load").columns,
            "block",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
        )
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, current_key = [], None
    for batch in filter(len, batches):
        keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEY_COLUMNS])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(keys)]):
            key = keys[start].tolist()
            if buffer and key != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, end - start))
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the many small batches produced by small tiles into larger ones."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows + 1
        if buffered_rows >= OUTPUT_BATCH_ROWS:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)
