"""Assign pieces to sequences. Only the length histogram is collected to the driver."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tickloom.functions.columns import ColumnNames, as_names
from tickloom.llm.ordering import hash_bucket, with_exclusive_prefix_sum
from tickloom.llm.packing.plan import Configuration, plan_sequences
from tickloom.llm.packing.tokens import SEQUENCE_TOKENS
from tickloom.storage.scratch import broadcast_if_small, materialize

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(
    pieces_df: DataFrame, key: ColumnNames, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Add each piece's `sequence_id` and `offset`, replacing any columns with the same names.

    `pieces_df` must have a `length` column, and `key` names the columns that identify a piece.
    Sequences are numbered from 0, hold at most `capacity` tokens and have no gaps. Pieces of equal
    length are ordered by a hash of their key, so the result is deterministic. Duplicate rows are
    packed separately, and other columns are preserved.

    Raises ValueError if a length is null, below 1 or above `capacity`. Empty input returns no rows.
    """
    spark = pieces_df.sparkSession
    # Materialize to keep row ids stable. Rank without the payload to avoid shuffling the tokens.
    indexed_df = materialize(
        pieces_df.drop("sequence_id", "offset").select(
            struct("*").alias("piece"),
            monotonically_increasing_id().alias("row"),
            coalesce(col("length").cast("long"), lit(0)).alias("length"),
            xxhash64(*as_names(key)).alias("draw"),
        )
    )
    histogram = dict(indexed_df.groupBy("length").count().take(capacity + 1))
    placements_df = spark.createDataFrame(
        _build_placement_table(plan_sequences(histogram, capacity))
    )
    bucket = hash_bucket(spark, col("draw"))
    order = ["draw", "row"]
    ranked_df = with_exclusive_prefix_sum(
        indexed_df.drop("piece"),
        "rank",
        lit(1),
        group=["length"],
        bucket=bucket,
        order=order,
    )
    assignments_df = (
        ranked_df.join(broadcast_if_small(placements_df, row_bytes=64), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    assignments_df = broadcast_if_small(materialize(assignments_df), row_bytes=64)
    return indexed_df.join(assignments_df, "row").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return each sequence's concatenated token `ids` and the start `offsets` of its pieces."""
    parts = array_sort(collect_list(struct("offset", "ids"))).alias("parts")
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, part: concat(acc, part))
    sequences_df = packed_df.groupBy("sequence_id").agg(parts)
    return sequences_df.select(
        "sequence_id", token_ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _build_placement_table(plan: Mapping[Configuration, int]) -> pa.Table:
    """Build a lookup table of the piece rank range assigned to each configuration and length."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for configuration, num_sequences in plan.items():
        offset = 0
        for length, count in Counter(configuration).items():
            end_rank = next_rank[length] + count * num_sequences
            rows.append(
                (length, next_rank[length], end_rank, count, first_sequence, offset)
            )
            next_rank[length] = end_rank
            offset += count * length
        first_sequence += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T),
        names=_PLACEMENT_COLUMNS,
    )
