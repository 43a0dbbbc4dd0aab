"""Helpers to materialize intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tickloom.storage.folders import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_BROADCAST_BYTES = 64 << 20
# Per-row overhead of a broadcast hash table.
_ROW_OVERHEAD_BYTES = 64
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
# Size of the widest fixed-width type, a long decimal plus its offset. Also covers a struct header.
_FIXED_FIELD_BYTES = 24

_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode has a default."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the active scratch scope, or else the checkpoint directory."""
    return f"{_scratch_scope.get() or get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits."""
    with HadoopPath(spark, get_checkpoint_dir(spark)).work_folder() as scratch_dir:
        token = _scratch_scope.set(scratch_dir.path)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Truncate the lineage of `rows` by writing a scratch table, which survives executor loss."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, "result")
    with scratch_scope(spark):
        result_df = build()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def broadcast_if_small(rows: DataFrame, row_bytes: int) -> DataFrame:
    """Count a materialized table and hint a broadcast if it fits, at up to `row_bytes` per row."""
    is_small = rows.count() * (row_bytes + _ROW_OVERHEAD_BYTES) <= MAX_BROADCAST_BYTES
    return rows.hint("broadcast") if is_small else rows


def broadcast_if_size_fits(rows: DataFrame, most_rows: int) -> DataFrame:
    """Hint a broadcast if a DataFrame of at most `most_rows` rows fits the broadcast limit.

    If the schema alone cannot guarantee that, the DataFrame is materialized and measured first.
    """
    if (
        most_rows * (_max_field_bytes(rows.schema) + _ROW_OVERHEAD_BYTES)
        <= MAX_BROADCAST_BYTES
    ):
        return rows.hint("broadcast")
    rows = materialize(rows)
    (max_row_bytes,) = rows.agg(F.max(octet_length(to_json(struct("*"))))).first()
    return broadcast_if_small(rows, max_row_bytes or 0)


def _max_field_bytes(kind: DataType) -> float:
    if isinstance(kind, StructType):
        return _FIXED_FIELD_BYTES + sum(
            _max_field_bytes(field.dataType) for field in kind
        )
    return _FIXED_FIELD_BYTES if isinstance(kind, _FIXED_WIDTH_TYPES) else math.inf


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the actions inside the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
