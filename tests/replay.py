"""Replay stored tables through a streaming job in two batches, with a restart in between."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import append_rows, to_tuples
from tickloom.sources.tables import Table
from tickloom.streaming.job import StreamJob


def replay_stored(
    folder: Path,
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamJob],
    *tables: Table,
    **settings,
) -> DataFrame:
    """Replace `drain_stored` in tests, forcing the job to resume while windows are still open."""
    arrow_tables = {table: pq.read_table(table.path_in(data_dir)) for table in tables}
    seqs = sorted(arrow_tables[tables[0]]["seq"].to_pylist())
    in_first_batch = pc.field("seq") <= seqs[len(seqs) * 2 // 3]
    for predicate in (in_first_batch, ~in_first_batch):
        input_dirs = [
            append_rows(folder, table, to_tuples(arrow_tables[table].filter(predicate)))
            for table in tables
        ]
        results = job(
            spark, *input_dirs, output=str(folder / "out"), **settings
        ).drain()
    return results
