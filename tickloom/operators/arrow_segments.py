"""Apply NumPy functions to sorted segments, for scans that window functions cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import row_number
from pyspark.sql.types import StructType

from tickloom.operators.sequences import KeyedSequences

_IS_SEGMENT_START = "_starts_segment"

SegmentFunction = Callable[[pa.Table, np.ndarray], pa.Table]


def map_segments(
    events: KeyedSequences,
    labelled_df: DataFrame,
    func: SegmentFunction,
    schema: StructType,
) -> DataFrame:
    """Call `func(table, bounds)` on the sorted, deduplicated rows of `labelled_df`.

    Rows `bounds[i]:bounds[i + 1]` hold either a whole key or one segment of a split key. Many small
    keys are batched into one call, which holds at most one segment plus one Arrow batch in memory.
    """
    sorted_df = (
        events.without_copies(events.spread(labelled_df.repartition(*events.group)))
        .withColumn(_IS_SEGMENT_START, row_number().over(events.window()) == 1)
        .sortWithinPartitions(*events.group, *events.order)
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _align_batches_to_segments(batches):
            bounds = np.append(
                np.flatnonzero(table[_IS_SEGMENT_START].to_numpy()), table.num_rows
            )
            yield from func(table.drop_columns(_IS_SEGMENT_START), bounds).to_batches()

    return sorted_df.mapInArrow(process_partition, schema)


def _align_batches_to_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup Arrow batches into tables that end on segment boundaries."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch[_IS_SEGMENT_START].to_numpy(zero_copy_only=False))
        if buffered and starts.size:
            yield pa.Table.from_batches([*buffered, batch.slice(0, starts[-1])])
            buffered, batch = [], batch.slice(starts[-1])
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)
