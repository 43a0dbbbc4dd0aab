"""Handle data skew by splitting oversized keys into contiguous ranges of their sort order.

A window partitioned by key sends all rows of a key to one task, and adaptive query execution (AQE)
cannot split it. A small sample is therefore used to detect skewed keys and choose their split
points. The split points are then fixed, so segment assignment is deterministic across task
retries. The sample also determines the number of tasks. Sampling only affects load balancing; any
split points give the same results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from tickloom.functions.columns import ColumnNames, all_of, as_names, make_sort_key
from tickloom.session import estimate_size_bytes
from tickloom.storage.scratch import cached

SEGMENT = "_segment"

# A key with more rows than this is split, even if it does not exceed the average partition size.
MAX_ROWS_SETTING = "spark.tickloom.maxKeyRows"
DEFAULT_MAX_ROWS = 4_000_000
# A task sorts all of its rows, so tasks are added to keep the average row count at or below this.
TASK_ROWS_SETTING = "spark.tickloom.rowsPerTask"
DEFAULT_TASK_ROWS = 1_000_000
# Below this row count, splitting a key costs more than it saves.
MIN_ROWS = 250_000
# Inputs estimated at up to this many bytes times the minimum row count are counted before sampling.
BYTES_PER_ROW = 24
# Limits the size of all per-segment data that is collected or broadcast.
MAX_CUTS = 500_000
# Up to this many split keys are listed in an IN filter, which can be pushed down to the scan.
MAX_FILTER_KEYS = 1000
# Sample size for the smallest key worth splitting, and maximum sample size per segment.
SAMPLES_PER_KEY = 128
SAMPLES_PER_SEGMENT = 32
# Segments are hash-partitioned, so each task needs several to balance the load.
SEGMENTS_PER_TASK = 16


@dataclass(frozen=True)
class Segments:
    """Split points for the skewed keys of a table.

    Segment 0 holds all unsplit keys. The other segments are numbered from 1 across all split
    keys, and consecutively within each key.
    """

    key: tuple[str, ...]
    order: tuple[str, ...]
    cuts: DataFrame | None = None
    counts: tuple[int, ...] = ()
    has_heavy_copies: bool = False
    # Predicates on the key columns that every row of a split key satisfies.
    filters: tuple[Column, ...] = ()
    # Set when the session's default partitioning could give a task too many rows.
    tasks: int | None = None

    @property
    def is_split(self) -> bool:
        return bool(self.counts)

    def if_uncut(self) -> Segments | None:
        """Return self if no key is split, as it is then valid for any row subset or sort order."""
        return None if self.is_split else self

    def label(self, df: DataFrame) -> DataFrame:
        """Add the segment ID column if any key is split."""
        return self._search(self._with_cuts(df), df.columns) if self.is_split else df

    def label_split_keys(self, df: DataFrame) -> DataFrame:
        """Filter to the rows of split keys and add their segment IDs."""
        df = df.filter(all_of(self.filters)) if self.filters else df
        return self._search(
            self._with_cuts(df).filter("_first_segment IS NOT NULL"), df.columns
        )

    def whole_keys(self, df: DataFrame) -> DataFrame:
        """Filter to the rows of unsplit keys."""
        return self._with_cuts(df).filter("_first_segment IS NULL").select(*df.columns)

    def key_ends(self) -> np.ndarray:
        """Return, for each segment, the exclusive end of its key's segment ID range."""
        segment_counts = np.array([1, *self.counts])
        return np.repeat(segment_counts.cumsum(), segment_counts)

    def _with_cuts(self, df: DataFrame) -> DataFrame:
        """Join split points on the key hash, which is faster than joining on nullable strings."""
        joined_df = df.join(
            broadcast(self.cuts), _key_hash(self.key) == col("_cut_hash"), "left"
        )
        key_matches = all_of(
            col(name).eqNullSafe(col(f"_key_{name}")) for name in self.key
        )
        return joined_df.withColumn(
            "_first_segment", when(key_matches, col("_first_segment"))
        )

    def _search(self, df: DataFrame, columns: list[str]) -> DataFrame:
        """Assign segment IDs by binary search over the split points, one projection per step."""
        df = df.withColumns({"_below": lit(0), "_place": make_sort_key(self.order)})
        for bit in reversed(range((max(self.counts) - 1).bit_length())):
            step = f"if(get(_cuts, _below + {2**bit - 1}) < _place, {2**bit}, 0)"
            df = df.withColumn("_below", expr(f"_below + {step}"))
        segment_id = coalesce(col("_first_segment") + col("_below"), lit(0))
        return df.select(*columns, segment_id.alias(SEGMENT))


def plan_segments(df: DataFrame, key: ColumnNames, order: ColumnNames) -> Segments:
    """Sample `df` to choose a task count and split points for keys too large for one task."""
    base_plan = Segments(as_names(key), as_names(order))
    conf = df.sparkSession.conf
    rows_per_task = int(conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    max_rows = min(
        int(conf.get(MAX_ROWS_SETTING, str(DEFAULT_MAX_ROWS))), rows_per_task
    )
    min_rows = min(MIN_ROWS, max_rows)
    is_small_input = (
        estimate_size_bytes(df.select(*base_plan.key, *base_plan.order))
        <= min_rows * BYTES_PER_ROW
    )
    if is_small_input and df.count() <= max_rows:
        return base_plan

    fraction = min(1.0, SAMPLES_PER_KEY / min_rows)
    sort_keys_df = df.select(
        *base_plan.key, make_sort_key(base_plan.order).alias("_cut")
    )
    with cached(sort_keys_df.sample(fraction, seed=1)) as sample_df:
        total_rows, largest_key_rows = (
            count / fraction
            for count in _count_total_and_max_key_rows(sample_df, base_plan.key)
        )
        num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
        tasks_per_wave = min(
            num_partitions, df.sparkSession.sparkContext.defaultParallelism
        )
        base_plan = replace(
            base_plan, tasks=_task_count(total_rows / rows_per_task, tasks_per_wave)
        )
        avg_partition_rows = total_rows / num_partitions
        min_segment_rows = max(1.0, 1.1 * total_rows / MAX_CUTS)
        skew_threshold = max(
            min(avg_partition_rows, max_rows), min_rows, 2 * min_segment_rows
        )
        if largest_key_rows <= skew_threshold:
            return base_plan
        segment_rows = max(skew_threshold / SEGMENTS_PER_TASK, min_segment_rows)
        return _cut(
            sample_df,
            base_plan,
            segment_rows * fraction,
            min_cuts=skew_threshold / 2 // segment_rows,
        )


def _task_count(required_tasks: float, tasks_per_wave: int) -> int | None:
    """Round `required_tasks` up to full task waves, or return None if one wave is enough.

    Raising the shuffle partition count is not a substitute: AQE coalesces partitions by their
    compressed size, which is a small fraction of the memory needed to sort them.
    """
    num_waves = math.ceil(required_tasks / tasks_per_wave)
    return num_waves * tasks_per_wave if num_waves > 1 else None


def _key_hash(key: Sequence[str]) -> Column:
    return xxhash64(*key, *[isnull(name) for name in key[1:]])


def _count_total_and_max_key_rows(
    sample_df: DataFrame, key: tuple[str, ...]
) -> tuple[int, int]:
    """Return the total and largest per-key row counts, taken from the top two rows of a rollup."""
    top_counts = (
        sample_df.rollup(*key).agg(F.count("*").alias("_n")).orderBy(desc("_n")).take(2)
    )
    return (top_counts[0]["_n"], top_counts[-1]["_n"]) if top_counts else (0, 0)


def _cut(
    sample_df: DataFrame,
    base_plan: Segments,
    samples_per_segment: float,
    min_cuts: float,
) -> Segments:
    """Pick a split point every `samples_per_segment` sampled rows of each key.

    Keys that yield fewer than `min_cuts` split points stay unsplit. A large sample is downsampled
    first to bound the number of sampled rows per key.
    """
    key = base_plan.key
    stride = min(round(samples_per_segment), SAMPLES_PER_SEGMENT)
    rank = row_number().over(Window.partitionBy(*key).orderBy("_cut"))
    split_points_df = (
        sample_df.sample(min(1.0, stride / samples_per_segment), seed=1 << 40)
        .withColumn("_rank", rank)
        .filter(col("_rank") % stride == 0)
        .groupBy(*key)
        .agg(
            sort_array(collect_set("_cut")).alias("_cuts"), F.count("*").alias("_drawn")
        )
        .filter(col("_drawn") >= min_cuts)
        .withColumn("_cut_hash", _key_hash(key))
        # On a hash collision between two skewed keys, one of them stays unsplit.
        .dropDuplicates(["_cut_hash"])
        .withColumnsRenamed({name: f"_key_{name}" for name in key})
    )
    table = split_points_df.toArrow()
    split_point_counts = (
        pc.list_value_length(table["_cuts"]).to_numpy().astype(np.int64)
    )
    segment_counts = split_point_counts + 1
    table = table.append_column(
        "_first_segment", pa.array(segment_counts.cumsum() - segment_counts + 1)
    )
    schema = split_points_df.withColumn("_first_segment", lit(0).cast("long")).schema
    return replace(
        base_plan,
        cuts=sample_df.sparkSession.createDataFrame(table, schema),
        counts=tuple(segment_counts.tolist()),
        # A repeated split point means that duplicates of a single row could fill a segment.
        has_heavy_copies=bool((table["_drawn"].to_numpy() > split_point_counts).any()),
        filters=tuple(_key_filters(table, key)),
    )


def _key_filters(split_keys: pa.Table, key: Sequence[str]) -> Iterator[Column]:
    for name in key if split_keys.num_rows <= MAX_FILTER_KEYS else ():
        values = split_keys[f"_key_{name}"]
        if pa.types.is_string(values.type) or pa.types.is_integer(values.type):
            in_filter = col(name).isin(values.drop_null().to_pylist())
            yield in_filter | isnull(name) if values.null_count else in_filter
