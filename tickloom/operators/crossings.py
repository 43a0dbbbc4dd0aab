"""For each query row, find the first later row with the same key that crosses its threshold.

The lookahead is unbounded, and no row pairs are generated. Within a segment, a max tree finds the
crossing in logarithmic time. A query with no match in its own segment looks up the first later
segment whose maximum is high enough, and is joined to the first running-max row there that crosses
the threshold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    min_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructField, StructType

from tickloom.operators.arrow_segments import map_segments
from tickloom.operators.asof import asof_join_forward
from tickloom.operators.segments import SEGMENT
from tickloom.operators.sequences import KeyedSequences
from tickloom.storage.scratch import materialize

HIT = "hit"
_TARGET = "_target_segment"
# ID of a (segment, level column) pair. Each pair has its own series of running maxima.
_SERIES = "_series"


def find_first_crossing(
    events: KeyedSequences,
    thresholds: Mapping[str, str],
    fields: Sequence[str],
    inclusive: bool = False,
) -> DataFrame:
    """Return each query row with `hit`: the order columns and `fields` of its match, or null.

    `thresholds` maps a level column to a threshold column, both doubles. A query row is any row
    with a non-null threshold. Its match is the first later row with any level above the
    corresponding threshold, or equal to it if `inclusive`. Levels must be finite, or null on rows
    that should never match.
    """
    fields = [*events.order, *fields]
    if not events.segments.is_split:
        return _search_segments(events, thresholds, fields, inclusive).drop(_TARGET)
    running_max_df = materialize(
        _find_running_max_rows(events, list(thresholds), fields)
    )
    segment_max_trees = _build_segment_max_trees(
        events, running_max_df, len(thresholds)
    )
    searched_df = materialize(
        _search_segments(events, thresholds, fields, inclusive, segment_max_trees)
    )
    pending_df = searched_df.filter(col(_TARGET) > 0).drop(HIT)
    candidates_df = _join_first_crossing(
        events, pending_df, running_max_df, list(thresholds.values()), inclusive
    )
    if len(thresholds) > 1:
        earliest = min_by(struct(*candidates_df.columns), HIT).alias("_earliest")
        grouped_by_query = candidates_df.groupBy(*events.key, *events.order)
        candidates_df = grouped_by_query.agg(earliest).select("_earliest.*")
    return (
        searched_df.filter(col(_TARGET) == 0).drop(_TARGET).unionByName(candidates_df)
    )


class MaxTree:
    """A binary range-maximum tree over levels, stored as an array with the root at index 1."""

    def __init__(self, levels: np.ndarray):
        self.leaves = 1 << len(levels).bit_length()
        # Padding leaves are +inf sentinels, so every search stops at or before len(levels).
        self.nodes = np.full(2 * self.leaves, np.inf)
        self.nodes[self.leaves :][: len(levels)] = np.where(
            np.isnan(levels), -np.inf, levels
        )
        width = self.leaves // 2
        while width:
            children = self.nodes[2 * width : 4 * width]
            self.nodes[width : 2 * width] = np.maximum(children[::2], children[1::2])
            width //= 2

    def first_above(self, starts: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return the first index at or after each start whose level exceeds its threshold.

        Thresholds must be finite.
        """
        node = starts + self.leaves
        ascending = np.flatnonzero(self.nodes[node] <= thresholds)
        while ascending.size:
            next_node = node[ascending] + 1
            node[ascending] = next_node // (next_node & -next_node)
            ascending = ascending[self.nodes[node[ascending]] <= thresholds[ascending]]
        descending = np.flatnonzero(node < self.leaves)
        while descending.size:
            left_child = 2 * node[descending]
            node[descending] = left_child + (
                self.nodes[left_child] <= thresholds[descending]
            )
            descending = descending[node[descending] < self.leaves]
        return node - self.leaves


def _to_strict_limits(column: pa.ChunkedArray, inclusive: bool) -> np.ndarray:
    """Return finite thresholds for a strict comparison. A null threshold is never crossed."""
    thresholds = (
        np.nextafter(column.to_numpy(), -np.inf) if inclusive else column.to_numpy()
    )
    return np.fmin(thresholds, np.finfo(np.float64).max)


def _earliest_crossing_index(
    trees: Sequence[MaxTree], starts: np.ndarray, thresholds: Sequence[np.ndarray]
) -> np.ndarray:
    return np.min(
        [
            tree.first_above(starts, threshold)
            for tree, threshold in zip(trees, thresholds)
        ],
        axis=0,
    )


def _search_segments(
    events: KeyedSequences,
    thresholds: Mapping[str, str],
    fields: Sequence[str],
    inclusive: bool,
    segment_max_trees: Sequence[MaxTree] = (),
) -> DataFrame:
    """Return each query row with its in-segment hit, or else the later segment with one, if any."""
    key_ends = events.segments.key_ends()
    columns = events.rows.columns

    def find_hits(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        has_threshold = [
            table[name].is_valid().to_numpy() for name in thresholds.values()
        ]
        query_indices = np.flatnonzero(np.any(has_threshold, axis=0))
        strict_thresholds = [
            _to_strict_limits(table[name], inclusive)[query_indices]
            for name in thresholds.values()
        ]
        trees = [MaxTree(table[name].to_numpy()) for name in thresholds]
        hit_indices = _earliest_crossing_index(
            trees, query_indices + 1, strict_thresholds
        )
        has_hit = (
            hit_indices < bounds[np.searchsorted(bounds, query_indices, side="right")]
        )
        hit_indices, target_segments = np.where(
            has_hit, hit_indices, query_indices
        ), np.zeros(len(query_indices), np.int64)
        if segment_max_trees:
            segments = table[SEGMENT].to_numpy()[query_indices[~has_hit]]
            later_segments = _earliest_crossing_index(
                segment_max_trees,
                segments + 1,
                [t[~has_hit] for t in strict_thresholds],
            )
            target_segments[~has_hit] = np.where(
                later_segments < key_ends[segments], later_segments, 0
            )
        hit_fields = [table[name].take(hit_indices).combine_chunks() for name in fields]
        hit = pa.StructArray.from_arrays(hit_fields, fields, mask=pa.array(~has_hit))
        result = table.select(columns).take(query_indices)
        return result.append_column(HIT, hit).append_column(
            _TARGET, pa.array(target_segments)
        )

    column_types = {field.name: field.dataType for field in events.rows.schema}
    hit_type = StructType([StructField(name, column_types[name]) for name in fields])
    schema = (
        StructType([*events.rows.schema]).add(HIT, hit_type).add(_TARGET, LongType())
    )
    return map_segments(events, events.segments.label(events.rows), find_hits, schema)


def _unpivot_levels(
    df: DataFrame, segment_col: str, levels: Sequence[Column]
) -> DataFrame:
    """Unpivot `levels` into one row per non-null value, with `_level` and its series ID."""
    return (
        df.withColumn("_levels", array(*levels))
        .select(*df.columns, posexplode("_levels").alias("_place", "_level"))
        .filter(col("_level").isNotNull())
        .withColumn(_SERIES, col(segment_col) * len(levels) + col("_place"))
        .drop(segment_col, "_place")
    )


def _find_running_max_rows(
    events: KeyedSequences, levels: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return split-key rows that set a new maximum in their segment, for all levels in one pass."""
    preceding_window = events.window().rowsBetween(Window.unboundedPreceding, -1)

    def level_if_new_max(level: str) -> Column:
        previous_max = F.max(level).over(preceding_window)
        return when(coalesce(col(level) > previous_max, lit(True)), col(level))

    split_keys_df = events.segments.label_split_keys(
        events.rows.filter(coalesce(*levels).isNotNull())
    )
    running_max_df = _unpivot_levels(
        events.spread(split_keys_df),
        SEGMENT,
        [level_if_new_max(level) for level in levels],
    )
    return running_max_df.select(_SERIES, "_level", *fields)


def _build_segment_max_trees(
    events: KeyedSequences, running_max_df: DataFrame, level_count: int
) -> list[MaxTree]:
    """Build one tree per level over the segment maxima.

    The number of segments is bounded, so the maxima are safe to collect to the driver.
    """
    maxima = (
        running_max_df.groupBy(_SERIES).agg(F.max("_level").alias("_peak")).toArrow()
    )
    max_by_series = np.full(len(events.segments.key_ends()) * level_count, np.nan)
    max_by_series[maxima[_SERIES].to_numpy()] = maxima["_peak"].to_numpy()
    return [
        MaxTree(max_by_series[level_index::level_count])
        for level_index in range(level_count)
    ]


def _join_first_crossing(
    events: KeyedSequences,
    pending_df: DataFrame,
    running_max_df: DataFrame,
    threshold_cols: Sequence[str],
    inclusive: bool,
) -> DataFrame:
    """Join each query row to the first crossing in its target segment, once per threshold.

    The crossing row sets a new maximum within the segment, and running maxima increase, so this is
    an as-of join on the level. The join splits its own skewed keys, which can occur when a single
    jump matches all the queries from a long decline.
    """
    queries_df = _unpivot_levels(
        pending_df, _TARGET, [col(name) for name in threshold_cols]
    )
    joined_df = asof_join_forward(
        queries_df,
        {HIT: running_max_df},
        _SERIES,
        "_level",
        inclusive=inclusive,
        ties=events.order,
    )
    return joined_df.select(
        *events.rows.columns, col(HIT).dropFields("_level").alias(HIT)
    )
