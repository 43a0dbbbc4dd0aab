"""Cumulative and whole-key aggregates over the rows of each key.

A split key is aggregated per segment. Each segment's results are then merged with the partial
aggregate of the other segments, which is one small row per segment.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    last,
    max_by,
    min_by,
    when,
)

from tickloom.functions.columns import ColumnOrName, as_column, make_sort_key
from tickloom.operators.segments import SEGMENT
from tickloom.operators.sequences import (
    KeyedSequences,
    unbounded_window,
    cumulative_window,
)
from tickloom.storage.scratch import broadcast_if_size_fits


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of `value` whose partial results for consecutive row ranges can be merged."""

    value: Column
    over_window: Callable[[Column], Column]
    over_group: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]
    counts_copies: bool = False
    covers_whole_key: bool = False

    def of_whole_key(self) -> MergeableAggregate:
        """Return the same aggregate over all rows of the key, including later ones."""
        return replace(self, covers_whole_key=True, merge=coalesce)


def total(value: ColumnOrName) -> MergeableAggregate:
    """Build an aggregate that sums the non-null values."""
    return MergeableAggregate(
        as_column(value),
        over_window=F.sum,
        over_group=lambda values, order: F.sum(values),
        merge=lambda earlier, later: coalesce(earlier + later, earlier, later),
        counts_copies=True,
    )


def max_aggregate(value: ColumnOrName) -> MergeableAggregate:
    """Build an aggregate that returns the maximum non-null value."""
    return MergeableAggregate(
        as_column(value), F.max, lambda values, order: F.max(values), greatest
    )


def last_non_null_aggregate(
    value: ColumnOrName, reverse: bool = False
) -> MergeableAggregate:
    """Build an aggregate that returns the last non-null value.

    `reverse` must match the value passed to `running`.
    """
    last_by = min_by if reverse else max_by
    return MergeableAggregate(
        as_column(value),
        over_window=lambda values: last(values, ignorenulls=True),
        over_group=lambda values, order: last_by(
            values, when(values.isNotNull(), order)
        ),
        merge=lambda earlier, later: coalesce(later, earlier),
    )


def running(
    events: KeyedSequences,
    aggregates: Mapping[str, MergeableAggregate],
    reverse: bool = False,
) -> DataFrame:
    """Add per-key aggregates up to the current row, or from the current row on if `reverse`."""
    window = events.window(reverse)
    labelled_df = events.spread(events.segments.label(events.rows))
    running_df = events.without_copies(labelled_df, reverse).withColumns(
        {
            name: agg.over_window(agg.value).over(
                unbounded_window(window)
                if agg.covers_whole_key
                else cumulative_window(window)
            )
            for name, agg in aggregates.items()
        }
    )
    if not events.segments.is_split:
        return running_df
    partials_df = _aggregate_other_segments(events, aggregates, reverse)
    partials_df = broadcast_if_size_fits(
        partials_df, most_rows=sum(events.segments.counts)
    )
    merged_columns = {
        name: agg.merge(col(f"_other_{name}"), col(name))
        for name, agg in aggregates.items()
    }
    return (
        running_df.join(partials_df, SEGMENT, "left")
        .withColumns(merged_columns)
        .drop(*partials_df.columns)
    )


def _aggregate_other_segments(
    events: KeyedSequences, aggregates: Mapping[str, MergeableAggregate], reverse: bool
) -> DataFrame:
    split_keys_df = events.segments.label_split_keys(events.rows)
    if events.has_copies and any(agg.counts_copies for agg in aggregates.values()):
        split_keys_df = events.without_copies(events.spread(split_keys_df))
    sort_key = make_sort_key(events.order)
    per_segment_df = split_keys_df.groupBy(*events.group).agg(
        *[
            agg.over_group(agg.value, sort_key).alias(name)
            for name, agg in aggregates.items()
        ]
    )
    key_window = Window.partitionBy(*events.key).orderBy(
        desc(SEGMENT) if reverse else SEGMENT
    )
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    return per_segment_df.select(
        SEGMENT,
        *[
            agg.over_window(col(name))
            .over(
                unbounded_window(key_window)
                if agg.covers_whole_key
                else preceding_window
            )
            .alias(f"_other_{name}")
            for name, agg in aggregates.items()
        ],
    )
