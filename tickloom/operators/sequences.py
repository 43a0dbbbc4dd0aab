"""Ordered per-key row sequences, the input to every order-sensitive operator.

`KeyedSequences` describes the rows. Its `frame` method numbers them and provides a given lookback
and lookahead, using one shuffle. Neighbouring rows from other segments of a split key, or from a
previous run, are first copied in as context rows. Standard window functions therefore give exact
results whether a key is unsplit, split across tasks or spread over micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property, wraps

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    first,
    flatten,
    inline,
    lit,
    row_number,
    struct,
    transform,
)

from tickloom.functions.arrays import array_tail
from tickloom.functions.columns import (
    ColumnNames,
    ColumnOrName,
    all_of,
    as_column,
    as_names,
)
from tickloom.operators.conform import union_all
from tickloom.operators.segments import SEGMENT, Segments, plan_segments
from tickloom.storage.scratch import materialize

POSITION = "position"
# Maximum number of lag offsets in one window pass.
MAX_LAG_OFFSETS = 16

# Precomputed position, set only on context rows.
_KNOWN = "_known_position"
# True on context rows copied from another segment, as opposed to those from a previous run.
_IS_CONTEXT_ROW = "_lent"


def cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class KeyedSequences:
    """Rows that form one ordered sequence per key.

    Null is a valid key. A row's order columns must not all be null. Rows with the same key and
    order values are treated as duplicates from at-least-once delivery and are deduplicated.
    """

    rows: DataFrame
    key: tuple[str, ...]
    order: tuple[str, ...]
    segments: Segments
    has_copies: bool = True

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: ColumnNames,
        order: ColumnNames,
        segments: Segments | None = None,
    ) -> KeyedSequences:
        """Create sequences from `df`, running a sampling job unless `segments` is given."""
        if df.isStreaming:
            raise ValueError(
                "run order-sensitive operators on a stream through a StreamJob"
            )
        key, order = as_names(key), as_names(order)
        segments = segments or plan_segments(df, key, order)
        if segments.has_heavy_copies:
            # Split points cannot separate duplicates, but aggregation merges them before the shuffle.
            return cls(
                materialize(df.dropDuplicates([*key, *order])),
                key,
                order,
                segments,
                False,
            )
        return cls(df, key, order, segments)

    def with_rows(self, df: DataFrame) -> KeyedSequences:
        """Wrap `df` with the same key and order. It must have at most one row per original row."""
        return replace(self, rows=df, has_copies=False)

    def derive(self, df: DataFrame, order: ColumnNames | None = None) -> KeyedSequences:
        """Wrap an operator's output as input to the next operator, optionally with a new order.

        If no key is split, the steps share one shuffle. Split keys are read more than once, so
        in that case the output is materialized first.
        """
        df = materialize(df) if self.segments.is_split else df
        if order is None:
            return self.with_rows(df)
        reordered = KeyedSequences.of(df, self.key, order, self.segments.if_uncut())
        return replace(reordered, has_copies=False)

    @property
    def group(self) -> tuple[str, ...]:
        """The partition columns: the key, plus the segment ID if any key is split."""
        return (*self.key, SEGMENT) if self.segments.is_split else self.key

    def window(self, reverse: bool = False) -> WindowSpec:
        order = [desc(name) if reverse else name for name in self.order]
        return Window.partitionBy(*self.group).orderBy(*order)

    def spread(self, segmented_df: DataFrame) -> DataFrame:
        """Repartition to the planned task count, if any. The next window reuses this shuffle."""
        num_tasks = self.segments.tasks
        return (
            segmented_df.repartition(num_tasks, *self.group)
            if num_tasks
            else segmented_df
        )

    def without_copies(
        self, segmented_df: DataFrame, reverse: bool = False
    ) -> DataFrame:
        """Deduplicate segmented rows, sharing the sort that the next window requires."""
        if not self.has_copies:
            return segmented_df
        window = self.window(reverse)
        is_duplicate = all_of(
            F.lag(name).over(window).eqNullSafe(col(name)) for name in self.order
        )
        return (
            segmented_df.withColumn("_is_copy", is_duplicate)
            .filter("not _is_copy")
            .drop("_is_copy")
        )

    def frame(
        self, before: int = 0, after: int = 0, history: DataFrame | None = None
    ) -> WindowContext:
        """Number the rows per key, with `before` rows of lookback and `after` rows of lookahead.

        `history` is the `WindowContext.tail` of a previous run, whose rows all precede these.
        """
        df = self.rows
        if history is not None:
            df = union_all([df, history.withColumnRenamed(POSITION, _KNOWN)])
        if self.segments.is_split:
            context_df = self._lent_rows(df, max(before, 1), after)
            df = union_all([self.segments.label(df), context_df])
        window = self.window()
        position = row_number().over(window).cast("long")
        if _KNOWN in df.columns:
            position += coalesce(
                first(_KNOWN).over(cumulative_window(window)) - 1, lit(0)
            )
        df = self.without_copies(self.spread(df))
        return WindowContext(self, df.withColumn(POSITION, position), before, after)

    def _lent_rows(self, df: DataFrame, before: int, after: int) -> DataFrame:
        """Replicate the rows near each split point into the neighbouring segments as context."""
        spans_df = self._segment_spans(df, before, after)

        def build_overlap(boundary: Column, num_rows: int, direction: int) -> Column:
            # The range frame covers further segments when one has fewer than `num_rows` rows.
            window = Window.partitionBy(*self.key).orderBy(boundary)
            candidates = flatten(
                collect_list("_edges").over(window.rangeBetween(1 - num_rows, 0))
            )
            context_rows = F.filter(
                candidates, lambda row: boundary - direction * row[_KNOWN] < num_rows
            )
            return struct(
                F.lead(SEGMENT).over(window).alias(SEGMENT), context_rows.alias("_rows")
            )

        overlaps = [build_overlap(col("_last"), before, 1)]
        if after:
            overlaps.append(build_overlap(-col("_first"), after, -1))
        return (
            spans_df.select(*self.key, F.array(*overlaps).alias("_loans"))
            .select(*self.key, inline("_loans"))
            .filter(col(SEGMENT).isNotNull())
            .select(*self.group, lit(True).alias(_IS_CONTEXT_ROW), inline("_rows"))
        )

    def _segment_spans(self, df: DataFrame, before: int, after: int) -> DataFrame:
        """Return one row per segment with its first and last positions and its boundary rows."""
        window = self.window()
        payload_cols = [name for name in self.rows.columns if name not in self.key]
        known_position = col(_KNOWN) if _KNOWN in df.columns else lit(None).cast("long")
        rank, size = col("_rank"), col("_size")
        spans_df = (
            self.without_copies(self.spread(self.segments.label_split_keys(df)))
            .withColumns(
                {
                    "_rank": row_number().over(window),
                    "_size": F.count("*").over(unbounded_window(window)),
                    "_resumes_at": F.min(known_position).over(unbounded_window(window)),
                }
            )
            .filter((rank <= after) | (rank > size - before))
            .groupBy(*self.group, "_size", "_resumes_at")
            .agg(
                collect_list(struct(*payload_cols, rank.alias(_KNOWN))).alias("_edges")
            )
        )
        running_window = cumulative_window(
            Window.partitionBy(*self.key).orderBy(SEGMENT)
        )
        history_offset = coalesce(F.min("_resumes_at").over(running_window) - 1, lit(0))
        offset = col("_last") - size
        boundary_rows = transform(
            "_edges", lambda row: row.withField(_KNOWN, row[_KNOWN] + offset)
        )
        return spans_df.withColumn(
            "_last", history_offset + F.sum(size).over(running_window)
        ).withColumns({"_first": offset + 1, "_edges": boundary_rows})


@dataclass(frozen=True)
class WindowContext:
    """Numbered rows together with the context rows that their windows need.

    `position` is 1-based within each key. Several operators can share one instance.
    """

    events: KeyedSequences
    rows: DataFrame
    before: int
    after: int

    def frame(self, before: int = 0, after: int = 0) -> WindowContext:
        """Validate that the requested lookback and lookahead are available, and return self."""
        if before > self.before or after > self.after:
            raise ValueError(
                f"the frame sees {self.before} rows back and {self.after} ahead, "
                f"but {before} and {after} are needed"
            )
        return self

    @cached_property
    def window(self) -> WindowSpec:
        return self.events.window()

    @property
    def is_own(self) -> Column:
        """Whether a row is an input row rather than a context row."""
        return col(_KNOWN).isNull() if _KNOWN in self.rows.columns else lit(True)

    def lag(self, value: ColumnOrName, offset: int = 1) -> Column:
        """Return the value `offset` rows earlier in the key, or null if there is no such row."""
        window = self.frame(before=offset).window
        return F.lag(value, offset).over(window) if offset else as_column(value)

    def lead(self, value: ColumnOrName, offset: int = 1) -> Column:
        """Return the value `offset` rows later in the key, or null if there is no such row."""
        window = self.frame(after=offset).window
        return F.lead(value, offset).over(window) if offset else as_column(value)

    def with_recent(self, size: int, **values: ColumnOrName) -> WindowContext:
        """Add arrays of each row's last `size` values, oldest first.

        Before position `size`, only the trailing elements are valid; the rest are null or missing.
        Each distinct lag offset adds cost, so long arrays are concatenated from shorter ones.
        """

        def build_lags(value: ColumnOrName, step: int) -> list[Column]:
            offsets = range(0, min(size, step * MAX_LAG_OFFSETS), step)
            return [self.lag(value, offset) for offset in reversed(offsets)]

        def concat_lags(name: str, step: int) -> Column:
            return concat(
                *[coalesce(part, F.array()) for part in build_lags(name, step)]
            )

        context = self.with_columns(
            {name: F.array(*build_lags(v, 1)) for name, v in values.items()}
        )
        step = 1
        while step * MAX_LAG_OFFSETS < size:
            step *= MAX_LAG_OFFSETS
            context = context.with_columns(
                {name: concat_lags(name, step) for name in values}
            )
        if step == 1:
            return context
        # A lag of 0 blocks pushdown of later filters, which would recompute the array.
        trimmed = {name: F.lag(array_tail(name, lit(size)), 0) for name in values}
        return context.with_columns(
            {name: array.over(self.window) for name, array in trimmed.items()}
        )

    def with_columns(self, columns: Mapping[str, Column]) -> WindowContext:
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def emit(self, columns: Mapping[str, Column] | None = None) -> DataFrame:
        """Return each input row once with its position and `columns`, dropping context rows."""
        df = self.with_columns(columns).rows if columns else self.rows
        return df.filter(self.is_own).drop(_KNOWN, _IS_CONTEXT_ROW, SEGMENT)

    def thinned(self, condition: Column) -> WindowContext:
        """Filter to the rows that match `condition`, plus those that `tail` needs.

        No further window functions can be applied to the result.
        """
        should_keep = condition | self.lead(POSITION, self.after).isNull()
        df = (
            self.rows.withColumn("_is_kept", should_keep)
            .filter("_is_kept")
            .drop("_is_kept")
        )
        return replace(self, rows=df, before=0)

    def tail(self, count: int) -> DataFrame:
        """Return each key's last `count` rows with their positions, as history for the next run."""
        max_position = F.max(POSITION).over(
            unbounded_window(self.frame(after=count).window)
        )
        df = self.rows.withColumn("_age", max_position - col(POSITION)).filter(
            col("_age") < count
        )
        if _IS_CONTEXT_ROW in self.rows.columns:
            df = df.filter(col(_IS_CONTEXT_ROW).isNull())
        return df.select(*self.events.rows.columns, POSITION)


OrderedRows = KeyedSequences | WindowContext


def split_keys_apart(chain: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a chain of per-key operators to process unsplit and split keys separately.

    Unsplit keys then pass through all steps with one shuffle. Only the rows of split keys are
    materialized and reshuffled between steps.
    """

    @wraps(chain)
    def wrapper(events: KeyedSequences, *args, **kwargs) -> DataFrame:
        segments = events.segments
        if not segments.is_split:
            return chain(events, *args, **kwargs)
        unsplit_segments = Segments(events.key, events.order)
        unsplit_events = replace(
            events, rows=segments.whole_keys(events.rows), segments=unsplit_segments
        )
        split_events = replace(
            events,
            rows=materialize(segments.label_split_keys(events.rows).drop(SEGMENT)),
        )
        return union_all(
            chain(subset, *args, **kwargs) for subset in (unsplit_events, split_events)
        )

    return wrapper
