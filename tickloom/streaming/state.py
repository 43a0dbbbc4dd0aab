"""Save and restore the state of order-sensitive operators across increments."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickloom.functions.columns import ColumnNames, as_names
from tickloom.operators.conform import union_all
from tickloom.operators.latest import get_latest_rows
from tickloom.operators.running import running, total
from tickloom.operators.sequences import WindowContext, KeyedSequences
from tickloom.streaming.increments import Increment


@dataclass(frozen=True)
class ResumedFrame(WindowContext):
    """A window context plus the subset of it that stays cached until the increment ends."""

    cached: WindowContext


def resume_frame(
    increment: Increment,
    state_prefix: str,
    events: KeyedSequences,
    lookback: int,
    may_be_new: bool = False,
    part: Callable[[WindowContext], WindowContext] | None = None,
) -> ResumedFrame:
    """Build a frame whose row positions and windows continue from earlier increments.

    On this frame, a window operator that looks back at most `lookback` rows emits only the results
    triggered by the new rows. The state is the last `lookback` rows per key, and keys never expire.

    The whole frame is cached, unless `part` filters it to the rows that the caller will read.
    """
    num_retained = max(lookback, 1)
    state_name = f"{state_prefix}-last-{lookback}"
    history = increment.carried(state_name, events.rows.select(*events.key), may_be_new)
    frame = events.frame(before=num_retained, after=num_retained, history=history)
    cached = frame if part is None else part(frame)
    increment.cache(cached.rows)
    increment.carry(state_name, cached.tail(num_retained), fills_cache=True)
    # Disallow lookahead, since later rows have not arrived yet.
    return ResumedFrame(events, frame.rows, before=num_retained, after=0, cached=cached)


def resume_asof_input(
    increment: Increment,
    state_name: str,
    df: DataFrame,
    triggers: DataFrame,
    key: ColumnNames,
    order: ColumnNames,
) -> DataFrame:
    """Return an as-of join input: the new rows in `df` plus the latest earlier row per key."""
    active_keys = union_all(source.select(*as_names(key)) for source in (df, triggers))
    df = increment.with_carried(state_name, df, active_keys)
    increment.carry(state_name, get_latest_rows(df, key, order))
    return df


def resume_running_totals(
    increment: Increment,
    state_name: str,
    df: DataFrame,
    key: ColumnNames,
    order: ColumnNames,
    columns: Sequence[str],
) -> DataFrame:
    """Return the new rows with each of `columns` replaced by its running total across increments.

    The state is one row of totals per key.
    """
    previous_totals = increment.carried(state_name, df.select(*as_names(key)))
    df = df.withColumn("_is_new", lit(True))
    if previous_totals is not None:
        df = union_all([df, previous_totals.withColumn("_is_new", lit(False))])
    events = KeyedSequences.of(df, key, ["_is_new", *as_names(order)])
    total_aggs = {f"_total_{column}": total(column) for column in columns}
    with_totals = increment.cache(running(events, total_aggs))
    increment.carry(
        state_name,
        with_totals.groupBy(*events.key).agg(*[F.sum(c).alias(c) for c in columns]),
    )
    return (
        with_totals.filter(col("_is_new"))
        .withColumns({column: col(f"_total_{column}") for column in columns})
        .drop("_is_new", *total_aggs)
    )
