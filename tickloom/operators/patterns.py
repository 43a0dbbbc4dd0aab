"""Fixed- and variable-length pattern matching over consecutive rows of a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tickloom.operators.sequences import POSITION, OrderedRows, KeyedSequences
from tickloom.operators.windows import validate_window_size


def match_consecutive_rows(
    events: OrderedRows, steps: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Match every sliding window of `len(steps)` consecutive rows within a key.

    Matches overlap. Each is returned as its last row, with a `{step}_{field}` column for every
    step and field.
    """
    validate_window_size(len(steps))
    frame = events.frame(before=len(steps) - 1)
    step_columns = {
        f"{step}_{field}": frame.lag(field, len(steps) - position)
        for position, step in enumerate(steps, start=1)
        for field in fields
    }
    return frame.emit(step_columns).filter(col(POSITION) >= len(steps))


def find_value_changes(events: OrderedRows, value_col: str) -> DataFrame:
    """Return each key's first row and every row whose value differs from the previous row's."""
    frame = events.frame(before=1)
    has_changed = (col(POSITION) == 1) | ~frame.lag(value_col).eqNullSafe(
        col(value_col)
    )
    return (
        frame.emit({"_changed": has_changed})
        .filter("_changed")
        .drop("_changed", POSITION)
    )


def find_turning_points(events: KeyedSequences, value_col: str) -> KeyedSequences:
    """Return each key's first and last rows, and those where the value changes direction.

    The direction (rising, falling or flat) is constant between turning points, so a pattern of
    variable-length runs becomes a fixed-length pattern of turning points. `place` is the row's
    position in `events`.
    """
    frame = events.frame(before=1, after=1)
    df = frame.emit({"_before": frame.lag(value_col), "_after": frame.lead(value_col)})
    previous = col("_before")
    current = col(value_col)
    following = col("_after")
    same_direction = ((previous < current) == (current < following)) & (
        (previous > current) == (current > following)
    )
    turning_points_df = df.filter(~coalesce(same_direction, lit(False))).drop(
        "_before", "_after"
    )
    return events.derive(turning_points_df.withColumnRenamed(POSITION, "place"))
