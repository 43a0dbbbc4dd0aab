"""As-of joins across streams, and sequence pattern matching built by chaining them.

The streams are unioned into one ordered sequence per key, and the side rows are forward- or
back-filled along it. This takes one shuffle for any number of streams and avoids intermediate
join fan-out. As in any equi-join, null keys never match.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tickloom.functions.columns import ColumnNames, as_names, all_not_null
from tickloom.operators.conform import union_all
from tickloom.operators.running import last_non_null_aggregate, running
from tickloom.operators.segments import Segments
from tickloom.operators.sequences import KeyedSequences

_STREAM = "_stream"
_TRIGGER = "_trigger"


def asof_join_backward(
    triggers: DataFrame,
    sides: Mapping[str, DataFrame],
    key: ColumnNames,
    order: ColumnNames,
    *,
    ties: ColumnNames = (),
    keep_unmatched: bool = False,
    segments: Segments | None = None,
) -> DataFrame:
    """Join each trigger row to the latest row at or before it in every side stream.

    Each side becomes a struct column named after it. Each trigger yields at most one row, and only
    if every side has a match. With `keep_unmatched`, unmatched triggers are kept with null structs.
    If `order` is not unique within a stream, `ties` lists the tie-breaker columns, and the highest
    value wins. Pass `segments` to skip sampling the inputs when they are expensive to compute.
    """
    events = _interleave_streams(
        {**sides, _TRIGGER: triggers}, key, order, ties, segments
    )
    return _fill_trigger_rows(
        events, list(sides), reverse=False, keep_unmatched=keep_unmatched
    )


def asof_join_forward(
    triggers: DataFrame,
    sides: Mapping[str, DataFrame],
    key: ColumnNames,
    order: ColumnNames,
    *,
    inclusive: bool,
    ties: ColumnNames = (),
    keep_unmatched: bool = False,
    segments: Segments | None = None,
) -> DataFrame:
    """Join each trigger row to the first row after it in every side stream.

    This mirrors `asof_join_backward`. With `inclusive`, rows with an equal `order` also match.
    """
    streams = (
        {_TRIGGER: triggers, **sides} if inclusive else {**sides, _TRIGGER: triggers}
    )
    events = _interleave_streams(streams, key, order, ties, segments)
    return _fill_trigger_rows(
        events, list(sides), reverse=True, keep_unmatched=keep_unmatched
    )


def match_followed_by(
    steps: Mapping[str, DataFrame], key: ColumnNames, order: ColumnNames
) -> DataFrame:
    """Match a sequence of steps, starting a candidate match at every row of the first step.

    Each step matches its first row with the same key strictly after the previous step's row. Rows
    are not consumed, so one row can appear in many matches. Returns one row per complete match,
    with the key and one struct column per step.
    """
    # Later steps sort first on ties, so a step only matches rows strictly after the previous one.
    reversed_steps = list(reversed(steps))
    events = _interleave_streams(
        {name: steps[name] for name in reversed_steps}, key, order
    )
    matches_df = None
    for num_matched in range(1, len(steps)):
        events = events if matches_df is None else events.derive(matches_df)
        is_next_step = col(_STREAM) == num_matched - 1
        aggregates = {
            name: last_non_null_aggregate(when(is_next_step, col(name)), reverse=True)
            for name in reversed_steps[:num_matched]
        }
        matches_df = running(events, aggregates, reverse=True).filter(
            ~is_next_step & all_not_null(aggregates)
        )
    if matches_df is None:
        raise ValueError("a pattern needs at least two steps")
    return matches_df.select(*events.key, *steps)


def _interleave_streams(
    streams: Mapping[str, DataFrame],
    key: ColumnNames,
    order: ColumnNames,
    ties: ColumnNames = (),
    segments: Segments | None = None,
) -> KeyedSequences:
    """Union streams into one sequence per key, as struct columns. Stream order breaks ties."""
    key, order, ties = as_names(key), as_names(order), as_names(ties)
    tagged_dfs = [
        (df if name == _TRIGGER else df.filter(all_not_null(key))).select(
            *key,
            *order,
            lit(stream_index).alias(_STREAM),
            *ties,
            struct(*[column for column in df.columns if column not in key]).alias(name),
        )
        for stream_index, (name, df) in enumerate(streams.items())
    ]
    return KeyedSequences.of(
        union_all(tagged_dfs), key, [*order, _STREAM, *ties], segments
    )


def _fill_trigger_rows(
    events: KeyedSequences, sides: list[str], reverse: bool, keep_unmatched: bool
) -> DataFrame:
    filled_df = running(
        events,
        {name: last_non_null_aggregate(name, reverse) for name in sides},
        reverse,
    )
    required_columns = [_TRIGGER] if keep_unmatched else [_TRIGGER, *sides]
    return filled_df.filter(all_not_null(required_columns)).select(
        *events.key, f"{_TRIGGER}.*", *sides
    )
