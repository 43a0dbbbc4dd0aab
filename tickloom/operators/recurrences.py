"""Recurrences: per-key state updated by every row, such as a moving average or a position size.

Although recurrences are sequential by definition, split keys are processed exactly with a parallel
prefix scan. Each segment is first summarised as a transition from any initial state. Applying these
summaries in order gives each segment's initial state, and then all segments run in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tickloom.operators.arrow_segments import map_segments
from tickloom.operators.conform import to_struct_type
from tickloom.operators.segments import SEGMENT
from tickloom.operators.sequences import KeyedSequences

State = Sequence[float] | None


class Recurrence(Protocol):
    """A state update rule. The state is a small numeric vector, or None before a key's first row."""

    def run(self, state: State, values: np.ndarray) -> np.ndarray:
        """Return the state after each value, one row per value."""

    def summarise(self, values: np.ndarray) -> bytes:
        """Serialise the effect of `values` on an arbitrary initial state."""

    def leap(self, state: State, summary: bytes) -> State:
        """Apply a summary to `state` and return the resulting state."""


def scan(
    events: KeyedSequences, value_col: str, recurrence: Recurrence, state_schema: str
) -> DataFrame:
    """Return each row with its updated state, in the columns declared by `state_schema`."""
    initial_states = (
        _compute_initial_states(events, value_col, recurrence)
        if events.segments.is_split
        else {}
    )
    state_fields = to_struct_type(state_schema)
    state_names = state_fields.names
    columns = events.rows.columns

    def add_states(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        values = table[value_col].to_numpy()
        segments = (
            table[SEGMENT].to_numpy()
            if initial_states
            else np.zeros(len(values), np.int64)
        )
        states = np.concatenate(
            [
                recurrence.run(initial_states.get(segments[start]), values[start:end])
                for start, end in pairwise(bounds)
            ]
        )
        return pa.table(
            [*table.select(columns).columns, *states.T], names=columns + state_names
        )

    schema = StructType([*events.rows.schema, *state_fields])
    return map_segments(events, events.segments.label(events.rows), add_states, schema)


def _compute_initial_states(
    events: KeyedSequences, value_col: str, recurrence: Recurrence
) -> dict[int, State]:
    """Compute the initial state of each segment.

    States are small and the number of segments is bounded, so they are safe to collect.
    """
    key_ends = events.segments.key_ends()

    def summarise_segments(table: pa.Table, bounds: np.ndarray) -> pa.Table:
        values = table[value_col].to_numpy()
        segments = table[SEGMENT].to_numpy()[bounds[:-1]]
        summaries = [
            recurrence.summarise(values[start:end]) for start, end in pairwise(bounds)
        ]
        return pa.table(
            {"key_end": key_ends[segments], "segment": segments, "summary": summaries}
        )

    def propagate_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key_end, state = None, None
        for batch in batches:
            initial_states = []
            for row in batch.to_pylist():
                initial_states.append(state if row["key_end"] == key_end else None)
                key_end = row["key_end"]
                state = recurrence.leap(initial_states[-1], row["summary"])
            state_array = pa.array(initial_states, pa.list_(pa.float64()))
            yield pa.record_batch({"segment": batch["segment"], "state": state_array})

    required_cols = dict.fromkeys([*events.key, *events.order, value_col])
    split_keys_df = events.segments.label_split_keys(events.rows.select(*required_cols))
    summary_schema = to_struct_type("key_end BIGINT, segment BIGINT, summary BINARY")
    states_df = (
        map_segments(events, split_keys_df, summarise_segments, summary_schema)
        .repartition("key_end")
        .sortWithinPartitions("segment")
        .mapInArrow(propagate_states, "segment BIGINT, state ARRAY<DOUBLE>")
    )
    return dict(states_df.filter(col("state").isNotNull()).collect())


@dataclass(frozen=True)
class ExponentialAverages:
    """Exponential moving averages, one per weight w: w * value + (1 - w) * previous average.

    All averages are initialised to the key's first value.
    """

    weights: tuple[float, ...]

    def __post_init__(self) -> None:
        if not all(0 < weight <= 1 for weight in self.weights):
            raise ValueError(
                f"weights must be above 0 and at most 1, not {self.weights}"
            )

    def run(self, state: State, values: np.ndarray) -> np.ndarray:
        weights = np.array(self.weights)
        averages = np.outer(values, weights)
        averages[0] = (
            values[0] if state is None else averages[0] + (1 - weights) * state
        )
        # Prefix scan: each pass doubles the number of values included in every row's average.
        stride = 1
        while stride < len(values):
            averages[stride:] += (1 - weights) ** stride * averages[:-stride]
            stride *= 2
        return averages

    def summarise(self, values: np.ndarray) -> bytes:
        weights = np.array(self.weights)
        lags = np.arange(len(values))[::-1, None]
        weighted_sum = values @ (weights * (1 - weights) ** lags)
        decay = (1 - weights) ** len(values)
        return np.stack(
            [np.full_like(weights, values[0]), decay, weighted_sum]
        ).tobytes()

    def leap(self, state: State, summary: bytes) -> State:
        first_value, decay, weighted_sum = np.frombuffer(summary).reshape(3, -1)
        return decay * (first_value if state is None else state) + weighted_sum


@dataclass(frozen=True)
class BoundedTotal:
    """An integer running total that starts at 0 and rejects deltas that take it outside 0..limit.

    The state is the total and the delta that was applied, which is 0 for a rejected delta.
    """

    limit: int

    def run(self, state: State, values: np.ndarray) -> np.ndarray:
        limit = self.limit
        running_totals = accumulate(
            values.tolist(),
            lambda acc, delta: acc + delta if 0 <= acc + delta <= limit else acc,
            initial=0 if state is None else int(state[0]),
        )
        totals = np.fromiter(running_totals, np.int64)
        return np.column_stack([totals[1:], np.diff(totals)])

    def summarise(self, values: np.ndarray) -> bytes:
        """Encode the final total for every initial total. Totals that converge are deduplicated."""
        values = values[(values >= -self.limit) & (values <= self.limit)]
        totals = np.arange(self.limit + 1)
        index_by_initial_total = np.arange(self.limit + 1)
        for deltas in np.array_split(values, len(values) // 256 + 1):
            if len(totals) == 1:
                totals = self.run(totals, deltas)[-1, :1] if deltas.size else totals
                continue
            for delta in deltas.tolist():
                in_bounds = (
                    totals <= self.limit - delta if delta > 0 else totals >= -delta
                )
                np.add(totals, delta, out=totals, where=in_bounds)
            totals, inverse = np.unique(totals, return_inverse=True)
            index_by_initial_total = inverse[index_by_initial_total]
        return (
            totals[index_by_initial_total]
            .astype(np.min_scalar_type(self.limit))
            .tobytes()
        )

    def leap(self, state: State, summary: bytes) -> State:
        final_totals = np.frombuffer(summary, np.min_scalar_type(self.limit))
        return [float(final_totals[0 if state is None else int(state[0])])]


@dataclass(frozen=True)
class MinGapSelector:
    """Greedily select ascending positions that are at least `gap` after the previous selection.

    The state is the last selected position.
    """

    gap: int

    def run(self, state: State, values: np.ndarray) -> np.ndarray:
        selected_indices = self._picks(
            self._successors(values), self._first_pick(state, values)
        )
        selected_positions = np.full(len(values), 0 if state is None else int(state[0]))
        selected_positions[selected_indices] = values[selected_indices]
        return np.maximum.accumulate(selected_positions)[:, None]

    def summarise(self, values: np.ndarray) -> bytes:
        """Encode the last selected position for each possible first selection.

        The first selection is always among the first `gap` values.
        """
        successors = self._successors(values)
        first_positions = values[: self.gap]
        last_positions = [
            values[self._picks(successors, start)[-1]]
            for start in range(len(first_positions))
        ]
        return np.array([first_positions, last_positions], np.int64).tobytes()

    def leap(self, state: State, summary: bytes) -> State:
        first_positions, last_positions = np.frombuffer(summary, np.int64).reshape(
            2, -1
        )
        start = self._first_pick(state, first_positions)
        return [float(last_positions[start])] if start < len(first_positions) else state

    def _first_pick(self, state: State, values: np.ndarray) -> int:
        return (
            0
            if state is None
            else int(np.searchsorted(values, int(state[0]) + self.gap))
        )

    def _successors(self, values: np.ndarray) -> list[int]:
        return np.searchsorted(values, values + self.gap).tolist()

    @staticmethod
    def _picks(successors: list[int], index: int) -> list[int]:
        selected_indices = []
        while index < len(successors):
            selected_indices.append(index)
            index = successors[index]
        return selected_indices
