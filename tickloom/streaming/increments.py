"""Exactly-once progress tracking and state management for incremental jobs.

An increment is a numbered unit of work: a micro-batch, a scheduled load or a backfill. It loads
the previous increment's state, appends to the job's tables and saves its own state. Writes are
idempotent per increment number, so an interrupted increment can safely be retried.

State is stored in Parquet tables rather than Spark's state store. The state store assigns each key
to a single task, so the busiest symbol would bottleneck the stream. With tables, an increment can
use the batch operators, which split skewed keys and run entirely in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64
from pyspark.sql.types import StructType

from tickloom.session import estimate_size_bytes, side_by_side
from tickloom.storage.folders import HadoopPath
from tickloom.storage.scratch import cached, scratch_scope, materialize
from tickloom.storage.tables import AppendTable, MergeFunction, UpsertTable

# How much of the input a job has consumed, in a job-defined JSON structure.
InputOffsets = dict[str, Any]
StepFunction = Callable[..., None]

# Idle keys stay in an older state table only if that table is at least this large, and at least
# this many times the combined size of the new rows and the active keys' state.
MIN_IDLE_BYTES = 16 << 20
MIN_IDLE_RATIO = 8
MAX_BROADCAST_KEYS = 4_000_000

_INCREMENT_PREFIX = "increment-"
_STARTED = "reached.json"
_FINISHED = "finished.json"


@dataclass
class Increment:
    """Gives a job's step access to state and output for one increment. Writes run concurrently."""

    number: int
    _progress: Progress
    _cleanup: ExitStack
    _start: Callable[..., None]
    # Per state name: its schema, and the earlier increment that stores its idle keys, if any.
    schemas: dict[str, dict] = field(default_factory=dict)
    idle_in: dict[str, int] = field(default_factory=dict)
    # Lightweight metadata for the next increment, visible only after this one commits.
    notes: dict[str, Any] = field(default_factory=dict)

    def carried(
        self, name: str, active_keys: DataFrame | None = None, may_be_new: bool = False
    ) -> DataFrame | None:
        """Load the state that earlier increments saved as `name`; None in the first increment.

        `active_keys` holds the key columns of the new rows. Pass it only for state in which a key
        never loses all of its rows. Idle keys may then be omitted from the result and left in
        place, so a small increment does not shuffle or rewrite a large state.

        Raises ValueError if the previous increment did not save `name`, unless `may_be_new` is set.
        """
        if not self._progress.is_finished(self.number - 1):
            return None
        commit = (self._progress.folder_of(self.number - 1) / _FINISHED).read_json()
        if name not in commit["schemas"]:
            if may_be_new:
                return None
            known_names = sorted(commit["schemas"])
            raise ValueError(
                f"the job was started with other settings: {name} is not in {known_names}"
            )

        def read_state(state_dir: HadoopPath) -> DataFrame:
            schema = StructType.fromJson(commit["schemas"][name])
            return state_dir.spark.read.schema(schema).parquet(state_dir.path)

        base_number = commit["idle_in"].get(name, self.number - 1)
        base_df = read_state(self._table(base_number, name, all_keys=True))
        delta_df = None
        if name in commit["idle_in"]:
            delta_df = read_state(self._table(self.number - 1, name, all_keys=False))
        active_state_df = (
            None
            if active_keys is None
            else _filter_active_state(base_df, delta_df, active_keys)
        )
        if active_state_df is not None:
            base_df, self.idle_in[name] = active_state_df, base_number
        return (
            base_df
            if delta_df is None
            else _merge_state(base_df, delta_df, active_keys.columns)
        )

    def with_carried(
        self, name: str, rows: DataFrame, active_keys: DataFrame | None = None
    ) -> DataFrame:
        """Union `rows` with the state returned by `carried`, if any."""
        state_df = self.carried(name, active_keys)
        return rows if state_df is None else rows.unionByName(state_df)

    def carry(self, name: str, rows: DataFrame, fills_cache: bool = False) -> None:
        """Save `rows` as state for the next increment, replacing the rows that `carried` returned.

        With `fills_cache`, the write blocks so that concurrent writes do not recompute those rows.
        """
        self.schemas[name] = rows.schema.jsonValue()
        state_dir = self._table(self.number, name, all_keys=name not in self.idle_in)
        if state_dir.exists():
            return
        if fills_cache:
            state_dir.write_whole(rows.write.parquet)
        else:
            self._start(state_dir.write_whole, rows.write.parquet)

    def append(self, table: AppendTable, rows: DataFrame) -> None:
        self._start(table.append, rows, self.number)

    def upsert(
        self, table: UpsertTable, changes_df: DataFrame, merge: MergeFunction
    ) -> None:
        table_name = HadoopPath(table.spark, table.path).name
        staging_dir = self._progress.folder_of(self.number) / f"staged-{table_name}"
        self._start(table.upsert, self.cache(changes_df), merge, staging_dir)

    def pinned(self, name: str, settings: dict) -> dict:
        """Persist and return `settings`. On a retry, return the first attempt's settings instead."""
        return (
            self._progress.folder_of(self.number) / f"{name}.json"
        ).read_or_write_json(settings)

    def cache(self, rows: DataFrame) -> DataFrame:
        """Cache a DataFrame used by several writes until the increment ends."""
        return self._cleanup.enter_context(cached(rows))

    def _table(self, number: int, name: str, all_keys: bool) -> HadoopPath:
        return self._progress.folder_of(number) / (
            name if all_keys else f"{name}-active"
        )


def _filter_active_state(
    base_df: DataFrame, delta_df: DataFrame | None, active_keys: DataFrame
) -> DataFrame | None:
    """Filter the base state to the active keys, or return None if it is too small to benefit."""
    active_bytes = sum(
        estimate_size_bytes(df) for df in (active_keys, delta_df) if df is not None
    )
    if estimate_size_bytes(base_df) < max(
        MIN_IDLE_BYTES, MIN_IDLE_RATIO * active_bytes
    ):
        return None
    key_hashes = active_keys.select(
        xxhash64(*active_keys.columns).alias("_hash")
    ).distinct()
    if key_hashes.count() <= MAX_BROADCAST_KEYS:
        key_hashes = broadcast(key_hashes)
    return materialize(
        base_df.join(
            key_hashes, xxhash64(*active_keys.columns) == col("_hash"), "left_semi"
        )
    )


def _merge_state(base_df: DataFrame, delta_df: DataFrame, key: list[str]) -> DataFrame:
    """Replace base rows with delta rows by key. Keys with colliding hashes are replaced together."""
    key_hashes = delta_df.select(xxhash64(*key).alias("_hash"))
    return base_df.join(
        key_hashes, xxhash64(*key) == col("_hash"), "left_anti"
    ).unionByName(delta_df)


class Progress:
    """The offset and commit log of a job's increments, stored in `_progress` under its output."""

    def __init__(self, spark: SparkSession, output: str):
        self.folder = HadoopPath(spark, output) / "_progress"
        self._made: set[int] = set()

    def folder_of(self, number: int) -> HadoopPath:
        return self.folder / f"{_INCREMENT_PREFIX}{number:09d}"

    def latest(self) -> int | None:
        """Return the number of the most recently started increment, if any."""
        for increment_dir in reversed(self.folder.children(_INCREMENT_PREFIX)):
            if (increment_dir / _STARTED).exists():
                return int(increment_dir.name.removeprefix(_INCREMENT_PREFIX))
        return None

    def next_number(self) -> int:
        """Return the increment number to run next: the interrupted one if any, else a new one."""
        last_started = self.latest()
        return (
            1 if last_started is None else last_started + self.is_finished(last_started)
        )

    def outdated(self) -> list[str]:
        """List the obsolete state directories of earlier runs, which the job will not read again."""
        last_committed = self.next_number() - 1
        if not self.is_finished(last_committed):
            return []
        base_numbers = (self.folder_of(last_committed) / _FINISHED).read_json()[
            "idle_in"
        ]
        retained = {
            self.folder_of(number).name
            for number in (last_committed, last_committed + 1, *base_numbers.values())
        }
        return [
            child.path
            for child in self.folder.children(_INCREMENT_PREFIX)
            if child.name not in retained
        ]

    def is_finished(self, number: int) -> bool:
        return (self.folder_of(number) / _FINISHED).exists()

    def reached(self, number: int) -> InputOffsets:
        """Return an increment's end offsets, or an empty dict if it never started."""
        offsets_file = self.folder_of(number) / _STARTED
        return offsets_file.read_json() if offsets_file.exists() else {}

    def notes(self, number: int) -> dict[str, Any]:
        commit_file = self.folder_of(number) / _FINISHED
        return commit_file.read_json().get("notes", {}) if commit_file.exists() else {}

    @contextmanager
    def increment(self, number: int, offsets: InputOffsets) -> Iterator[Increment]:
        """Run an increment and commit it if the block exits without an error.

        Numbering starts at 1, with 0 reserved for an initial backfill. A long-running job deletes
        the increments created by the current run as soon as their state is no longer needed.
        """
        increment_dir = self.folder_of(number)
        spark = self.folder.spark
        if number > 1 and not self.is_finished(number - 1):
            raise FileNotFoundError(
                f"the state in {self.folder_of(number - 1).path} is missing"
            )
        if not increment_dir.exists():
            self._made.add(number)
        if not (increment_dir / _STARTED).exists():
            (increment_dir / _STARTED).write_json(offsets)
        elif self.reached(number) != offsets:
            raise ValueError(
                f"increment {number} was started up to {self.reached(number)}"
            )

        with scratch_scope(spark), ExitStack() as cleanup, side_by_side(
            spark
        ) as submit:
            increment = Increment(number, self, cleanup, submit)
            yield increment
        (increment_dir / _FINISHED).write_json(
            {
                "schemas": increment.schemas,
                "idle_in": increment.idle_in,
                "notes": increment.notes,
            }
        )

        for obsolete_number in self._made - {number, *increment.idle_in.values()}:
            self.folder_of(obsolete_number).discard()
            self._made.remove(obsolete_number)
