"""A restartable Structured Streaming job with input streams, a step function and a result table."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, percentile_approx, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.functions.columns import ColumnOrName
from tickloom.operators.conform import empty_dataframe, union_all
from tickloom.sources.tables import Table
from tickloom.storage.folders import HadoopPath
from tickloom.storage.scratch import (
    cached,
    new_scratch_path,
    scratch_scope,
    materialize,
)
from tickloom.storage.tables import AppendTable
from tickloom.streaming.arrivals import (
    LOG_ENTRY_SCHEMA,
    INPUT,
    IS_LATE,
    IS_REPEAT,
    KEY,
    ArrivalLog,
    IncrementSpan,
    write_log_entries,
)
from tickloom.streaming.increments import (
    Increment,
    Progress,
    InputOffsets,
    StepFunction,
)

# A micro-batch with more rows than this is split by seq range into several increments.
MAX_INCREMENT_ROWS_KEY = "spark.tickloom.maxIncrementRows"
DEFAULT_MAX_INCREMENT_ROWS = 1_000_000_000
# If true, rows that arrive out of order for their key are quarantined instead of failing the job.
QUARANTINE_LATE_ROWS_KEY = "spark.tickloom.setLateRowsAside"

_DEFERRED_ROWS_NAME = "held-back"


class ResultTable(Protocol):
    def read(self) -> DataFrame: ...


@dataclass(frozen=True)
class StreamJob:
    """Calls `step(increment, **inputs)` with the new rows of each increment.

    The checkpoint and state are stored under `output`, so rerunning the job resumes it.

    A micro-batch reads all new files, whose rows may be in any order. Rows above the watermark (the
    seq that every input has reached) are deferred until the other inputs catch up. Ties on seq are
    broken by the order in which the inputs are listed.

    A drain flushes the deferred rows in one extra increment. Set `unthrottled` only if no input has
    a per-trigger limit; the drain can then identify its final micro-batch and flush them with it.

    Previously ingested rows are diverted to `redelivered/<input>`, unless `drop_repeats` is off.
    Rows may arrive out of order across keys. If a row arrives after a later row with the same
    `order_key`, the job fails, because results that should have included it are already published.
    A job without an `order_key` accepts rows in any order.
    """

    inputs: Mapping[str, DataFrame]
    output: str
    step: StepFunction
    results: ResultTable | None
    order_key: ColumnOrName | None = "symbol"
    drop_repeats: bool = True
    unthrottled: bool = False

    def drain(
        self, up_to_seq: float = math.inf, more_to_come: bool = False
    ) -> DataFrame | None:
        """Process all available input, wait for the writes to finish, and return all results.

        Rows above `up_to_seq` are deferred to a later run. With `more_to_come`, so are rows that
        are ahead of another input; otherwise the inputs are treated as complete.
        """
        writer = self._writer(
            up_to_seq, new_batch_is_last=self.unthrottled and not more_to_come
        )
        writer.trigger(availableNow=True).start().awaitTermination()
        last_offsets = self._progress.reached(self._progress.next_number() - 1)
        if not more_to_come and last_offsets.get("held_from") is not None:
            watermark = min(up_to_seq, max(last_offsets["heads"].values()))
            if watermark >= last_offsets["held_from"]:
                self._take_in(None, {**last_offsets, "pieces": [], "limit": watermark})
        return self.results and self.results.read()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that checks for new input every `interval`."""
        return self._writer(math.inf).trigger(processingTime=interval).start()

    @cached_property
    def _feed(self) -> DataFrame:
        return union_all(
            df.withColumn(INPUT, lit(input_index))
            for input_index, df in enumerate(self.inputs.values())
        )

    def _with_key(self, df: DataFrame) -> DataFrame:
        """Add the key hash for the arrival log. In `_feed`, it would be computed on every scan."""
        key = lit(0) if self.order_key is None else self.order_key
        return df.withColumn(KEY, xxhash64(key))

    @cached_property
    def _progress(self) -> Progress:
        return Progress(self._feed.sparkSession, self.output)

    def _writer(
        self, up_to_seq: float, new_batch_is_last: bool = False
    ) -> DataStreamWriter:
        interrupted_plan = self._progress.reached(self._progress.next_number())
        # Spark replays an interrupted micro-batch, but not a drain's final flush, so retry it here.
        if interrupted_plan and not interrupted_plan["pieces"]:
            self._take_in(None, interrupted_plan)
        checkpoint_dir = self._progress.folder / "stream"
        writer = self._feed.writeStream.option(
            "checkpointLocation", checkpoint_dir.path
        )
        # A micro-batch started by an earlier run replays its original files, so it may not be last.
        started_batch_ids = {
            entry.name for entry in (checkpoint_dir / "offsets").children()
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._process(
                batch_df,
                batch_id,
                up_to_seq,
                new_batch_is_last and str(batch_id) not in started_batch_ids,
            )

        return writer.foreachBatch(process_batch)

    def _process(
        self, batch_df: DataFrame, batch_id: int, up_to_seq: float, is_last: bool
    ) -> None:
        last_started = self._progress.latest() or 0
        plan = self._progress.reached(last_started)
        staging_dir = None
        # Without caching, reading any one input would scan the files of all inputs.
        cache_context = cached(batch_df) if len(self.inputs) > 1 else nullcontext()
        with cache_context, self._progress.folder.work_folder() as work_dir:
            if plan.get("batch") == batch_id:
                seq_ranges = plan["pieces"][self._progress.is_finished(last_started) :]
            else:
                all_rows_ready = len(self.inputs) == 1 and up_to_seq == math.inf
                if (
                    self.drop_repeats
                    and all_rows_ready
                    and plan.get("held_from") is None
                ):
                    staging_dir = work_dir / "arrivals"
                input_stats = self._measure(batch_df, staging_dir)
                max_seq_by_input = plan.get("heads", {})
                plan = {
                    "batch": batch_id,
                    **self._plan(
                        batch_df, input_stats, max_seq_by_input, up_to_seq, is_last
                    ),
                }
                seq_ranges = plan["pieces"]
            with scratch_scope(batch_df.sparkSession):
                df = batch_df
                if len(seq_ranges) > 1:
                    df, staging_dir = (
                        materialize(batch_df.repartitionByRange("seq")),
                        None,
                    )
                for i, seq_range in enumerate(seq_ranges):
                    range_df = df.filter(col("seq").between(*seq_range))
                    self._take_in(
                        range_df, {**plan, "pieces": seq_ranges[i:]}, staging_dir
                    )

    def _measure(
        self, batch_df: DataFrame, staging_dir: HadoopPath | None
    ) -> list[tuple]:
        """Return (input index, min seq, max seq, row count) for each non-empty input.

        With a `staging_dir` (single-input jobs only), the same scan writes log entries there.
        """
        metrics = (
            F.min("seq").alias("low"),
            F.max("seq").alias("high"),
            count("*").alias("rows"),
        )
        if staging_dir is None:
            return batch_df.groupBy(INPUT).agg(*metrics).collect()
        arrival_log = self._log_before(
            batch_df.sparkSession, self._progress.next_number()
        )
        observation = Observation()
        new_df = batch_df.observe(observation, *metrics).filter(arrival_log.is_ahead)
        write_log_entries(self._with_key(new_df), staging_dir)
        stats = observation.get
        return (
            [(0, stats["low"], stats["high"], stats["rows"])] if stats["rows"] else []
        )

    def _plan(
        self,
        batch_df: DataFrame,
        input_stats: list,
        max_seq_by_input: dict[str, int],
        up_to_seq: float,
        is_last: bool,
    ) -> InputOffsets:
        """Compute each input's max seq (`heads`), the watermark (`limit`) and seq ranges (`pieces`)."""
        if not input_stats:
            return {"pieces": []}
        input_indexes, min_seqs, max_seqs, row_counts = zip(*input_stats)
        for input_index, max_seq in zip(input_indexes, max_seqs):
            name = list(self.inputs)[input_index]
            max_seq_by_input = {
                **max_seq_by_input,
                name: max(max_seq, max_seq_by_input.get(name, max_seq)),
            }
        input_offsets = [max_seq_by_input.get(name, -math.inf) for name in self.inputs]
        watermark = min(
            up_to_seq, max(input_offsets) if is_last else min(input_offsets)
        )

        max_rows = int(
            batch_df.sparkSession.conf.get(
                MAX_INCREMENT_ROWS_KEY, str(DEFAULT_MAX_INCREMENT_ROWS)
            )
        )
        num_ranges, split_points = math.ceil(sum(row_counts) / max_rows), []
        if num_ranges > 1:
            quantiles = [i / num_ranges for i in range(1, num_ranges)]
            (split_points,) = batch_df.agg(percentile_approx("seq", quantiles)).first()
        ends = sorted(
            {
                max(max_seq_by_input.values()),
                *(seq for seq in split_points if seq < watermark),
            }
        )
        starts = [min(min_seqs), *(end + 1 for end in ends)]
        return {
            "heads": max_seq_by_input,
            "limit": watermark,
            "pieces": list(map(list, zip(starts, ends))),
        }

    def _take_in(
        self,
        df: DataFrame | None,
        plan: InputOffsets,
        staging_dir: HadoopPath | None = None,
    ) -> None:
        """Run one increment on the plan's first seq range, if any, plus the deferred rows."""
        spark = self._feed.sparkSession
        number = self._progress.next_number()
        deferred_from = self._progress.reached(number - 1).get("held_from")
        max_seq = max(plan["heads"].values())
        start_seq, end_seq = (
            plan["pieces"][0] if plan["pieces"] else (deferred_from, max_seq)
        )
        start_seq = (
            start_seq if deferred_from is None else min(start_seq, deferred_from)
        )
        cutoff_seq = max(start_seq - 1, min(end_seq, plan["limit"]))

        offsets = {
            **plan,
            "held_from": cutoff_seq + 1 if cutoff_seq < max_seq else None,
        }
        with self._progress.increment(number, offsets) as increment:
            df = self._with_key(
                empty_dataframe(spark, self._feed.schema) if df is None else df
            )
            if deferred_from is not None:
                df = increment.with_carried(_DEFERRED_ROWS_NAME, df)
            if offsets["held_from"] is not None:
                increment.carry(_DEFERRED_ROWS_NAME, df.filter(col("seq") > cutoff_seq))
                df = df.filter(col("seq") <= cutoff_seq)
            if self.drop_repeats:
                df = self._log_new_rows(
                    increment, df, start_seq, cutoff_seq, staging_dir
                )
            self.step(increment, **self._by_input(df))

    def _log_before(self, spark: SparkSession, number: int) -> ArrivalLog:
        log_table = AppendTable(
            spark, (self._progress.folder / "arrivals").path, LOG_ENTRY_SCHEMA
        )
        spans = self._progress.notes(number - 1).get("spans", ())
        return ArrivalLog(log_table, [IncrementSpan(*span) for span in spans])

    def _log_new_rows(
        self,
        increment: Increment,
        df: DataFrame,
        min_seq: int,
        max_seq: int,
        staging_dir: HadoopPath | None,
    ) -> DataFrame:
        """Deduplicate `df` against the arrival log, then log and return the new rows.

        `df` covers `min_seq` to `max_seq`. If given, `staging_dir` already contains the entries for
        rows above the log's high-water mark.
        """
        arrival_log = self._log_before(df.sparkSession, increment.number)
        if arrival_log.spans and min_seq <= arrival_log.highest_seq:
            overlap_df = arrival_log.with_repeats_marked(
                df.filter(~arrival_log.is_ahead)
            )
            self._set_aside(increment, "redelivered", overlap_df.filter(IS_REPEAT))
            overlap_df = overlap_df.filter(~col(IS_REPEAT)).drop(IS_REPEAT)
            # Duplicates must not widen the seq range used to prune later lookups.
            (min_seq,) = overlap_df.agg(F.min("seq")).first()
            if min_seq is None:
                min_seq = arrival_log.highest_seq + 1
            elif self.order_key is not None:
                overlap_df = self._in_time(
                    increment, arrival_log.with_lateness_marked(overlap_df, min_seq)
                )
            df = df.filter(arrival_log.is_ahead).unionByName(overlap_df)
            if staging_dir is not None and min_seq <= arrival_log.highest_seq:
                write_log_entries(overlap_df, staging_dir)
        if staging_dir is None:
            increment.append(arrival_log.table, df)
        else:
            staging_dir.publish_as(
                HadoopPath(
                    staging_dir.spark, arrival_log.table.folder_of(increment.number)
                )
            )
        if min_seq <= max_seq:
            arrival_log = arrival_log.extended(increment.number, min_seq, max_seq)
        increment.notes["spans"] = arrival_log.spans
        return df

    def _in_time(self, increment: Increment, df: DataFrame) -> DataFrame:
        if late_row := df.filter(IS_LATE).first():
            if df.sparkSession.conf.get(QUARANTINE_LATE_ROWS_KEY, "false") != "true":
                raise ValueError(
                    f"seq {late_row.seq} of {list(self.inputs)[late_row[INPUT]]} arrived after later "
                    f"rows of its key; start a new output, or set {QUARANTINE_LATE_ROWS_KEY}"
                )
            self._set_aside(increment, "out_of_order", df.filter(IS_LATE))
        return df.filter(~col(IS_LATE)).drop(IS_LATE)

    def _by_input(self, df: DataFrame) -> dict[str, DataFrame]:
        return {
            name: df.filter(col(INPUT) == input_index).select(*stream.columns)
            for input_index, (name, stream) in enumerate(self.inputs.items())
        }

    def _set_aside(
        self, increment: Increment, quarantine_dir: str, df: DataFrame
    ) -> None:
        for name, input_df in self._by_input(df).items():
            table = AppendTable(
                input_df.sparkSession,
                f"{self.output}/{quarantine_dir}/{name}",
                input_df.schema,
            )
            increment.append(table, input_df)


def drain_stored(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[..., StreamJob],
    *tables: Table,
    **settings,
) -> DataFrame:
    """Stream `tables` directly from `data_dir` through a new job and return its drained results.

    The job is built with `job_factory(spark, *paths, output=<scratch path>, **settings)`.
    """
    paths = [table.path_in(data_dir) for table in tables]
    return job_factory(
        spark, *paths, output=new_scratch_path(spark, "stream"), **settings
    ).drain()
