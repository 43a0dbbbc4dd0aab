"""A per-job log of ingested events, used to distinguish duplicates from late arrivals.

Each increment adds one directory and records its seq range. Rows above all recorded ranges need no
lookup; for the rest, only the increments whose ranges contain them are read.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from tickloom.operators.conform import conform_to_schema, empty_dataframe
from tickloom.storage.folders import HadoopPath
from tickloom.storage.scratch import materialize
from tickloom.storage.tables import AppendTable

# Columns for the index of a row's input stream and the hash of its ordering key.
INPUT, KEY = "_input", "_key"
LOG_ENTRY_SCHEMA = f"{INPUT} INT, seq BIGINT, {KEY} BIGINT"
IS_REPEAT, IS_LATE = "_is_repeat", "_is_late"
MAX_SPANS = 256


def write_log_entries(df: DataFrame, staging_dir: HadoopPath) -> None:
    """Append log entries for `df` to a staging directory that is published to the log later."""
    conform_to_schema(df, LOG_ENTRY_SCHEMA).write.mode("append").parquet(
        staging_dir.path
    )


class IncrementSpan(NamedTuple):
    """Inclusive bounds, `low` to `high`, on the seq ingested by increments `first` to `last`."""

    first: int
    last: int
    low: int
    high: int

    def joined(self, next_span: IncrementSpan) -> IncrementSpan:
        return IncrementSpan(
            self.first,
            next_span.last,
            min(self.low, next_span.low),
            max(self.high, next_span.high),
        )


@dataclass(frozen=True)
class ArrivalLog:
    table: AppendTable
    spans: Sequence[IncrementSpan]

    def extended(self, number: int, min_seq: int, max_seq: int) -> ArrivalLog:
        """Return the log with one more increment, merging adjacent spans to stay within `MAX_SPANS`."""
        spans = [*self.spans, IncrementSpan(number, number, min_seq, max_seq)]
        if len(spans) > MAX_SPANS:
            index = min(
                range(MAX_SPANS), key=lambda i: spans[i + 1].last - spans[i].first
            )
            spans[index : index + 2] = [spans[index].joined(spans[index + 1])]
        return replace(self, spans=spans)

    @property
    def highest_seq(self) -> int | None:
        return max((span.high for span in self.spans), default=None)

    @property
    def is_ahead(self) -> Column:
        """Predicate for rows whose seq is above the log's high-water mark."""
        return col("seq") > self.highest_seq if self.spans else col("seq").isNotNull()

    def with_repeats_marked(self, df: DataFrame) -> DataFrame:
        """Add an `IS_REPEAT` column that flags rows that were already ingested."""
        overlap_exprs = [
            expr(f"any(seq BETWEEN {span.low} AND {span.high})") for span in self.spans
        ]
        matching_spans = [
            span
            for span, overlaps in zip(self.spans, df.agg(*overlap_exprs).first())
            if overlaps
        ]
        seen_df = self._read(matching_spans).join(df, [INPUT, "seq"], "left_semi")
        seen_df = seen_df.select(INPUT, "seq", lit(True).alias(IS_REPEAT)).distinct()
        return materialize(
            df.join(seen_df, [INPUT, "seq"], "left").fillna(False, IS_REPEAT)
        )

    def with_lateness_marked(self, new_df: DataFrame, min_seq: int) -> DataFrame:
        """Add an `IS_LATE` column that flags rows whose key already has a later event in the log.

        All rows of `new_df` must have a seq of at least `min_seq`.
        """
        position = struct("seq", INPUT)
        recent_df = self._read([span for span in self.spans if span.high >= min_seq])
        latest_df = (
            recent_df.filter(col("seq") >= min_seq)
            .groupBy(KEY)
            .agg(F.max(position).alias("_newest"))
        )
        is_late = (position < col("_newest")).eqNullSafe(True).alias(IS_LATE)
        return materialize(
            new_df.join(latest_df, KEY, "left").select(*new_df.columns, is_late)
        )

    def _read(self, spans: Sequence[IncrementSpan]) -> DataFrame:
        increment_numbers = [
            number for span in spans for number in range(span.first, span.last + 1)
        ]
        if not increment_numbers:
            return empty_dataframe(self.table.spark, LOG_ENTRY_SCHEMA)
        return self.table.spark.read.schema(LOG_ENTRY_SCHEMA).parquet(
            *map(self.table.folder_of, increment_numbers)
        )
