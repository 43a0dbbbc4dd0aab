"""Publish results to topics and fan them out to subscribers."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    substring,
    to_json,
    when,
)

from tickloom.functions.columns import ColumnNames, as_names
from tickloom.operators.conform import union_all
from tickloom.storage.tables import AppendTable, SnapshotTable

SUBSCRIBER_FOLDER = "subscriber_folder"
TOPIC_FOLDER = "topic_folder"
ENVELOPE_SCHEMA = "seq BIGINT, payload STRING"

MAX_BROADCAST_ROUTE_BYTES = 4 << 20

Output = TypeVar("Output", SnapshotTable, AppendTable)


def topic_table(
    kind: type[Output], spark: SparkSession, path: str, schema: str
) -> Output:
    """Return a results table partitioned by topic."""
    partition_cols = [TOPIC_FOLDER]
    schema = f"topic STRING, {schema}, {TOPIC_FOLDER} STRING"
    return kind(spark, path, schema, partition_by=partition_cols, hidden=partition_cols)


def subscriber_table(
    kind: type[Output], spark: SparkSession, path: str, schema: str
) -> Output:
    """Return a deliveries table partitioned by subscriber, then by topic."""
    partition_cols = [SUBSCRIBER_FOLDER, TOPIC_FOLDER]
    partition_ddl = ", ".join(f"{col_name} STRING" for col_name in partition_cols)
    schema = f"subscriber STRING, topic STRING, {schema}, {partition_ddl}"
    return kind(spark, path, schema, partition_by=partition_cols, hidden=partition_cols)


def folder_label(name: Column) -> Column:
    """Return `name` as a partition value if it is path-safe, else a sanitized prefix and a hash.

    The original name is stored in its own column, so empty, long and non-ASCII names are preserved.
    """
    is_path_safe = name.rlike(r"\A[A-Za-z0-9][A-Za-z0-9_.-]{0,63}\z")
    prefix = substring(regexp_replace(name, "[^A-Za-z0-9]", "_"), 1, 32)
    digest = substring(sha2(name, 256), 1, 16)
    return when(is_path_safe, name).otherwise(concat(prefix, lit("~"), digest))


def with_topic(rows: DataFrame, topic: str) -> DataFrame:
    """Add the topic column and its partition column."""
    return rows.withColumns(
        {"topic": lit(topic), TOPIC_FOLDER: folder_label(lit(topic))}
    )


def with_mapped_topic(
    rows: DataFrame, key_col: str, topics: Mapping[object, str]
) -> DataFrame:
    """Add the topic that `topics` maps each row's `key_col` value to, dropping unmapped rows."""

    def lookup_topic(transform: Callable[[Column], Column]) -> Column:
        cases = [
            when(col(key_col) == key, transform(lit(name)))
            for key, name in topics.items()
        ]
        return coalesce(*cases)

    topic_cols = {
        "topic": lookup_topic(lambda name: name),
        TOPIC_FOLDER: lookup_topic(folder_label),
    }
    return rows.filter(col(key_col).isin(*topics)).withColumns(topic_cols)


def to_envelopes(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Union outputs of any schema as topic, seq and a JSON payload of the remaining fields."""

    def to_envelope(rows: DataFrame) -> DataFrame:
        fields = struct(*[name for name in rows.columns if name != "seq"])
        return rows.select(
            "seq", to_json(fields, {"ignoreNullFields": "false"}).alias("payload")
        )

    return union_all(
        with_topic(to_envelope(rows), topic) for topic, rows in outputs.items()
    )


@dataclass(frozen=True)
class TopicRouter:
    """Routes published topics to their subscribers. Topic names must match exactly."""

    pairs: DataFrame
    wanted_topics: frozenset[str]
    size_in_bytes: int

    @classmethod
    def from_subscriptions(
        cls, subscriptions: DataFrame, topics: Collection[str]
    ) -> TopicRouter:
        """Build a router from a table of `subscriber` and `topic`, deduplicating the pairs."""
        matched_df = subscriptions.filter(col("topic").isin(*topics)).select(
            "subscriber", "topic"
        )
        size_bytes = F.sum(octet_length("subscriber") + octet_length("topic"))
        bytes_by_topic = dict(matched_df.groupBy("topic").agg(size_bytes).collect())
        return cls(
            matched_df.distinct(),
            frozenset(bytes_by_topic),
            sum(bytes_by_topic.values()),
        )

    @classmethod
    def from_listeners(
        cls,
        spark: SparkSession,
        listeners: Mapping[str, ColumnNames],
        topics: Collection[str],
    ) -> TopicRouter:
        """Build a router from a topic-to-listeners map. Raise ValueError for unpublished topics."""
        unknown_topics = sorted(set(listeners) - set(topics))
        if unknown_topics:
            raise ValueError(
                f"no output is named {unknown_topics}; the outputs are {sorted(topics)}"
            )
        routes = [
            {"subscriber": name, "topic": topic}
            for topic, names in listeners.items()
            for name in set(as_names(names))
        ]
        schema = pa.schema({"subscriber": pa.string(), "topic": pa.string()})
        table = pa.Table.from_pylist(routes, schema)
        return cls(spark.createDataFrame(table), frozenset(listeners), table.nbytes)

    def deliveries(self, outputs: Mapping[str, DataFrame]) -> DataFrame:
        """Fan out each result to its topic's subscribers. Unsubscribed outputs are not computed."""
        results_df = union_all(
            with_topic(rows, topic) for topic, rows in outputs.items()
        )
        routes_df = self.pairs.withColumn(
            SUBSCRIBER_FOLDER, folder_label(col("subscriber"))
        )
        # Above the broadcast threshold this is a shuffle join, where AQE splits skewed topics.
        if self.size_in_bytes <= MAX_BROADCAST_ROUTE_BYTES:
            routes_df = broadcast(routes_df)
        return results_df.filter(col("topic").isin(list(self.wanted_topics))).join(
            routes_df, "topic"
        )


def find_unmatched_subscriptions(
    subscriptions: DataFrame, topics: Collection[str]
) -> DataFrame:
    """Return the distinct subscriptions whose topic is null or not published by any rule."""
    return subscriptions.filter(
        col("topic").isNull() | ~col("topic").isin(*topics)
    ).distinct()
