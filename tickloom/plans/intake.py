"""Ingestion jobs that parse raw feeds into typed tables and report invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    concat,
    count,
    inline,
    lit,
    map_from_entries,
    map_keys,
    struct,
    transform,
    try_element_at,
)

from tickloom.functions.json_text import with_field_kinds
from tickloom.operators.conform import union_all
from tickloom.sources.event_types import EventTypeRegistry, TypedTables
from tickloom.sources.lines import STATUS_OK, parse_price_lines
from tickloom.sources.messages import (
    REJECTED_MESSAGE_SCHEMA,
    accepted,
    decode_messages,
    rejected,
)
from tickloom.sources.tables import (
    BUS_MESSAGES,
    EVENT_FIELDS,
    EVENT_SCHEMAS,
    PRICE_SCHEMA,
    TICKER_LINES,
)
from tickloom.storage.scratch import cached, new_scratch_path
from tickloom.storage.tables import SnapshotTable, write_concurrently

REJECTED_LINE_SCHEMA = "seq BIGINT, file_name STRING, line STRING, status STRING"


def load_ticker_lines(
    spark: SparkSession, lines: str, output: str, view: str = "Price"
) -> DataFrame:
    """Load text lines as Price events, exposed as the temp view `view`; quarantine invalid lines."""
    price_table = SnapshotTable(
        spark, f"{output}/Price", f"{PRICE_SCHEMA}, file_name STRING"
    )
    quarantine_table = SnapshotTable(
        spark, f"{output}/quarantine", REJECTED_LINE_SCHEMA
    )
    with cached(parse_price_lines(TICKER_LINES.read(spark, lines))) as parsed:
        is_valid = col("status") == STATUS_OK
        valid_df, rejected_df = write_concurrently(
            (price_table, parsed.filter(is_valid)),
            (quarantine_table, parsed.filter(~is_valid)),
        )
    valid_df.drop("file_name").createOrReplaceTempView(view)
    results = union_all([valid_df.withColumn("status", lit(STATUS_OK)), rejected_df])
    return results.select("seq", "file_name", "status", "symbol", "price")


def split_feed(spark: SparkSession, messages: str, output: str) -> DataFrame:
    """Deduplicate messages and write each to its event type's table, or to `rejects` with a reason."""
    schemas = {**EVENT_SCHEMAS, "rejects": REJECTED_MESSAGE_SCHEMA}
    tables = [
        SnapshotTable(spark, f"{output}/{name}", schema)
        for name, schema in schemas.items()
    ]
    with cached(
        decode_messages(BUS_MESSAGES.read(spark, messages).distinct())
    ) as decoded:
        splits = [
            *(accepted(decoded, name) for name in EVENT_SCHEMAS),
            rejected(decoded),
        ]
        written = zip(schemas, write_concurrently(*zip(tables, splits)))
    results = union_all(df.withColumn("target", lit(name)) for name, df in written)
    return results.select("seq", "target", "reason", "symbol", "price", "amount")


def split_registered(
    spark: SparkSession, messages: str, fields: str, output: str
) -> DataFrame:
    """Split a stored feed by the event types registered in the `fields` table."""
    registry = EventTypeRegistry.read(spark, fields)
    registry.report_unusable(spark, f"{output}/unusable_fields")
    tables = TypedTables(SnapshotTable, spark, output, registry)
    with cached(tables.decode(BUS_MESSAGES.read(spark, messages))) as decoded:
        write_concurrently(*tables.divide(decoded))
    return tables.read()


def audit_fields(messages: DataFrame, registered_fields: DataFrame) -> DataFrame:
    """Count messages by event type, field and JSON type, including those missing a declared field.

    Messages with the same field layout are pre-aggregated before the join.
    """
    layouts = (
        with_field_kinds(messages.distinct(), "payload", "sent")
        .groupBy("event_type", "sent")
        .agg(
            count("sent").alias("n"),
            F.min("seq").alias("first"),
            F.max("seq").alias("last"),
        )
        # Drop non-object payloads. A filter on `sent` would be pushed down and reparse the JSON.
        .filter(col("n") > 0)
    )
    declared_schemas = registered_fields.groupBy("event_type").agg(
        map_from_entries(collect_set(struct("field_name", "field_type"))).alias(
            "declared"
        )
    )
    missing_fields = transform(
        array_except(map_keys("declared"), "sent.field_name"),
        lambda name: struct(
            name.alias("field_name"), lit("missing").alias("json_kind")
        ),
    )
    return (
        layouts.join(declared_schemas, "event_type")
        .select("*", inline(concat("sent", missing_fields)))
        .withColumn("declared_type", try_element_at("declared", "field_name"))
        .groupBy("event_type", "field_name", "json_kind", "declared_type")
        .agg(
            F.sum("n").alias("messages"),
            F.min("first").alias("first_seq"),
            F.max("last").alias("last_seq"),
        )
    )


def typed_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parse status and parsed values of each ticker line."""
    return load_ticker_lines(
        spark, TICKER_LINES.path_in(data_dir), new_scratch_path(spark, "ticker")
    )


def split_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mixed-feed message's target table, with its values or rejection reason."""
    return split_feed(
        spark, BUS_MESSAGES.path_in(data_dir), new_scratch_path(spark, "typed")
    )


def split_by_registered_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored message's fields, parsed by registered type, or its rejection reason."""
    input_paths = BUS_MESSAGES.path_in(data_dir), EVENT_FIELDS.path_in(data_dir)
    return split_registered(spark, *input_paths, new_scratch_path(spark, "typed"))


def payload_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit producer payloads for missing, mistyped and undeclared fields."""
    return audit_fields(
        BUS_MESSAGES.load(spark, data_dir), EVENT_FIELDS.load(spark, data_dir)
    )
