"""Decode a mixed feed of JSON messages using the schema declared for each event type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import DataType, StructField, StructType

from tickloom.functions.columns import make_unique_column_name, all_not_null
from tickloom.functions.json_text import get_field_value, with_named_fields
from tickloom.operators.conform import to_struct_type, conform_to_schema
from tickloom.sources.tables import EVENT_SCHEMAS

REJECTED_MESSAGE_SCHEMA = "seq BIGINT, event_type STRING, payload STRING, reason STRING"
# Metadata key for a field's name in the JSON payload, when it differs from the column name.
JSON_NAME_KEY = "json_name"

# Maps each event type to its schema: seq, followed by the payload fields.
EventSchemas = Mapping[str, StructType | str]


def decode_messages(
    messages: DataFrame, schemas: EventSchemas = EVENT_SCHEMAS
) -> DataFrame:
    """Add each message's declared fields or a rejection `reason`, in batch or streaming mode.

    The reason is undeclared_type for an unknown event type, bad_payload if the payload is not a
    single JSON object, and bad_field if a declared field is missing, null or of the wrong type.
    Only rejected messages keep their payload. Cache the result before filtering it more than once.
    """
    columns = _decoded_columns(schemas)
    parsed_df = with_named_fields(
        messages, "payload", "_fields", [name for name, _ in columns]
    )
    values = [
        get_field_value(col("_fields"), *field).alias(name)
        for field, name in columns.items()
    ]
    event_type = col("event_type")
    reason = when(
        event_type.isNull() | ~event_type.isin(list(schemas)), "undeclared_type"
    )
    reason = reason.when(col("_fields").isNull(), "bad_payload")
    for name in schemas:
        reason = reason.when(
            (event_type == name) & ~all_not_null(_columns_for_type(name, schemas)),
            "bad_field",
        )
    return (
        parsed_df.select("*", *values)
        .withColumn("reason", reason)
        .withColumn("payload", when(col("reason").isNotNull(), col("payload")))
        .drop("_fields")
    )


def accepted(
    decoded_df: DataFrame, event_type: str, schemas: EventSchemas = EVENT_SCHEMAS
) -> DataFrame:
    """Return the valid messages of `event_type`, projected to that type's schema."""
    valid_df = decoded_df.filter(
        (col("event_type") == event_type) & col("reason").isNull()
    )
    return valid_df.select(*_columns_for_type(event_type, schemas)).toDF(
        *to_struct_type(schemas[event_type]).names
    )


def rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected messages with their original event type, payload and rejection reason."""
    return conform_to_schema(
        decoded_df.filter(col("reason").isNotNull()), REJECTED_MESSAGE_SCHEMA
    )


def _json_name_and_type(field: StructField) -> tuple[str, DataType]:
    return field.metadata.get(JSON_NAME_KEY, field.name), field.dataType


def _decoded_columns(schemas: EventSchemas) -> dict[tuple[str, DataType], str]:
    """Map each (JSON name, data type) pair to a unique column name, shared across event types."""
    columns = {}
    reserved_names = [*to_struct_type(REJECTED_MESSAGE_SCHEMA).names, "_fields"]
    for schema in schemas.values():
        for field in to_struct_type(schema)[1:]:
            if _json_name_and_type(field) not in columns:
                columns[_json_name_and_type(field)] = make_unique_column_name(
                    field.name, [*reserved_names, *columns.values()]
                )
    return columns


def _columns_for_type(event_type: str, schemas: EventSchemas) -> list[str]:
    columns = _decoded_columns(schemas)
    return [
        "seq",
        *(
            columns[_json_name_and_type(field)]
            for field in to_struct_type(schemas[event_type])[1:]
        ),
    ]
