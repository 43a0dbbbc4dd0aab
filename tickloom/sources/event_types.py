"""User-defined event types, registered as (event type, field name, field type) rows."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tickloom.functions.columns import make_unique_column_name
from tickloom.operators.conform import to_struct_type, empty_dataframe, union_all
from tickloom.sources.messages import (
    JSON_NAME_KEY,
    REJECTED_MESSAGE_SCHEMA,
    accepted,
    decode_messages,
    rejected,
)
from tickloom.sources.tables import EVENT_FIELDS
from tickloom.storage.folders import safe_folder_name
from tickloom.storage.tables import AppendTable, SnapshotTable

FIELD_TYPES = {"string": StringType(), "double": DoubleType(), "long": LongType()}
FIELD_VALUES_SCHEMA = (
    "seq BIGINT, event_type STRING, field_name STRING, reason STRING, "
    "string_value STRING, double_value DOUBLE, long_value BIGINT"
)
# Capped because every field becomes a column in the query plan.
MAX_FIELDS = 10_000


@dataclass(frozen=True)
class EventTypeRegistry:
    """Schemas of valid event types, plus fields whose unsupported type invalidates their event type."""

    schemas: Mapping[str, StructType]
    unusable: list[tuple[str, str, str]]

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, max_fields: int = MAX_FIELDS
    ) -> EventTypeRegistry:
        rows = EVENT_FIELDS.read(spark, path).distinct().take(max_fields + 1)
        if len(rows) > max_fields:
            raise ValueError(f"at most {max_fields} fields can be registered")
        return cls.of(map(tuple, rows))

    @classmethod
    def of(cls, fields: Iterable[tuple[str, str, str]]) -> EventTypeRegistry:
        """Build a registry, renaming columns whose field names are unsafe or collide ignoring case."""
        fields = sorted(fields)
        unsupported_fields = [field for field in fields if field[2] not in FIELD_TYPES]
        rejected_types = {event_type for event_type, _, _ in unsupported_fields}
        schemas = defaultdict(lambda: StructType().add("seq", LongType()))
        for event_type, field_name, field_type in fields:
            if event_type not in rejected_types:
                col_name = make_unique_column_name(
                    field_name, schemas[event_type].names
                )
                schemas[event_type].add(
                    col_name,
                    FIELD_TYPES[field_type],
                    metadata={JSON_NAME_KEY: field_name},
                )
        return cls(dict(schemas), unsupported_fields)

    def report_unusable(self, spark: SparkSession, path: str) -> None:
        schema = pa.schema(
            dict.fromkeys(to_struct_type(EVENT_FIELDS.schema).names, pa.string())
        )
        arrow_table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in self.unusable], schema
        )
        SnapshotTable(spark, path, EVENT_FIELDS.schema).write(
            spark.createDataFrame(arrow_table)
        )


@dataclass(frozen=True)
class TypedTables:
    """One table per event type under `output`/types, plus a table for rejected messages."""

    kind: type[SnapshotTable] | type[AppendTable]
    spark: SparkSession
    output: str
    types: EventTypeRegistry

    @cached_property
    def _tables(self) -> dict[str, SnapshotTable | AppendTable]:
        return {
            name: self.kind(
                self.spark, f"{self.output}/types/{safe_folder_name(name)}", schema
            )
            for name, schema in self.types.schemas.items()
        }

    @cached_property
    def _rejects(self) -> SnapshotTable | AppendTable:
        return self.kind(self.spark, f"{self.output}/rejects", REJECTED_MESSAGE_SCHEMA)

    def decode(self, messages: DataFrame) -> DataFrame:
        return decode_messages(messages.distinct(), self.types.schemas)

    def divide(
        self, decoded_df: DataFrame
    ) -> list[tuple[SnapshotTable | AppendTable, DataFrame]]:
        """Split decoded messages into (target table, DataFrame) pairs."""
        schemas = self.types.schemas
        typed_outputs = [
            (table, accepted(decoded_df, name, schemas))
            for name, table in self._tables.items()
        ]
        return [*typed_outputs, (self._rejects, rejected(decoded_df))]

    def read(self) -> DataFrame:
        """Return one row per field of each accepted message, and one row per rejected message."""
        dfs = [
            empty_dataframe(self.spark, FIELD_VALUES_SCHEMA),
            self._rejects.read().drop("payload"),
        ]
        for name, table in self._tables.items():
            field_values = inline(array(*map(_field_value, table.schema[1:])))
            dfs.append(
                table.read()
                .select("seq", field_values)
                .withColumn("event_type", lit(name))
            )
        return union_all(dfs)


def _field_value(field: StructField) -> Column:
    columns = [lit(field.metadata[JSON_NAME_KEY]).alias("field_name")]
    for type_name, data_type in FIELD_TYPES.items():
        value = (
            col(field.name)
            if field.dataType == data_type
            else lit(None).cast(data_type)
        )
        columns.append(value.alias(f"{type_name}_value"))
    return struct(*columns)
