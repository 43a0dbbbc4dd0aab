"""Conform DataFrames to a declared event schema."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

# Maps each type to the wider types it can be cast to losslessly.
SAFE_UPCASTS = {
    "tinyint": {"smallint", "int", "bigint", "float", "double"},
    "smallint": {"int", "bigint", "float", "double"},
    "int": {"bigint", "double"},
    "float": {"double"},
}


def to_struct_type(schema: StructType | str) -> StructType:
    return _parse_ddl(schema) if isinstance(schema, str) else schema


@cache
def _parse_ddl(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select the schema's fields in order, upcasting numeric types where needed.

    Raises ValueError for a missing field and TypeError for an unsafe cast, before any data is read.
    """
    source_types = dict(df.dtypes)
    columns = []
    for field in to_struct_type(schema):
        if field.name not in source_types:
            raise ValueError(
                f"the declared field {field.name!r} is missing from {list(source_types)}"
            )
        source_type = source_types[field.name]
        target_type = field.dataType.simpleString()
        if source_type == target_type:
            columns.append(field.name)
        elif source_type == "void" or target_type in SAFE_UPCASTS.get(source_type, ()):
            columns.append(col(field.name).cast(field.dataType))
        else:
            raise TypeError(
                f"field {field.name!r} is {source_type}, which does not widen to {target_type}"
            )
    return df.select(*columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in to_struct_type(schema)
    ]
    return spark.range(0).select(*columns).limit(0)
