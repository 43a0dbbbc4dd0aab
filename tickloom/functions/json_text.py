"""Strict JSON parsing with built-in Spark functions.

`from_json` is lenient in two ways that matter for typed events: it coerces between numbers and
strings, and it ignores trailing content after the first value. So before parsing, every string and
number is rewritten as a string with a type marker (`"|text"`, `"12.5|"`), and an unmarked
sentinel is appended, which is parsed only if the input was exactly one JSON value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tickloom.functions.numbers import is_finite

STRING_MARKER = "|"

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"?'
_NUMBER_PATTERN = r"(?<![0-9.])(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}\]])"
_SENTINEL_FIELD = "end"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def _with_parsed_object(
    df: DataFrame, json_col: str, output_col: str, object_type: DataType
) -> DataFrame:
    marked_json = regexp_replace(
        json_col, f"{_STRING_PATTERN}|{_NUMBER_PATTERN}", f'"$2{STRING_MARKER}$1"'
    )
    document = concat(
        lit('{"values":['), marked_json, lit(f',{{"{_SENTINEL_FIELD}":""}}]}}')
    )
    schema = (
        StructType().add("values", ArrayType(object_type)).add("error", StringType())
    )
    values = col(output_col)["values"]
    is_well_formed = (
        col(output_col)["error"].isNull() & get(values, 1)[_SENTINEL_FIELD].isNotNull()
    )
    parsed_df = df.withColumn(
        output_col, from_json(document, schema, _STRICT_JSON_OPTIONS)
    )
    return parsed_df.withColumn(output_col, when(is_well_formed, get(values, 0)))


def with_named_fields(
    df: DataFrame, json_col: str, output_col: str, field_names: Iterable[str]
) -> DataFrame:
    """Add a struct of the given top-level fields, type-marked for use with `get_field_value`.

    The struct is null unless `json_col` is exactly one well-formed JSON object. For duplicate
    keys, the last value is used.
    """
    field_names = list(dict.fromkeys(field_names))
    marked_schema, encoded_schema = (
        StructType(
            [StructField(field, StringType()) for field in (*fields, _SENTINEL_FIELD)]
        )
        for fields in (
            [STRING_MARKER + name for name in field_names],
            map(_encode_field_name, field_names),
        )
    )
    return _with_parsed_object(df, json_col, output_col, marked_schema).withColumn(
        output_col, col(output_col).cast(encoded_schema)
    )


def _encode_field_name(name: str) -> str:
    """Hex-encode a field name, since JSON keys are case-sensitive and Spark field names are not."""
    return "field_" + name.encode().hex()


def get_field_value(fields: Column, name: str, data_type: DataType) -> Column:
    """Extract a field as a string, finite double or 64-bit integer; null on a type mismatch."""
    marked_value = fields[_encode_field_name(name)]
    number_text = substring_index(marked_value, STRING_MARKER, 1)
    match data_type.simpleString():
        case "string":
            return when(
                marked_value.startswith(STRING_MARKER), _strip_marker(marked_value)
            )
        case "double":
            return when(
                is_finite(number_text.try_cast("double")),
                number_text.try_cast("double"),
            )
        case "bigint":
            return number_text.try_cast("bigint")
        case unsupported_type:
            raise TypeError(
                f"field {name!r} is {unsupported_type}, not string, double or bigint"
            )


def with_field_kinds(df: DataFrame, json_col: str, output_col: str) -> DataFrame:
    """Add an array with the `field_name` and `json_kind` of each top-level field.

    The array is null unless `json_col` is exactly one well-formed JSON object. For duplicate
    keys, the last value is used.
    """
    parsed_df = _with_parsed_object(
        df, json_col, output_col, MapType(StringType(), StringType())
    )
    keys = map_keys(output_col)
    entries = map_entries(output_col)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse(keys), entry["key"]) == size(keys) - index

    def describe_field(entry: Column) -> Column:
        name = _strip_marker(entry["key"])
        kind = _infer_json_kind(entry["value"])
        return struct(name.alias("field_name"), kind.alias("json_kind"))

    has_duplicate_keys = size(array_distinct(keys)) < size(keys)
    deduplicated_entries = when(
        has_duplicate_keys, F.filter(entries, is_last_occurrence)
    ).otherwise(entries)
    return parsed_df.withColumn(
        output_col, transform(deduplicated_entries, describe_field)
    )


def _strip_marker(marked_string: Column) -> Column:
    return substr(marked_string, lit(len(STRING_MARKER) + 1))


def _infer_json_kind(marked_value: Column) -> Column:
    return (
        when(marked_value.isNull(), "null")
        .when(marked_value.startswith(STRING_MARKER), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
