"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.tables import PRICE_TICKS, Table

ARROW_TYPES = {
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a flat DDL schema, filling missing trailing fields with null."""
    fields = {
        name: ARROW_TYPES[sql_type]
        for name, sql_type in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_rows(data_dir: Path, table: Table, rows: Iterable[tuple]) -> str:
    """Write rows to a new Parquet file in the table's directory and return the directory path."""
    table_dir = Path(table.path_in(str(data_dir)))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table.schema, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )
    return str(table_dir)


def make_tick_series(
    prices: Iterable[float | None], symbol: str = "A", start: int = 1
) -> list[tuple]:
    """Build ticks for one symbol with consecutive seq values."""
    return [(seq, symbol, price) for seq, price in enumerate(prices, start)]


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*[column.to_pylist() for column in table.columns]))


def group_rows_by_key(rows: Iterable[tuple]) -> dict[object, list[tuple]]:
    """Deduplicate and sort (order, key, ...) rows by their order field, then group them by key."""
    groups = defaultdict(list)
    for _, row in sorted({row[0]: row for row in rows}.items()):
        groups[row[1]].append(row)
    return groups


def read_ticks_by_symbol(data_dir: str) -> dict[str | None, list[tuple]]:
    return group_rows_by_key(to_tuples(pq.read_table(PRICE_TICKS.path_in(data_dir))))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def _sort_key(value: object) -> object:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return 3, [_sort_key(item) for item in value]
    return (0, 0) if value is None else (1, 0) if value != value else (2, value)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float) and math.isfinite(left):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-13)
    return _sort_key(left) == _sort_key(right)


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order. NaN equals NaN, and doubles use a small tolerance."""
    actual = sorted(
        to_tuples(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected = sorted(expected, key=_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} is not {want}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert expected.num_rows, "the tables do not exercise this query"
    assert_rows(result, to_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
