"""Table types for job output: full snapshots, incremental appends and partition-level upserts.

Writes are staged in a hidden directory and committed by rename, so readers never see a partial
write and an interrupted job can safely be rerun. Data from earlier runs is never deleted.
`hidden` columns are only used to name partition directories and are dropped on read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.operators.conform import conform_to_schema, empty_dataframe
from tickloom.session import side_by_side
from tickloom.storage.folders import HadoopPath
from tickloom.storage.formats import PARQUET, FileFormat

CURRENT = "current"
EARLIER = "_earlier"
VERSION_PREFIX = "version-"
INCREMENT_COLUMN = "increment"
PARTITION_COLUMN = "part"

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class VersionedDirectory:
    """A directory with the latest version in `current` and older versions in a hidden archive."""

    spark: SparkSession
    path: str

    def current(self) -> HadoopPath | None:
        """Return the latest version, even after a crash between renames; None if never written."""
        root_dir = HadoopPath(self.spark, self.path)
        if (root_dir / CURRENT).exists():
            return root_dir / CURRENT
        archived_versions = (root_dir / EARLIER).children(VERSION_PREFIX)
        return archived_versions[-1] if archived_versions else None

    def add(self, write_fn: Callable[[str], None]) -> HadoopPath:
        """Call `write_fn` with a staging path and publish its output as the current version."""
        root_dir = HadoopPath(self.spark, self.path)
        current_dir = root_dir / CURRENT
        with root_dir.work_folder() as work_dir:
            write_fn((work_dir / "draft").path)
            if current_dir.exists():
                _archive_version(current_dir, root_dir / EARLIER)
            (work_dir / "draft").publish_as(current_dir)
        return current_dir


@dataclass(frozen=True)
class SnapshotTable(VersionedDirectory):
    """A table where each write is a full snapshot and reads return the latest one."""

    schema: StructType | str
    partition_by: Sequence[str] = ()
    hidden: Sequence[str] = ()
    file_format: FileFormat = PARQUET

    def read(self) -> DataFrame:
        if current_dir := self.current():
            return self._load(current_dir)
        return empty_dataframe(self.spark, self.schema).drop(*self.hidden)

    def write(self, df: DataFrame) -> DataFrame:
        """Publish `df` as the next version and return it read back from storage."""
        writer = conform_to_schema(df, self.schema).write.partitionBy(
            *self.partition_by
        )
        writer = writer.format(self.file_format.name).options(
            **self.file_format.write_options
        )
        return self._load(self.add(writer.save))

    def _load(self, version_dir: HadoopPath) -> DataFrame:
        reader = self.spark.read.schema(self.schema).options(
            **self.file_format.read_options
        )
        return reader.load(version_dir.path, self.file_format.name).drop(*self.hidden)


def write_concurrently(*writes: tuple[SnapshotTable, DataFrame]) -> list[DataFrame]:
    """Write several tables concurrently and return each one read back from storage."""
    with side_by_side(writes[0][0].spark) as submit:
        for table, df in writes:
            submit(table.write, df)
    return [table.read() for table, _ in writes]


@dataclass(frozen=True)
class AppendTable:
    """An append-only partitioned Parquet table that commits each increment exactly once.

    The increment number is the innermost partition, so any Parquet reader can read the table.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: Sequence[str] = ()
    hidden: Sequence[str] = ()

    def read(self) -> DataFrame:
        return self.read_increments().drop(INCREMENT_COLUMN, *self.hidden)

    def read_increments(self) -> DataFrame:
        """Read the table, including the number of the increment that appended each row."""
        schema_ddl = (
            self.schema if isinstance(self.schema, str) else self.schema.toDDL()
        )
        schema = f"{schema_ddl}, {INCREMENT_COLUMN} BIGINT"
        if not HadoopPath(self.spark, self.path).exists():
            return empty_dataframe(self.spark, schema)
        return conform_to_schema(
            self.spark.read.schema(schema).parquet(self.path), schema
        )

    def folder_of(self, number: int) -> str:
        """Return the directory of increment `number`. Only valid for unpartitioned tables."""
        return f"{self.path}/{INCREMENT_COLUMN}={number}"

    def append(self, df: DataFrame, number: int) -> None:
        """Append `df` as increment `number`, skipping partitions that already contain it."""
        table_dir = HadoopPath(self.spark, self.path)
        with table_dir.work_folder() as work_dir:
            staging_dir = work_dir / "rows"
            conform_to_schema(df, self.schema).write.partitionBy(
                *self.partition_by
            ).parquet(staging_dir.path)
            for staged_dir, partition_dir in _iter_partition_paths(
                staging_dir, table_dir, self.partition_by
            ):
                target_dir = partition_dir / f"{INCREMENT_COLUMN}={number}"
                if not target_dir.exists():
                    staged_dir.publish_as(target_dir)


@dataclass(frozen=True)
class UpsertTable:
    """A Parquet table where an upsert rewrites only the affected partitions.

    `part` is the partition expression: a low-cardinality integer derived only from the row's key.
    """

    spark: SparkSession
    path: str
    schema: str
    part: Column
    # Partitions written by this run. These are deleted when replaced; older ones are archived.
    _made: set[str] = field(default_factory=set)

    def read(self) -> DataFrame:
        return self._load(
            HadoopPath(self.spark, self.path).children(f"{PARTITION_COLUMN}=")
        )

    def upsert(
        self, changes_df: DataFrame, merge: MergeFunction, staging_dir: HadoopPath
    ) -> None:
        """Overwrite the affected partitions with `merge(existing_df, changes_df)`.

        All new partitions are staged before any is published. A retry with the same `staging_dir`
        only publishes the remaining ones, so the changes are applied exactly once.
        """
        table_dir = HadoopPath(self.spark, self.path)
        if not staging_dir.exists():
            partition_values = changes_df.select(self.part).distinct().collect()
            affected = {f"{PARTITION_COLUMN}={value}" for (value,) in partition_values}
            existing_df = self._load(
                [
                    child
                    for child in table_dir.children(PARTITION_COLUMN)
                    if child.name in affected
                ]
            )
            merged_df = conform_to_schema(
                merge(existing_df, changes_df), self.schema
            ).withColumn(PARTITION_COLUMN, self.part)
            staging_dir.write_whole(
                merged_df.hint("rebalance", PARTITION_COLUMN)
                .write.partitionBy(PARTITION_COLUMN)
                .parquet
            )
        for staged_dir in staging_dir.children(f"{PARTITION_COLUMN}="):
            target_dir = table_dir / staged_dir.name
            if staged_dir.name in self._made:
                target_dir.discard()
            elif target_dir.exists():
                _archive_version(target_dir, table_dir / EARLIER / staged_dir.name)
            staged_dir.publish_as(target_dir)
            self._made.add(staged_dir.name)

    def _load(self, partitions: Sequence[HadoopPath]) -> DataFrame:
        if not partitions:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[partition.path for partition in partitions]
        )


def _archive_version(version_dir: HadoopPath, archive_dir: HadoopPath) -> None:
    """Move a superseded version into the archive under the next version number."""
    archived_versions = archive_dir.children(VERSION_PREFIX)
    next_version = (
        int(archived_versions[-1].name.removeprefix(VERSION_PREFIX)) + 1
        if archived_versions
        else 1
    )
    version_dir.publish_as(archive_dir / f"{VERSION_PREFIX}{next_version:09d}")


def _iter_partition_paths(
    staging_dir: HadoopPath, table_dir: HadoopPath, partition_cols: Sequence[str]
) -> Iterator[tuple[HadoopPath, HadoopPath]]:
    """Yield each staged leaf partition directory with its destination in the table."""
    if not partition_cols:
        yield staging_dir, table_dir
        return
    for child in staging_dir.children(f"{partition_cols[0]}="):
        yield from _iter_partition_paths(
            child, table_dir / child.name, partition_cols[1:]
        )
