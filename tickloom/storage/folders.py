"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import SparkSession


def safe_folder_name(text: str) -> str:
    """Return `text` as a directory name if it is path-safe, else a name derived from its hash."""
    if re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]{0,63}", text):
        return text
    return "name~" + hashlib.sha256(text.encode()).hexdigest()[:16]


class HadoopPath:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> HadoopPath:
        return HadoopPath(self.spark, self.path.rpartition("/")[0] or ".")

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._hadoop_path)

    def children(self, prefix: str = "") -> list[HadoopPath]:
        """List the entries whose names start with `prefix`, sorted by name."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        names = sorted(entry.getPath().getName() for entry in entries)
        return [self / name for name in names if name.startswith(prefix)]

    def create_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def discard(self) -> None:
        """Recursively delete a directory. Use only on directories the caller created in this run."""
        self._file_system.delete(self._hadoop_path, True)

    def publish_as(self, target: HadoopPath) -> None:
        """Commit this path to `target` with a single rename. Never overwrites an existing target."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.create_folder()
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def write_whole(self, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` on a hidden staging path, then rename it to this path on success."""
        with self.parent.work_folder() as staging_dir:
            write_fn((staging_dir / "draft").path)
            (staging_dir / "draft").publish_as(self)

    def read_json(self) -> dict:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        """Atomically create a small JSON file."""
        temp_path = self.parent / f"_draft-{uuid.uuid4().hex}"
        stream = self._file_system.create(temp_path._hadoop_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_path.publish_as(self)

    def read_or_write_json(self, content: dict) -> dict:
        """Read the JSON file, first creating it with `content` if it does not exist."""
        if not self.exists():
            self.write_json(content)
        return self.read_json()

    @contextmanager
    def work_folder(self) -> Iterator[HadoopPath]:
        """Yield a temporary subdirectory path, hidden from Spark readers and deleted on exit."""
        temp_dir = self / f"_work-{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            temp_dir.discard()
