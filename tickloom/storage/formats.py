"""File formats and options that round-trip data without loss."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with its write and read options."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


# Spark would otherwise turn a malformed record into nulls.
_FAILFAST_OPTIONS = {"mode": "FAILFAST"}
_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}

# Nulls are written as empty fields and empty strings as a pair of quotes. By default Spark reads
# both as null, so the reader's nullValue is set to a random sentinel that appears in no file.
CSV = FileFormat(
    "csv",
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    read_options={
        **_CSV_DIALECT,
        **_FAILFAST_OPTIONS,
        "enforceSchema": "false",
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
    },
)
JSON_LINES = FileFormat(
    "json", write_options={"ignoreNullFields": "false"}, read_options=_FAILFAST_OPTIONS
)
PARQUET = FileFormat("parquet")
TEXT = FileFormat("text")

LOSSLESS_FORMATS = (PARQUET, JSON_LINES, CSV)


def infer_file_format(path: str) -> FileFormat:
    """Infer the format from a file or directory extension, defaulting to Parquet."""
    extension = str(path).rstrip("/").rpartition(".")[2]
    return {"csv": CSV, "json": JSON_LINES, "jsonl": JSON_LINES}.get(extension, PARQUET)
