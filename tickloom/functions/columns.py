"""Helpers for working with columns and column names."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import chain, count
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, struct

ColumnNames = str | Sequence[str]
ColumnOrName = str | Column


def as_names(names: ColumnNames) -> tuple[str, ...]:
    return (names,) if isinstance(names, str) else tuple(names)


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def make_sort_key(names: Sequence[str]) -> Column:
    """Return a single sort key equivalent to ordering by the columns in `names`."""
    return col(names[0]) if len(names) == 1 else struct(*names)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def all_not_null(names: Iterable[str]) -> Column:
    return all_of(col(name).isNotNull() for name in names)


def flatten_struct(struct_col: str, *fields: str) -> list[Column]:
    """Return the given struct fields as columns named `<struct_col>_<field>`."""
    return [col(struct_col)[field].alias(f"{struct_col}_{field}") for field in fields]


def make_unique_column_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Sanitise `base_name` and make it unique among `existing_names`, ignoring case."""
    stem = re.sub(r"\W", "_", base_name, flags=re.ASCII) or "_"
    used_names = set(map(str.lower, existing_names))
    candidates = chain([stem], (f"{stem}_{suffix}" for suffix in count(2)))
    return next(name for name in candidates if name.lower() not in used_names)
