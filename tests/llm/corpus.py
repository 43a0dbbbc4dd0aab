"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame, to_tuples
from tickloom.llm.tables import DOCUMENTS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id size digest key bucket block draw rank spans score weight offset length start host rule "
    "fingerprint vector cell copies turns"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with internal column names."""
    return with_conflicting_columns(frame(spark, DOCUMENTS.schema, rows))


def read_documents(data_dir: str) -> list[tuple]:
    return to_tuples(pq.read_table(DOCUMENTS.path_in(data_dir)))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(
    rng: Random, count: int, syllables: str = "ta ko ri men sul va no pe"
) -> list[str]:
    choices = syllables.split()
    return ["".join(rng.choices(choices, k=rng.randint(2, 4))) for _ in range(count)]


def mutate_words(rng: Random, words: list[str], num_edits: int) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return words


def compute_expected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each id to the smallest id in its connected component and its own degree."""
    components = {node: {node} for node in ids}
    degrees = dict.fromkeys(components, 0)
    for left, right in edges:
        degrees[left] += 1
        degrees[right] += 1
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: (min(components[node]), degrees[node]) for node in components}
