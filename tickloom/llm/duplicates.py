"""Shared steps of the similarity joins: collapse exact duplicates, then group linked items.

No step materializes a row per pair. For each item, a task reports the number of `links` it found
and one `mate` from the same connected component. This preserves link counts and connectivity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tickloom.operators.components import connected_components, merge_labels
from tickloom.storage.scratch import broadcast_if_small, materialize

LINK_REPORT_SCHEMA = "id BIGINT, links BIGINT, mate BIGINT"


def group_exact_duplicates(items_df: DataFrame) -> DataFrame:
    """Return the minimum `id` and the number of `copies` for each non-null `digest`."""
    by_digest = items_df.filter(col("digest").isNotNull()).groupBy("digest")
    return materialize(
        by_digest.agg(F.min("id").alias("id"), count("*").alias("copies"))
    )


def build_link_report(
    ids: np.ndarray,
    copy_counts: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> pa.RecordBatch:
    """Aggregate matched index pairs into a link count and component representative per item."""
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, left_indices, copy_counts[right_indices])
    np.add.at(link_counts, right_indices, copy_counts[left_indices])
    representative_ids = ids[
        merge_labels(np.arange(len(ids)), left_indices, right_indices)
    ]
    has_links = link_counts > 0
    return pa.record_batch(
        {
            "id": ids[has_links],
            "links": link_counts[has_links],
            "mate": representative_ids[has_links],
        }
    )


def with_duplicate_groups(
    items_df: DataFrame, exact_groups_df: DataFrame, reports_df: DataFrame
) -> DataFrame:
    """Add `n_links` and `component_id` to each item from its exact-duplicate group's reports."""
    reports_df = materialize(reports_df)
    edges_df = (
        reports_df.filter(col("id") != col("mate")).select("id", "mate").toDF("a", "b")
    )
    components_df = connected_components(edges_df).select(
        col("node").alias("id"), "smallest"
    )
    link_counts_df = reports_df.groupBy("id").agg(F.sum("links").alias("links"))
    duplicates_df = (
        exact_groups_df.join(link_counts_df, "id", "left")
        .join(components_df, "id", "left")
        .select(
            "digest",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("smallest", "id").alias("component_id"),
        )
        .filter(col("n_links") > 0)
    )
    singleton_defaults = {
        "n_links": coalesce("n_links", lit(0)),
        "component_id": coalesce("component_id", "id"),
    }
    duplicates_df = broadcast_if_small(materialize(duplicates_df), row_bytes=96)
    return items_df.join(duplicates_df, "digest", "left").withColumns(
        singleton_defaults
    )
