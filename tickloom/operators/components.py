"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into the lowest-hash node reachable within one batch of edges.
This shrinks any graph by a constant factor, including long chains and stars, and much faster when
related edges are co-located. Iteration continues until no edges remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from tickloom.storage.scratch import materialize


def connected_components(edges: DataFrame, *, in_jvm: bool = False) -> DataFrame:
    """Return each `node` of the edges (`a`, `b`) with its component's `smallest` node and `size`.

    `edges` is read twice, so materialize it first if it is expensive. With `in_jvm`, no Python runs
    on the executors, but each iteration only reaches direct neighbours, so long chains need more.
    """
    edges, labels = edges.select("a", "b"), None
    propose_labels = _label_by_min_endpoint if in_jvm else _label_local_components
    for attempt in count():
        min_label = min_by("label", _rank("label", attempt)).alias("label")
        label_mapping = materialize(
            propose_labels(edges, attempt).groupBy("node").agg(min_label)
        )
        labels = (
            label_mapping
            if labels is None
            else materialize(_relabel(labels, "label", label_mapping))
        )
        contracted = _relabel(_relabel(edges, "a", label_mapping), "b", label_mapping)
        edges = materialize(contracted.filter(col("a") != col("b")).distinct())
        if edges.isEmpty():
            break
    component_stats = labels.groupBy("label").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    # With both sides materialized, AQE can split join partitions skewed by a giant component.
    return labels.join(materialize(component_stats), "label").drop("label")


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components linked by `left`-`right` edges, labelling each by its lowest index."""
    while (differs := labels[left] != labels[right]).any():
        left = labels[left[differs]]
        right = labels[right[differs]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _rank(node: str, attempt: int) -> Column:
    return xxhash64(lit(attempt), node)


def _label_by_min_endpoint(edges: DataFrame, attempt: int) -> DataFrame:
    """Emit both endpoints of each edge as `node`, with the lower-ranked endpoint as `label`."""
    min_endpoint = when(_rank("a", attempt) <= _rank("b", attempt), col("a")).otherwise(
        col("b")
    )
    return edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("label")
    )


def _label_local_components(edges: DataFrame, attempt: int) -> DataFrame:
    """Label each `node` with the lowest-ranked node reachable within its batch of edges."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = np.concatenate([batch["rank_a"], batch["rank_b"]])
            order = np.argsort(ranks)
            endpoints = (
                pa.concat_arrays([batch["a"], batch["b"]])
                .take(order)
                .dictionary_encode()
            )
            nodes = endpoints.dictionary
            node_indices = np.empty_like(order)
            node_indices[order] = endpoints.indices.to_numpy()
            labels = merge_labels(np.arange(len(nodes)), *np.split(node_indices, 2))
            yield pa.record_batch({"node": nodes, "label": nodes.take(labels)})

    ranked_df = edges.withColumns(
        {f"rank_{endpoint}": _rank(endpoint, attempt) for endpoint in "ab"}
    )
    return ranked_df.mapInArrow(label_batches, edges.toDF("node", "label").schema)


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping_df = labels.select(col("node").alias(column), col("label").alias("_new"))
    joined_df = df.join(mapping_df, column, "left")
    return joined_df.withColumn(column, coalesce("_new", column)).select(*df.columns)
