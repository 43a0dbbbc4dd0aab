"""Quality-based data selection with importance resampling (Xie et al., 2023).

Bag-of-n-grams models are fitted to the target text and to the raw corpus. A document's importance
weight is its likelihood ratio, target over raw. Adding Gumbel noise to the log weights and keeping
the top k samples k documents without replacement, in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, shiftrightunsigned, xxhash64

from tickloom.llm.ordering import with_rank
from tickloom.llm.words import TokenizedTexts, extended, slice_text_batches
from tickloom.storage.scratch import materialize

NUM_BUCKETS = 1 << 16
NOMINAL_FEATURES = 512
_UNIFORM_BITS = 52


def fit_log_ratios(
    target_df: DataFrame,
    raw_df: DataFrame,
    text_column: str = "text",
    *,
    num_buckets: int = NUM_BUCKETS,
) -> np.ndarray:
    """Return log(target probability / raw probability) for each unigram and bigram hash bucket.

    Both models count every word of every row. The target model is smoothed towards the raw one, so
    a small target gives ratios near 1, and an empty one gives exactly 1. Null texts are ignored.
    """
    raw_counts = _count_features_by_bucket(raw_df, text_column, num_buckets) + 1
    raw_probabilities = raw_counts / raw_counts.sum()
    target_counts = _count_features_by_bucket(target_df, text_column, num_buckets)
    return np.log(
        (target_counts / raw_probabilities + num_buckets)
        / (target_counts.sum() + num_buckets)
    )


def compute_importance_weights(
    docs_df: DataFrame,
    log_ratios: np.ndarray,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    nominal_features: int = NOMINAL_FEATURES,
) -> DataFrame:
    """Return each row's id and `log_weight`, the sum of the log ratios over its full text.

    For texts with more than `nominal_features` n-grams, the sum is normalized to that count so that
    length does not dominate quality. Null texts and texts with no words get a log weight of 0.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input gives an
    empty result.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            bucket_ids, row_indices = _hash_ngram_features(
                batch["text"], len(log_ratios)
            )
            log_ratio_sums = np.bincount(
                row_indices, log_ratios[bucket_ids], batch.num_rows
            )
            ngram_counts = np.bincount(row_indices, minlength=batch.num_rows)
            log_weights = (
                log_ratio_sums
                * nominal_features
                / np.maximum(ngram_counts, nominal_features)
            )
            yield pa.record_batch({"id": batch["id"], "log_weight": log_weights})

    texts_df = docs_df.select(id_column, text_column).toDF("id", "text")
    schema = texts_df.select("id").schema.toDDL() + ", log_weight DOUBLE"
    return texts_df.mapInArrow(score_batches, schema).toDF(id_column, "log_weight")


def gumbel_top_k(
    weights_df: DataFrame, fraction: float, id_column: str = "doc_id", *, seed: int = 0
) -> DataFrame:
    """Return each id and `log_weight` with its 0-based sampling rank `draw` and a `selected` flag.

    The top `fraction` of rows is selected, rounded to a whole row count. The noise is a hash of the
    id and seed, so sampling is deterministic. Duplicate rows get consecutive ranks, and a null log
    weight is treated as 0. Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share must be from 0 to 1, not {fraction}")
    df = (
        weights_df.select(id_column, "log_weight")
        .toDF("id", "log_weight")
        .fillna(0, "log_weight")
    )
    uniform_bits = shiftrightunsigned(xxhash64("id", lit(seed)), 64 - _UNIFORM_BITS)
    gumbel_noise = -log(-log((uniform_bits + 0.5) / (1 << _UNIFORM_BITS)))
    df = materialize(df.withColumn("key", -(col("log_weight") + gumbel_noise)))
    return with_rank(df, "draw", "key", "id").select(
        col("id").alias(id_column),
        "log_weight",
        "draw",
        (col("draw") < round(fraction * df.count())).alias("selected"),
    )


def _hash_ngram_features(
    texts: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of every unigram and bigram, and the row index of its source text."""
    words = TokenizedTexts.of(pc.utf8_lower(texts))
    unigram_hashes = words.hashes()
    row_indices = words.owners
    is_same_row = row_indices[:-1] == row_indices[1:]
    bigram_hashes = extended(unigram_hashes[:-1], unigram_hashes[1:])[is_same_row]
    bucket_ids = (np.concatenate([unigram_hashes, bigram_hashes]) >> 32) * np.uint64(
        num_buckets
    ) >> 32
    return bucket_ids.view(np.int64), np.concatenate(
        [row_indices, row_indices[1:][is_same_row]]
    )


def _count_features_by_bucket(
    docs_df: DataFrame, text_column: str, num_buckets: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in slice_text_batches(batches):
            counts += np.bincount(
                _hash_ngram_features(batch["text"], num_buckets)[0],
                minlength=num_buckets,
            )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    texts_df = docs_df.select(col(text_column).alias("text"))
    partial_counts_df = texts_df.mapInArrow(
        count_partition, "bucket BIGINT, count BIGINT"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(num_buckets)
    counts[totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    return counts
