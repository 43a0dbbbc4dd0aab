"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the documents table schema, dropping extra columns. Empty input gives empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, explode, length, lit, struct

from tickloom.llm.jaccard.join import jaccard_join
from tickloom.llm.language import fit_dictionaries, identify_language
from tickloom.llm.mixing import (
    compute_document_sizes,
    mix_sources,
    compute_source_targets,
)
from tickloom.llm.packing.sequences import pack_pieces
from tickloom.llm.packing.tokens import tokenize_into_pieces
from tickloom.llm.pii.examples import generate_synthetic_examples
from tickloom.llm.pii.redaction import find_personal_data, fit_span_model
from tickloom.llm.queries import assign_round_robin_weights
from tickloom.llm.tables import DOCUMENTS
from tickloom.llm.words import SLICE_BYTES
from tickloom.operators.conform import conform_to_schema
from tickloom.storage.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_cleanup,
)

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no confidently identified language, such as those without letters.

    The model is fitted on documents with a `lang` label; if there are none, the result is empty.
    Retained rows are unchanged, including duplicates.
    """
    _set_default_arrow_batch_size(spark)
    predictions = identify_language(docs, fit_dictionaries(docs))
    return conform_to_schema(predictions.filter(~col("rejected")), DOCUMENTS.schema)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id from each group of exact and near duplicates.

    Texts without words never match. Rows with a null id are dropped, and one row per id is kept.
    """
    _set_default_arrow_batch_size(spark)
    components = jaccard_join(docs, count_links=False)
    canonical_ids = components.filter(col("doc_id") == col("component_id")).select(
        "doc_id"
    )
    return _deduplicate_by_id(docs).join(
        broadcast_if_small(canonical_ids, 32), "doc_id", "left_semi"
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped."""
    detections = find_personal_data(
        docs, fit_span_model(generate_synthetic_examples(spark))
    )
    updated_columns = {"text": col("redacted"), "n_chars": length("redacted")}
    return conform_to_schema(detections.withColumns(updated_columns), DOCUMENTS.schema)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights, emitting up to three copies with the same id.

    Texts are never truncated: the copy that reaches a source's target is kept if at least half of
    it is sampled. Documents with no words or a null id are dropped, and rows are deduplicated by id.
    """
    docs = _deduplicate_by_id(docs)
    sizes = compute_document_sizes(docs)
    mix = mix_sources(
        sizes, compute_source_targets(sizes, assign_round_robin_weights(sizes))
    )
    sampled_words = (
        mix.groupBy("doc_id").agg(F.sum("length").alias("taken")).join(sizes, "doc_id")
    )
    num_copies = F.round(col("taken") / col("size")).cast("int").alias("copies")
    resampled = docs.join(
        broadcast_if_small(materialize(sampled_words.select("doc_id", num_copies)), 32),
        "doc_id",
    )
    resampled = resampled.withColumn("copy", explode(array_repeat(lit(0), "copies")))
    return conform_to_schema(resampled, DOCUMENTS.schema)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token `ids`, `sequence_id` and `offset`.

    Every copy of a repeated document is packed, and a null text yields only the end token.
    """
    _set_default_arrow_batch_size(spark)
    return pack_pieces(tokenize_into_pieces(docs), ["doc_id", "piece"])


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents table, materializing each stage's output as Parquet.

    The session configuration is restored before returning.
    """

    def run_stages() -> DataFrame:
        docs = DOCUMENTS.load(spark, sf_dir)
        for _, stage in STAGES[:-1]:
            docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    was_unset = spark.conf.get(BATCH_BYTES_SETTING, None) is None
    try:
        return materialize_with_cleanup(spark, run_stages)
    finally:
        if was_unset:
            spark.conf.unset(BATCH_BYTES_SETTING)


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at the text a Python worker processes at once, unless already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, SLICE_BYTES * 9 // 10)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the maximum row per non-null id. Only the texts of duplicate ids are shuffled."""
    docs = conform_to_schema(docs, DOCUMENTS.schema).filter(col("doc_id").isNotNull())
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter(col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicate_ids = broadcast_if_small(duplicate_ids, 32)
    duplicate_groups = docs.join(duplicate_ids, "doc_id", "left_semi").groupBy("doc_id")
    deduplicated = duplicate_groups.agg(
        F.max(struct(*docs.columns)).alias("row")
    ).select("row.*")
    return docs.join(duplicate_ids, "doc_id", "left_anti").unionByName(deduplicated)
