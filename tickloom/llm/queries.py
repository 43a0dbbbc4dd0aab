"""Queries that run the corpus operators on the stored tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from tickloom.llm.embedding_dedup import find_near_duplicate_vectors
from tickloom.llm.jaccard.join import jaccard_join
from tickloom.llm.language import fit_dictionaries, identify_language
from tickloom.llm.mixing import (
    compute_document_sizes,
    mix_sources,
    compute_source_targets,
)
from tickloom.llm.ordering import with_rank
from tickloom.llm.packing.sequences import pack_pieces
from tickloom.llm.packing.tokens import tokenize_into_pieces
from tickloom.llm.pii.candidates import KINDS, STANDARD_KINDS
from tickloom.llm.pii.examples import generate_synthetic_examples
from tickloom.llm.pii.redaction import find_personal_data, fit_span_model
from tickloom.llm.resampling import (
    fit_log_ratios,
    gumbel_top_k,
    compute_importance_weights,
)
from tickloom.llm.tables import DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tickloom.llm.url_rules import judge_urls
from tickloom.storage.scratch import broadcast_if_small, materialize

# Each rule is (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
RESAMPLED_SHARE = 0.8


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and its cluster at Jaccard similarity 0.8."""
    return jaccard_join(DOCUMENTS.load(spark, data_dir), count_links=False)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the matching rule from `URL_RULES`."""
    rules_array = array(*[struct(*map(lit, rule)) for rule in URL_RULES])
    rules_df = (
        spark.range(1).select(inline(rules_array)).toDF("verdict", "host", "path")
    )
    return judge_urls(PAGES.load(spark, data_dir), rules_df)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter when fitting the dictionaries."""
    is_holdout = crc32(col("doc_id").cast("string")) % 4 == 2
    docs_df = DOCUMENTS.load(spark, data_dir).withColumn("held_out", is_holdout)
    predictions_df = identify_language(
        docs_df, fit_dictionaries(docs_df.filter(~col("held_out")))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def quality_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log weight and sampling rank, targeting high-quality, non-toxic text."""
    docs_df = DOCUMENTS.load(spark, data_dir)
    labels_df = LABELS.load(spark, data_dir)
    target_ids_df = labels_df.filter(
        (col("quality") == 1) & ~col("toxic").eqNullSafe(1)
    ).select("doc_id")
    target_df = docs_df.join(
        broadcast_if_small(target_ids_df, row_bytes=32), "doc_id", "left_semi"
    )
    return gumbel_top_k(
        compute_importance_weights(docs_df, fit_log_ratios(target_df, docs_df)),
        RESAMPLED_SHARE,
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as `kind:start:end`, plus counts and a hash of standard spans."""
    model = fit_span_model(generate_synthetic_examples(spark))
    pii_df = find_personal_data(DOCUMENTS.load(spark, data_dir), model)
    standard_spans = F.filter("spans", lambda span: span["standard"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(standard_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    return pii_df.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in STANDARD_KINDS],
        sha2(_format_spans(standard_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and cluster at cosine similarity 0.9, and whether to keep it."""
    return find_near_duplicate_vectors(EMBEDDINGS.load(spark, data_dir))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and checksum."""
    pieces_df = tokenize_into_pieces(DOCUMENTS.load(spark, data_dir))
    checksummed_df = pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(checksummed_df, ["doc_id", "piece"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, including repeats, and its source's target."""
    sizes_df = compute_document_sizes(DOCUMENTS.load(spark, data_dir))
    targets_df = compute_source_targets(sizes_df, assign_round_robin_weights(sizes_df))
    sampled_df = (
        mix_sources(sizes_df, targets_df)
        .groupBy("doc_id")
        .agg(F.sum("length").alias("taken"))
    )
    targets_df = targets_df.withColumnRenamed("source", "name")
    return (
        sizes_df.join(targets_df, col("source").eqNullSafe(col("name")))
        .join(sampled_df, "doc_id", "left")
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
        )
    )


def assign_round_robin_weights(docs_df: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    ranked_df = with_rank(
        materialize(docs_df.select("source").distinct()), "place", "source"
    )
    return ranked_df.select("source", (col("place") % 3 + 1).alias("weight"))


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries, sorted by kind and then start."""

    def to_sortable_entry(span: Column) -> Column:
        text = concat_ws(":", span["kind"], span["start"], span["end"]).alias("text")
        return struct(
            array_position(lit(list(KINDS)), span["kind"]), span["start"], text
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["text"], ",")
