"""Batch jobs that read stored tables, apply a corpus operator and write the result.

Inputs are paths, read with the schemas in `tickloom.llm.tables`. Each result is published atomically
to the `current` subdirectory of its output path, so an interrupted job can safely be rerun. Each job
handles nulls, duplicate rows and empty tables as its operator does, and returns the written rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import language, mixing, resampling, simhash, tables
from tickloom.llm.embedding_dedup import CosineSearchConfig, find_near_duplicate_vectors
from tickloom.llm.jaccard.join import jaccard_join
from tickloom.llm.packing.sequences import assemble_sequences, pack_pieces
from tickloom.llm.packing.tokens import SEQUENCE_TOKENS, tokenize_into_pieces
from tickloom.llm.pii.examples import generate_synthetic_examples
from tickloom.llm.pii.redaction import find_personal_data, fit_span_model
from tickloom.llm.transcripts import fit_transcript_model, format_transcripts
from tickloom.llm.url_rules import judge_urls
from tickloom.storage.scratch import scratch_scope, materialize
from tickloom.storage.tables import SnapshotTable


def group_texts(
    spark: SparkSession,
    documents: str,
    output: str,
    width: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Write each document's near-duplicate group and link count, by shingle Jaccard similarity."""
    docs = tables.DOCUMENTS.read(spark, documents)
    with scratch_scope(spark):
        return publish(jaccard_join(docs, width=width, threshold=threshold), output)


def group_fingerprints(
    spark: SparkSession, documents: str, output: str, radius: int = 3
) -> DataFrame:
    """Write each document's SimHash fingerprint and near-duplicate group within a Hamming radius."""
    with scratch_scope(spark):
        fingerprints = materialize(
            simhash.compute_fingerprints(tables.DOCUMENTS.read(spark, documents))
        )
        return publish(
            simhash.find_near_fingerprints(fingerprints, radius=radius), output
        )


def group_embeddings(
    spark: SparkSession,
    embeddings: str,
    output: str,
    threshold: float = CosineSearchConfig.threshold,
    miss_rate: float = CosineSearchConfig.miss_rate,
) -> DataFrame:
    """Write each vector's near-duplicate group by cosine similarity, and whether to keep it."""
    vectors = tables.EMBEDDINGS.read(spark, embeddings)
    config = CosineSearchConfig(threshold, miss_rate)
    with scratch_scope(spark):
        return publish(find_near_duplicate_vectors(vectors, search=config), output)


def judge_pages(
    spark: SparkSession, pages: str, rules: str, output: str, default: str = "allow"
) -> DataFrame:
    """Write whether each page is allowed or blocked, given rules of verdict, host and path."""
    pages_df = tables.PAGES.read(spark, pages)
    rules_df = tables.HOST_RULES.read(spark, rules)
    with scratch_scope(spark):
        return publish(judge_urls(pages_df, rules_df, default=default), output)


def label_languages(
    spark: SparkSession,
    documents: str,
    labelled: str,
    output: str,
    min_margin: float = language.MIN_MARGIN,
) -> DataFrame:
    """Write the documents with their detected language, using a model fit on labelled documents."""
    dictionaries = language.fit_dictionaries(tables.DOCUMENTS.read(spark, labelled))
    docs = tables.DOCUMENTS.read(spark, documents)
    return publish(
        language.identify_language(docs, dictionaries, min_margin=min_margin), output
    )


def resample(
    spark: SparkSession,
    documents: str,
    target: str,
    output: str,
    share: float,
    seed: int = 0,
) -> DataFrame:
    """Write which documents are selected by importance resampling towards the target corpus."""
    docs = tables.DOCUMENTS.read(spark, documents)
    log_ratios = resampling.fit_log_ratios(tables.DOCUMENTS.read(spark, target), docs)
    weights = resampling.compute_importance_weights(docs, log_ratios)
    with scratch_scope(spark):
        return publish(resampling.gumbel_top_k(weights, share, seed=seed), output)


def redact(
    spark: SparkSession,
    documents: str,
    output: str,
    labelled: str = "",
    miss_cost: float = 1.0,
) -> DataFrame:
    """Write each document's redacted text and redacted PII spans, dropping the original text.

    The model is trained on the labelled texts and spans if given, otherwise on synthetic examples.
    """
    examples = (
        tables.LABELLED_SPANS.read(spark, labelled)
        if labelled
        else generate_synthetic_examples(spark)
    )
    model = fit_span_model(examples, miss_cost=miss_cost)
    redacted_df = find_personal_data(tables.DOCUMENTS.read(spark, documents), model)
    return publish(
        redacted_df.drop("text", "n_chars").withColumnRenamed("redacted", "text"),
        output,
    )


def format_chats(
    spark: SparkSession, transcripts: str, labelled: str, output: str
) -> DataFrame:
    """Write each raw transcript's turns and ChatML text, with roles learned from labelled turns."""
    model = fit_transcript_model(tables.LABELLED_TURNS.read(spark, labelled))
    chats = format_transcripts(tables.TRANSCRIPTS.read(spark, transcripts), model)
    return publish(chats.drop("text"), output)


def mix(
    spark: SparkSession,
    documents: str,
    weights: str,
    output: str,
    share: float = 1.0,
    max_epochs: int = mixing.MAX_EPOCHS,
    block_words: int = mixing.BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Write the document spans assigned to each slot of the data mix, given per-source weights."""
    source_weights = tables.SOURCE_WEIGHTS.read(spark, weights)
    with scratch_scope(spark):
        sizes = mixing.compute_document_sizes(tables.DOCUMENTS.read(spark, documents))
        targets = mixing.compute_source_targets(
            sizes, source_weights, share=share, max_epochs=max_epochs
        )
        slots = mixing.mix_sources(sizes, targets, block_words=block_words, seed=seed)
        return publish(slots, output)


def pack(
    spark: SparkSession,
    documents: str,
    output: str,
    tokenizer: str = "",
    end_id: int = 1,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Write packed training sequences of token ids, with the start offset of each piece."""
    docs = tables.DOCUMENTS.read(spark, documents)
    pieces = tokenize_into_pieces(
        docs, tokenizer_path=tokenizer, end_id=end_id, capacity=capacity
    )
    with scratch_scope(spark):
        packed = pack_pieces(pieces, ["doc_id", "piece"], capacity)
        return publish(assemble_sequences(packed), output)


def publish(df: DataFrame, output: str) -> DataFrame:
    return SnapshotTable(df.sparkSession, output, df.schema).write(df)


JOBS: dict[str, Callable[..., DataFrame]] = {
    "group-texts": group_texts,
    "group-fingerprints": group_fingerprints,
    "group-embeddings": group_embeddings,
    "judge-pages": judge_pages,
    "label-languages": label_languages,
    "resample": resample,
    "redact": redact,
    "format-chats": format_chats,
    "mix": mix,
    "pack": pack,
}
