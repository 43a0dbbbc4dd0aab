"""Test importance weights against Python n-gram counts, and sampling against its probabilities."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from tests.llm.corpus import documents, with_conflicting_columns, split_words
from tests.support import assert_rows, frame, to_tuples
from tickloom.llm.queries import quality_resample
from tickloom.llm.resampling import (
    NUM_BUCKETS,
    fit_log_ratios,
    gumbel_top_k,
    compute_importance_weights,
)
from tickloom.llm.tables import DOCUMENTS, LABELS


def count_ngrams(*texts):
    tokenized = [split_words(text and text.lower()) for text in texts]
    return Counter(ngram for words in tokenized for ngram in [*words, *pairwise(words)])


def test_weights_match_target_to_raw_log_ratios(spark):
    target_texts = ["The cat sat", "the dog sat down"]
    texts = [
        *target_texts,
        *target_texts,
        None,
        "",
        "buy buy buy",
        "the cat " * 100_000,
    ]
    target = count_ngrams(*target_texts)
    raw = count_ngrams(*texts)

    def log_ratio(ngram):
        raw_prob = (raw[ngram] + 1) / (raw.total() + NUM_BUCKETS)
        return math.log(
            (target[ngram] + NUM_BUCKETS * raw_prob)
            / (target.total() + NUM_BUCKETS)
            / raw_prob
        )

    def expected_weight(text):
        counts = count_ngrams(text)
        return (
            sum(n * log_ratio(ngram) for ngram, n in counts.items())
            * 512
            / max(counts.total(), 512)
        )

    docs = documents(spark, [(None, text) for text in texts])
    ratios = fit_log_ratios(documents(spark, enumerate(target_texts)), docs)
    assert_rows(
        compute_importance_weights(docs, ratios),
        [(None, expected_weight(text)) for text in texts],
    )


def test_held_out_high_quality_documents_get_higher_weights(spark, medium_dir):
    docs = DOCUMENTS.load(spark, medium_dir)
    labelled = docs.join(LABELS.load(spark, medium_dir), "doc_id")
    ratios = fit_log_ratios(labelled.filter("quality = 1 AND doc_id % 2 = 0"), docs)

    def held_out_weights(quality):
        held_out = labelled.filter(f"quality = {quality} AND doc_id % 2 = 1")
        return np.array(
            [
                weight
                for _, weight in to_tuples(compute_importance_weights(held_out, ratios))
            ]
        )

    assert (held_out_weights(1)[:, None] > held_out_weights(0)).mean() > 0.8


def test_sampling_is_weighted_and_deterministic(spark):
    weights = spark.range(60_000).selectExpr(
        "id AS doc_id", "ln(1 + 2 * (id % 2)) AS log_weight"
    )
    rows = to_tuples(gumbel_top_k(weights, 0.05).select("draw", "selected", "doc_id"))
    assert sorted(row[:2] for row in rows) == [
        (draw, draw < 3000) for draw in range(60_000)
    ]
    high_weight_fraction = np.mean(
        [doc_id % 2 for _, selected, doc_id in rows if selected]
    )
    assert high_weight_fraction == pytest.approx(0.745, abs=0.025)
    repartitioned = gumbel_top_k(weights.repartition(3), 0.05).select(
        "draw", "selected", "doc_id"
    )
    assert sorted(to_tuples(repartitioned)) == sorted(rows)


def test_handles_duplicates_nulls_and_empty_tables(spark):
    rows = [(1, 99.0), (1, 99.0), (None, None), (2, -99.0)]
    sampled = gumbel_top_k(
        with_conflicting_columns(
            frame(spark, "doc_id BIGINT, log_weight DOUBLE", rows)
        ),
        0.25,
    )
    expected = [(1, 0, True), (1, 1, False), (None, 2, False), (2, 3, False)]
    assert_rows(sampled.drop("log_weight"), expected)

    empty_df = documents(spark, [])
    ratios = fit_log_ratios(empty_df, empty_df)
    assert not ratios.any()
    assert_rows(gumbel_top_k(compute_importance_weights(empty_df, ratios), 0.5), [])


def test_query_selects_expected_fraction_of_documents(spark, sample_dir):
    counts = quality_resample(spark, sample_dir).groupBy("selected").count()
    assert_rows(counts, [(True, 160), (False, 40)])
