"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import compute_expected_components, with_conflicting_columns
from tests.support import assert_rows, frame, to_tuples
from tickloom.llm.binary_codes import QuantizedVectors, rotation
from tickloom.llm.embedding_dedup import CosineSearchConfig, find_near_duplicate_vectors
from tickloom.llm.queries import near_duplicate_embeddings
from tickloom.llm.tables import EMBEDDINGS


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosines):
    """For each unit vector, generate a random unit vector with the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def compute_expected_rows(vectors):
    edges = np.argwhere(
        np.triu(normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9, 1)
    ).tolist()
    components = compute_expected_components(range(len(vectors)), edges)
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (min_id, degree) in components.items()
    ]


def run_dedup(spark, rows, **search_options):
    vectors = with_conflicting_columns(frame(spark, EMBEDDINGS.schema, rows))
    return find_near_duplicate_vectors(
        vectors, search=CosineSearchConfig(**search_options)
    )


@pytest.mark.parametrize(
    "cosine, least, most", [(0.0, 0, 0.001), (0.5, 0, 0.2), (0.9, 1, 1)]
)
def test_cosine_estimates_are_unbiased_and_error_bounds_hold(cosine, least, most):
    rng = np.random.default_rng(0)
    left = normalize_vectors(rng.normal(size=(2000, 48)))
    right = make_vectors_at_cosine(rng, left, np.full(len(left), cosine))
    left, right = (
        QuantizedVectors.encode(side @ rotation(48, seed=1), seed=1)
        for side in (left, right)
    )
    assert np.diag(left.estimates(right)).mean() == pytest.approx(cosine, abs=0.01)
    pass_rate = np.diag(left.may_reach(right, 0.9, deviations=4.5)).mean()
    assert least <= pass_rate <= most


def test_high_recall_and_no_false_positives_with_many_cells(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(1500, 64)))
    vectors = np.vstack(
        [base, make_vectors_at_cosine(rng, base, rng.uniform(0.88, 0.93, len(base)))]
    )
    actual = sorted(to_tuples(run_dedup(spark, enumerate(vectors), cell_size=64)))
    expected = compute_expected_rows(vectors)
    assert all(
        row == expected_row or row[1] == 0
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert (
        sum(row[1] for row in actual) >= 0.99 * sum(row[1] for row in expected) > 1000
    )


def test_link_counts_are_exact_for_skewed_cluster(spark):
    rng = np.random.default_rng(2)
    vectors = normalize_vectors(rng.normal(size=(900, 32)))
    vectors[::3] = make_vectors_at_cosine(
        rng, np.tile(vectors[0], (300, 1)), rng.uniform(0.93, 1, 300)
    )
    vectors[1::30] = vectors[3]
    result = run_dedup(spark, enumerate(vectors), cell_size=32, miss_rate=1e-9)
    assert_rows(result, compute_expected_rows(vectors))


def test_edge_case_rows(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = [[3 * scale, 4 * scale] for scale in (1.0, 1.0, 1e200, 1e-200, -1.0)] + [
        [3.0, 4.0, 0]
    ]
    rows = list(enumerate(valid + invalid))
    expected = [(n, 3, 0, n == 0) if n < 4 else (n, 0, n, True) for n, _ in rows]
    assert_rows(
        run_dedup(spark, [*rows, *rows, (None, [3.0, 4.0]), (0, None)]), expected
    )


def test_empty_input(spark):
    assert_rows(run_dedup(spark, []), [])


def test_query_matches_brute_force(spark, sample_dir):
    embeddings = pq.read_table(EMBEDDINGS.path_in(sample_dir)).sort_by("vec_id")
    expected = compute_expected_rows(np.array(embeddings["embedding"].to_pylist()))
    assert_rows(near_duplicate_embeddings(spark, sample_dir), expected)
