"""Tests for the price shape models, compared with in-memory NumPy reference implementations."""

import math

import numpy as np
import pytest

from tests.support import (
    assert_rows,
    append_rows,
    frame,
    make_tick_series,
    read_ticks_by_symbol,
    to_tuples,
)
from tickloom.learning import shapes
from tickloom.operators import clustering, neighbours
from tickloom.sources.tables import PRICE_TICKS
from tickloom.storage.tables import SnapshotTable

VECTORS_SCHEMA = "id BIGINT, owner STRING, vector ARRAY<DOUBLE>"


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def compute_expected_shapes(data_dir):
    """Return (seq, symbol, z-normalized prices) for each full, non-constant chunk, in seq order."""
    expected = []
    for symbol, rows in read_ticks_by_symbol(data_dir).items():
        ticks = [
            (seq, price) for seq, _, price, _ in rows if price and 0 < price < math.inf
        ]
        for end in range(16, len(ticks) + 1, 16):
            prices = np.array([price for _, price in ticks[end - 16 : end]])
            if symbol is not None and np.ptp(prices):
                expected.append(
                    (ticks[end - 1][0], symbol, (prices - prices.mean()) / prices.std())
                )
    return sorted(expected)


def compute_recall(matches, chunks, probe_ids, k=5):
    """Validate (id, rank, match, distance) rows and return their recall against exact k-NN."""
    ids, owners, vectors = (np.array(column) for column in zip(*chunks))
    assert {row[0] for row in matches} == set(probe_ids)
    hits = 0
    for probe_id in probe_ids:
        distances = np.linalg.norm(vectors - vectors[ids == probe_id], axis=1)
        is_candidate = owners != owners[ids == probe_id]
        exact = dict(zip(ids[is_candidate], distances[is_candidate]))
        _, ranks, match_ids, reported = zip(
            *sorted(row for row in matches if row[0] == probe_id)
        )
        assert list(ranks) == list(range(1, min(k, len(exact)) + 1))
        assert len(set(match_ids)) == len(match_ids) and list(reported) == sorted(
            reported
        )
        assert reported == pytest.approx(
            [exact[match_id] for match_id in match_ids], abs=1e-9
        )
        hits += sum(reported <= np.sort(distances[is_candidate])[:k][-1] + 1e-6)
    return hits / len(matches)


def test_similar_window_search_recall(spark, tables):
    chunks = compute_expected_shapes(tables)
    latest_seq_by_symbol = {symbol: seq for seq, symbol, _ in chunks}
    result = shapes.similar_window_search(spark, tables).select(
        "seq", "rank_no", "match_seq", "distance"
    )
    assert (
        compute_recall(to_tuples(result), chunks, latest_seq_by_symbol.values()) >= 0.9
    )


def measure_search_recall(spark, chunks, probes):
    result = neighbours.find_nearest_neighbours(
        frame(spark, VECTORS_SCHEMA, probes), frame(spark, VECTORS_SCHEMA, chunks), 5
    )
    matches = to_tuples(result.select("id", "rank_no", "match_id", "distance"))
    return compute_recall(matches, chunks, [probe[0] for probe in probes])


def test_recall_on_random_vectors_with_many_cells_and_duplicates(spark, monkeypatch):
    for name, value in {"CELL_SIZE": 10, "MAX_CODEBOOK": 8, "MAX_GROUP": 40}.items():
        monkeypatch.setattr(neighbours, name, value)
    vectors = np.random.default_rng(0).normal(size=(3000, 12))
    vectors[::3] = vectors[0]
    chunks = [(n, f"owner {n // 40}", vector) for n, vector in enumerate(vectors)]
    assert measure_search_recall(spark, chunks, chunks[::7]) >= 0.9


def test_full_recall_when_nearest_vectors_share_the_probe_owner(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_SIZE", 10)
    same_owner = [(n, "own", [float(n), 0.0]) for n in range(300)]
    other_owner = [(1000 + n, "other", [1e4, float(n)]) for n in range(3)]
    assert (
        measure_search_recall(
            spark, same_owner + other_owner, [same_owner[0], other_owner[0]]
        )
        == 1
    )


def test_anomaly_scores_match_pca_reconstruction_error(spark, tables):
    seqs, _, vectors = zip(*compute_expected_shapes(tables))
    centred = np.array(vectors) - np.mean(vectors, axis=0)
    components = np.linalg.svd(centred, full_matrices=False).Vh[:3]
    expected = dict(
        zip(seqs, ((centred - centred @ components.T @ components) ** 2).sum(axis=1))
    )
    scores = dict(
        to_tuples(shapes.unusual_window_scores(spark, tables).select("seq", "score"))
    )
    assert scores == pytest.approx(expected, abs=1e-8)


def test_clusters_are_consistent_and_comparable_to_reference_kmeans(
    spark, tables, tmp_path
):
    seqs, _, vectors = (
        np.array(column) for column in zip(*compute_expected_shapes(tables))
    )
    rows = sorted(
        to_tuples(
            shapes.cluster_shapes(spark, PRICE_TICKS.path_in(tables), str(tmp_path))
        )
    )
    actual_seqs, _, labels, distances = (np.array(column) for column in zip(*rows))
    assert actual_seqs.tolist() == seqs.tolist()

    def compute_centroids_and_distances(labels):
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return centroids, np.linalg.norm(vectors[:, None] - centroids, axis=2)

    centroids, distance_matrix = compute_centroids_and_distances(labels)
    assert distances == pytest.approx(
        distance_matrix[np.arange(len(labels)), labels], abs=1e-9
    )
    assert np.mean(distance_matrix.argmin(axis=1) == labels) >= 0.95
    written = sorted(
        to_tuples(
            SnapshotTable(spark, f"{tmp_path}/centres", shapes.CENTROIDS_SCHEMA).read()
        )
    )
    assert [size for _, size, _ in written] == np.bincount(labels).tolist()
    assert np.array([centroid for *_, centroid in written]) == pytest.approx(
        centroids, abs=1e-9
    )

    for seed in range(10):
        baseline_labels = np.random.default_rng(seed).integers(0, 8, len(vectors))
        for _ in range(50):
            baseline_labels = compute_centroids_and_distances(baseline_labels)[
                1
            ].argmin(axis=1)
        assert (distances**2).sum() <= 1.25 * (
            compute_centroids_and_distances(baseline_labels)[1].min(axis=1) ** 2
        ).sum()


def test_shapes_are_invariant_to_price_level_and_scale(spark, tmp_path):
    for index, scale in enumerate([1.0, 1e300, 1e-300]):
        prices = [scale * (1 + step % 5) for step in range(16)]
        append_rows(
            tmp_path,
            PRICE_TICKS,
            make_tick_series(prices, str(scale), start=100 * index + 1),
        )
    append_rows(tmp_path, PRICE_TICKS, make_tick_series([0.1] * 16, "flat", start=901))
    assert_rows(
        shapes.unusual_window_scores(spark, tmp_path).select("score"), [(0.0,)] * 3
    )
    clusters = shapes.window_shape_clusters(spark, tmp_path)
    assert_rows(clusters.select("cluster_no", "distance"), [(0, 0.0)] * 3)


def test_outliers_form_singleton_clusters(spark):
    df = spark.range(60_007).selectExpr(
        "id", "array(double(least(id, 7)), 1d) AS vector"
    )
    clusters = clustering.fit_clusters(clustering.Points(df, "id", "vector"), 8)
    actual = sorted(zip(clusters.centres[:, 0], clusters.sizes))
    assert actual == [*((x, 1) for x in range(7)), (7, 60_000)]


def test_warns_when_clustering_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_PASSES", 1)
    df = spark.range(5000).selectExpr("id", "array(sin(id), cos(id * id)) AS vector")
    with pytest.warns(RuntimeWarning, match="did not settle"):
        clustering.fit_clusters(
            clustering.Points(df, "id", "vector"), 8, settled_share=0
        )
