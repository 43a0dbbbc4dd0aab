"""Distributed k-means: k-means|| initialization (Bahmani et al., 2012) and Lloyd's algorithm.

Every pass scans all rows but collects only a bounded number of points or sums per cluster.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, log, pmod, xxhash64

from tickloom.operators.vectors import to_matrix, squared_distances, sum_over_vectors

MAX_PASSES = 50
# The fit has converged when at most this fraction of the rows would change cluster.
CONVERGENCE_THRESHOLD = 0.02
SEEDING_PASSES = 3
MIN_SEED_SAMPLES = 256
# Points within this squared distance are treated as identical.
_DISTANCE_EPSILON = 1e-12

# A transform applied to each batch of vectors before clustering.
View = Callable[[np.ndarray], np.ndarray]


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return squared_distances(points, centroids).argmin(axis=1)


@dataclass(frozen=True)
class Clusters:
    """Fitted clusters. Points are assigned to the nearest anchor; `centres` are cluster means."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray

    def assign(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's cluster label and its distance to that cluster's centroid."""
        labels = nearest_centroids(points, self.anchors)
        return labels, np.linalg.norm(points - self.centres[labels], axis=1)


@dataclass(frozen=True)
class Points:
    """The vectors in a non-empty DataFrame whose rows are uniquely keyed by `identity`."""

    rows: DataFrame
    identity: str
    vector: str
    view: View = np.asarray

    def total(self, statistic: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        transform = self.view
        return sum_over_vectors(
            self.rows, self.vector, lambda points: statistic(transform(points))
        )

    def draw(
        self, count: int, centroids: np.ndarray | None, seed: int
    ) -> list[np.ndarray]:
        """Sample up to `count` points, weighted by squared distance to the nearest centroid."""
        transform = self.view

        def sample_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = transform(to_matrix(batch["vector"]))
                sq_distances = np.ones(batch.num_rows)
                if centroids is not None:
                    sq_distances = squared_distances(points, centroids).min(axis=1)
                eligible = np.flatnonzero(sq_distances > _DISTANCE_EPSILON)
                sort_keys = batch["wait"].to_numpy()[eligible] / sq_distances[eligible]
                top_k = np.argsort(sort_keys)[:count]
                samples = pa.array(
                    list(points[eligible[top_k]]), pa.list_(pa.float64())
                )
                yield pa.record_batch({"time": sort_keys[top_k], "point": samples})

        uniform = (pmod(xxhash64(self.identity, lit(seed)), 2**52) + 0.5) / 2**52
        candidates_df = self.rows.select(self.vector, -log(uniform)).toDF(
            "vector", "wait"
        )
        sampled_df = candidates_df.mapInArrow(
            sample_batches, "time DOUBLE, point ARRAY<DOUBLE>"
        ).orderBy("time")
        return [np.array(point) for _, point in sampled_df.take(count)]


def fit_clusters(
    points: Points,
    count: int,
    num_restarts: int = 8,
    settled_share: float = CONVERGENCE_THRESHOLD,
) -> Clusters:
    """Fit `count` clusters, or one per distinct point if there are fewer distinct points.

    Empty clusters are reseeded. Emits a RuntimeWarning if the fit does not converge.
    """
    initial_centroids = _init_centroids(points, count, num_restarts)
    clusters, _ = _reassign_clusters(points, initial_centroids, initial_centroids)
    for iteration in range(MAX_PASSES):
        centroids = clusters.centres[clusters.sizes > 0]
        new_seeds = []
        if len(centroids) < count:
            new_seeds = points.draw(1, centroids, SEEDING_PASSES + iteration)
        updated, num_reassigned = _reassign_clusters(
            points, clusters.anchors, np.vstack([centroids, *new_seeds])
        )
        if not new_seeds and num_reassigned <= settled_share * clusters.sizes.sum():
            return clusters
        clusters = updated
    warnings.warn(
        f"k-means did not settle in {MAX_PASSES} passes", RuntimeWarning, stacklevel=2
    )
    return clusters


def _init_centroids(points: Points, count: int, num_restarts: int) -> np.ndarray:
    """Sample candidates, weight each by the number of rows nearest to it, then cluster locally."""
    samples = []
    for seed in range(SEEDING_PASSES):
        samples += points.draw(
            max(MIN_SEED_SAMPLES, 2 * count),
            np.array(samples) if samples else None,
            seed,
        )
    candidates = np.unique(samples, axis=0)
    weights = points.total(
        lambda batch: np.bincount(
            nearest_centroids(batch, candidates), minlength=len(candidates)
        )
        * 1.0
    )
    rng = np.random.default_rng(0)

    def run_local_kmeans() -> np.ndarray:
        seeds, sq_distances = [], np.ones(len(candidates))
        while (
            len(seeds) < count
            and (
                scores := weights * sq_distances * (sq_distances > _DISTANCE_EPSILON)
            ).any()
        ):
            seeds.append(rng.choice(candidates, p=scores / scores.sum()))
            new_sq_distances = ((candidates - seeds[-1]) ** 2).sum(axis=1)
            sq_distances = (
                np.minimum(sq_distances, new_sq_distances)
                if len(seeds) > 1
                else new_sq_distances
            )
        centroids = np.array(seeds)
        for _ in range(20):
            labels = nearest_centroids(candidates, centroids)
            centroids = _compute_centroids(
                _cluster_sums_and_counts(candidates, labels, len(centroids), weights),
                centroids,
            )
        return centroids

    def compute_inertia(centroids: np.ndarray) -> float:
        return weights @ squared_distances(candidates, centroids).min(axis=1)

    return min((run_local_kmeans() for _ in range(num_restarts)), key=compute_inertia)


def _cluster_sums_and_counts(
    points: np.ndarray,
    labels: np.ndarray,
    count: int,
    weights: np.ndarray | float = 1.0,
) -> np.ndarray:
    columns = [*points.T, np.ones(len(points))]
    return np.column_stack(
        [np.bincount(labels, column * weights, count) for column in columns]
    )


def _compute_centroids(sums_and_counts: np.ndarray, fallback: np.ndarray) -> np.ndarray:
    sums = sums_and_counts[:, :-1]
    counts = sums_and_counts[:, -1:]
    return np.where(counts > 0, sums / np.maximum(counts, 1), fallback)


def _reassign_clusters(
    points: Points, old: np.ndarray, new: np.ndarray
) -> tuple[Clusters, float]:
    """Return the clusters for the `new` anchors and the number of rows reassigned from `old`."""

    def compute_batch_stats(batch: np.ndarray) -> np.ndarray:
        labels = nearest_centroids(batch, new)
        num_reassigned = np.count_nonzero(labels != nearest_centroids(batch, old))
        return np.append(
            _cluster_sums_and_counts(batch, labels, len(new)), num_reassigned
        )

    totals = points.total(compute_batch_stats)
    sums = totals[:-1].reshape(len(new), -1)
    return (
        Clusters(new, _compute_centroids(sums, new), sums[:, -1].astype(np.int64)),
        totals[-1],
    )
