"""Batch approximate nearest neighbour search, calibrated to a target recall.

Vectors are assigned to cells of roughly constant size by a residual quantiser: a chain of small
k-means codebooks, each quantising the residuals of the previous ones. A probe (query vector)
searches only its nearest cells, so the cost grows linearly rather than quadratically with the
number of vectors. The number of cells to search (nprobe) is calibrated by first running an exact
search for a sample of probes, in one pass over all vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickloom.operators.clustering import Points, fit_clusters, nearest_centroids
from tickloom.operators.samples import hash_sample
from tickloom.operators.vectors import to_matrix, squared_distances
from tickloom.storage.scratch import materialize

CELL_SIZE = 1000
MAX_CODEBOOK = 256
# A codebook has converged once at most this fraction of the vectors would be reassigned.
CONVERGENCE_THRESHOLD = 0.15
# Number of probes sampled to measure recall. The sample only sets nprobe; no probes are dropped.
RECALL_SAMPLE_SIZE = 256
TARGET_RECALL = 0.97
# A task compares at most this many probes with this many candidates.
MAX_GROUP = 20_000


def find_nearest_neighbours(
    probes_df: DataFrame, candidates_df: DataFrame, count: int
) -> DataFrame:
    """Return `count` approximate nearest neighbours per probe, or all if there are fewer.

    Candidates with the same owner as the probe are excluded. Both inputs must have a unique `id`,
    a non-null `owner` and a `vector`, and are read several times. The result has the probe's `id`
    and `owner`, `match_id`, `match_owner`, the exact `distance` and `rank_no`.
    """
    template_df = probes_df.select(
        "id", "owner", col("id").alias("match_id"), col("owner").alias("match_owner")
    ).withColumn("distance", lit(0.0))
    candidate_count = candidates_df.count()
    if not candidate_count or probes_df.isEmpty():
        return _top_k_per_probe(template_df.limit(0), count)

    index = CellIndex.train(candidates_df, candidate_count / CELL_SIZE)
    probe_sample = hash_sample(probes_df, "id", RECALL_SAMPLE_SIZE).toArrow()
    nprobe = _estimate_nprobe(
        index, probe_sample, candidates_df, count, template_df.schema
    )

    # Also search a small fallback set, in case a probe's cells have too few eligible candidates.
    fallback = _get_fallback_candidates(candidates_df, count)
    fallback_pairs_df = _map_vector_batches(
        probes_df, lambda rows: _exact_knn(rows, fallback, count), template_df.schema
    )
    indexed_df = _assign_to_cells(
        candidates_df.filter(~col("id").isin(fallback["id"].to_pylist())),
        index,
        1,
        False,
    )
    assignments_df = materialize(
        indexed_df.unionByName(_assign_to_cells(probes_df, index, nprobe, True))
    )

    def search_cell(cell: pa.Table) -> pa.Table:
        is_probe = cell["is_probe"]
        return _exact_knn(
            cell.filter(is_probe), cell.filter(pc.invert(is_probe)), count
        )

    groups = _split_skewed_cells(assignments_df, count).groupBy(
        "cell", "probe_part", "candidate_part"
    )
    return _top_k_per_probe(
        groups.applyInArrow(search_cell, template_df.schema).unionByName(
            fallback_pairs_df
        ),
        count,
    )


@dataclass(frozen=True)
class CellIndex:
    """A residual quantiser. A cell's centroid is the sum of one codeword from each codebook."""

    codebooks: tuple[np.ndarray, ...]

    @classmethod
    def train(cls, vectors_df: DataFrame, num_cells: float) -> CellIndex:
        """Fit each codebook on the residuals of all vectors after the previous codebooks."""
        num_codebooks = max(1, math.ceil(math.log(num_cells, MAX_CODEBOOK)))
        index = cls(())
        for _ in range(num_codebooks):
            points = Points(vectors_df, "id", "vector", index.residuals)
            clusters = fit_clusters(
                points,
                math.ceil(num_cells ** (1 / num_codebooks)),
                1,
                CONVERGENCE_THRESHOLD,
            )
            index = cls((*index.codebooks, clusters.centres))
        return index

    def residuals(self, points: np.ndarray) -> np.ndarray:
        for codebook in self.codebooks:
            points = points - codebook[nearest_centroids(points, codebook)]
        return points

    def nearest_cells(self, points: np.ndarray, width: int) -> np.ndarray:
        """Return up to `width` distinct cells per point, using beam search over the codebooks."""
        cells = np.zeros((len(points), 1), np.int64)
        residuals = points[:, None, :]
        point_indices = np.arange(len(points))[:, None]
        for codebook in self.codebooks:
            costs = squared_distances(residuals.reshape(-1, points.shape[1]), codebook)
            beam, code = np.divmod(
                _smallest_k_indices(costs.reshape(len(points), -1), width),
                len(codebook),
            )
            cells = cells[point_indices, beam] * len(codebook) + code
            residuals = residuals[point_indices, beam] - codebook[code]
        return cells


def _smallest_k_indices(costs: np.ndarray, count: int) -> np.ndarray:
    """Return the column indices of the `count` smallest costs in each row."""
    count = min(count, costs.shape[1])
    return np.argpartition(costs, count - 1, axis=1)[:, :count]


def _iter_slices(length: int, size: int = 256) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))


def _map_vector_batches(
    rows: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(pa.table(batch)).to_batches()

    return rows.select("id", "owner", "vector").mapInArrow(map_batches, schema)


def _exact_knn(
    probes: pa.Table,
    candidates: pa.Table,
    count: int,
    fields: tuple[str, ...] = ("id", "owner"),
) -> pa.Table:
    """Return each probe's `count` nearest candidates from other owners, with `fields` of both."""
    probe_indices = match_indices = np.zeros(0, np.int64)
    distances = np.zeros(0)
    if probes.num_rows and candidates.num_rows:
        probe_vectors = to_matrix(probes["vector"])
        candidate_vectors = to_matrix(candidates["vector"])
        owners = pc.unique(probes["owner"])
        probe_owners = pc.index_in(probes["owner"], owners).to_numpy()
        candidate_owners = (
            pc.index_in(candidates["owner"], owners).fill_null(-1).to_numpy()
        )
        top_k = []
        for chunk in _iter_slices(len(probe_vectors)):
            costs = squared_distances(probe_vectors[chunk], candidate_vectors)
            costs[probe_owners[chunk, None] == candidate_owners] = np.inf
            top_k.append(_smallest_k_indices(costs, count).copy())
        top_k = np.concatenate(top_k)
        probe_indices, column_indices = np.nonzero(
            probe_owners[:, None] != candidate_owners[top_k]
        )
        match_indices = top_k[probe_indices, column_indices]
        distances = np.linalg.norm(
            probe_vectors[probe_indices] - candidate_vectors[match_indices], axis=1
        )
    match_columns = {
        f"match_{name}": candidates[name].take(match_indices) for name in fields
    }
    probe_columns = {name: probes[name].take(probe_indices) for name in fields}
    return pa.table({**probe_columns, **match_columns, "distance": distances})


def _top_k_per_probe(pairs_df: DataFrame, count: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("id").orderBy("distance", "match_id"))
    return pairs_df.withColumn("rank_no", rank).filter(col("rank_no") <= count)


def _estimate_nprobe(
    index: CellIndex,
    probe_sample: pa.Table,
    candidates_df: DataFrame,
    count: int,
    pair_schema: StructType,
) -> int:
    """Estimate the minimum cells per probe needed to reach `TARGET_RECALL` on the sample."""
    vector_type = candidates_df.schema["vector"].dataType
    id_type = pair_schema["id"].dataType
    schema = StructType().add("id", id_type).add("vector", vector_type)
    schema.add("match_id", id_type).add("match_vector", vector_type).add(
        "distance", "double"
    )
    pairs_df = _map_vector_batches(
        candidates_df,
        lambda rows: _exact_knn(probe_sample, rows, count, ("id", "vector")),
        schema,
    )
    ground_truth = _top_k_per_probe(pairs_df, count).toArrow()
    if not ground_truth.num_rows:
        return 1
    probe_vectors = to_matrix(ground_truth["vector"])
    match_cells = index.nearest_cells(to_matrix(ground_truth["match_vector"]), 1)
    nprobe = 1
    while (index.nearest_cells(probe_vectors, nprobe) == match_cells).any(
        axis=1
    ).mean() < TARGET_RECALL:
        nprobe = math.ceil(nprobe * 1.4)
    return nprobe


def _get_fallback_candidates(candidates_df: DataFrame, count: int) -> pa.Table:
    """Return a small set with `count` other-owner candidates for any probe, if that many exist."""
    sample = candidates_df.orderBy(xxhash64("id")).limit(2 * count).toArrow()
    owners = sample["owner"].to_pylist()
    top_owner = max(owners, key=owners.count)
    if owners.count(top_owner) <= count:
        return sample
    other_candidates = (
        candidates_df.filter(col("owner") != top_owner)
        .orderBy("id")
        .limit(count)
        .toArrow()
    )
    return pa.concat_tables(
        [sample.filter(pc.equal(sample["owner"], top_owner)), other_candidates]
    )


def _assign_to_cells(
    rows: DataFrame, index: CellIndex, width: int, is_probe: bool
) -> DataFrame:
    """Replicate each row once for each of its `width` nearest cells."""

    def add_cells(table: pa.Table) -> pa.Table:
        points = to_matrix(table["vector"])
        cells = np.concatenate(
            [
                index.nearest_cells(points[chunk], width)
                for chunk in _iter_slices(len(points))
            ]
        )
        replicated = table.take(np.repeat(np.arange(len(points)), cells.shape[1]))
        return replicated.append_column("cell", pa.array(cells.ravel()))

    schema = StructType([*rows.select("id", "owner", "vector").schema]).add(
        "cell", "long"
    )
    return _map_vector_batches(rows, add_cells, schema).withColumn(
        "is_probe", lit(is_probe)
    )


def _split_skewed_cells(assignments_df: DataFrame, count: int) -> DataFrame:
    """Salt skewed cells with `probe_part` and `candidate_part` to limit the size of each group.

    No codebook can separate duplicate vectors. A probe can only use the first few duplicates from
    other owners, so dropping the rest does not change any returned distance.
    """
    is_probe = col("is_probe")

    def find_skewed_cells(rows: DataFrame) -> DataFrame:
        side_filters = {"probe_parts": is_probe, "candidate_parts": ~is_probe}
        salt_counts = [
            (floor(count_if(cond) / MAX_GROUP) + 1).alias(name)
            for name, cond in side_filters.items()
        ]
        return (
            rows.groupBy("cell").agg(*salt_counts).filter(greatest(*side_filters) > 1)
        )

    if find_skewed_cells(assignments_df).isEmpty():
        return assignments_df.withColumns(
            {"probe_part": lit(0), "candidate_part": lit(0)}
        )

    def limit_per_group(rows: DataFrame, limit: int, *group_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*group_cols).orderBy("id"))
        return (
            rows.withColumn("_rank", rank).filter(col("_rank") <= limit).drop("_rank")
        )

    pruned_df = limit_per_group(
        limit_per_group(assignments_df.filter(~is_probe), count, "vector", "owner"),
        2 * count,
        "vector",
    )
    assignments_df = materialize(assignments_df.filter(is_probe).unionByName(pruned_df))

    salted_df = assignments_df.join(find_skewed_cells(assignments_df), "cell", "left")
    for side, is_on_side in {"probe": is_probe, "candidate": ~is_probe}.items():
        num_salts = coalesce(f"{side}_parts", lit(1))
        hashed_salt = array(pmod(xxhash64("id"), num_salts))
        all_salts = sequence(lit(0), num_salts - 1)
        salt = explode(when(is_on_side, hashed_salt).otherwise(all_salts))
        salted_df = salted_df.withColumn(f"{side}_part", salt)
    return salted_df.drop("probe_parts", "candidate_parts")
