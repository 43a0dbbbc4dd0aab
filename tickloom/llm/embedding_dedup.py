"""Embedding near-duplicate detection: filter pairs on binary codes, then verify by exact cosine.

1. Random-hyperplane LSH assigns vectors to cells (hash buckets), using enough hash tables that a
   matching pair is likely to share a cell.
2. Only the binary codes are shuffled to the cells. A pair becomes a candidate if the upper
   confidence bound of its estimated cosine similarity meets the threshold.
3. Full vectors are joined back for the candidates, and cosines are computed in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_set,
    concat,
    exists,
    forall,
    lit,
    lpad,
    posexplode,
    size,
    unhex,
    when,
    xxhash64,
)

from tickloom.llm.binary_codes import CODE_SCHEMA, QuantizedVectors, rotation
from tickloom.llm.duplicates import (
    LINK_REPORT_SCHEMA,
    group_exact_duplicates,
    build_link_report,
    with_duplicate_groups,
)
from tickloom.llm.tiles import map_tiles
from tickloom.operators.samples import hash_sample
from tickloom.storage.scratch import materialize, materialize_with_cleanup

# Sample size for detecting large groups, and the minimum number of sampled vectors per group.
CENTRE_SAMPLE, MIN_SAMPLED_MEMBERS = 512, 4
# Similar pairs almost always collide in the first few tables, so screening shuffles only those keys.
_SCREENED_KEYS = 8
_PAIRS_PER_BATCH = 8192
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CosineSearchConfig:
    """Configuration for the cosine similarity search.

    `miss_rate` is the probability that a pair exactly at `threshold` shares no cell; more similar
    pairs are missed far less often. `cell_size` is the approximate number of vectors per cell. The
    upper confidence bound is `deviations` standard deviations above the estimated cosine.
    """

    threshold: float = 0.9
    miss_rate: float = 0.005
    cell_size: int = 1024
    deviations: float = 4.5
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_rate < 1):
            raise ValueError("the threshold and the miss rate must lie between 0 and 1")

    def layout(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of hash tables and hyperplanes per table for `num_vectors` vectors."""
        num_planes = (max(num_vectors - 1, 0) // self.cell_size).bit_length()
        miss_prob = 1 - (1 - math.acos(self.threshold) / math.pi) ** num_planes
        return (
            math.ceil(math.log(self.miss_rate, miss_prob)) if miss_prob else 1
        ), num_planes


def find_near_duplicate_vectors(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    search: CosineSearchConfig = CosineSearchConfig(),
) -> DataFrame:
    """Group vectors whose cosine similarity meets the threshold. Pairs below it are never linked.

    Returns one row per integer id with `n_links` (the number of other vectors directly linked to
    it), `component_id` (the smallest id in its connected component) and `kept` (whether its id
    equals `component_id`).

    Vectors that are null, empty or all zero, or contain a null or non-finite element, have no links.
    Vectors of different dimensions are never linked. Rows with a null id are dropped, and duplicate
    ids are deduplicated to one of their valid vectors. Other columns are ignored, and empty input
    returns an empty result.
    """
    vectors = df.select(
        col(id_column).cast("long"), col(vector_column).cast("array<double>")
    )
    vectors = vectors.toDF("id", "vector").filter(col("id").isNotNull())
    vectors = vectors.withColumn("digest", _digest_if_valid(col("vector")))

    def build_result() -> DataFrame:
        digests = materialize(
            vectors.groupBy("id").agg(F.max("digest").alias("digest"))
        )
        exact_groups = group_exact_duplicates(digests)
        deduped = vectors.repartition("id").dropDuplicates(["id", "digest"])
        deduped = materialize(
            deduped.join(exact_groups, ["id", "digest"]).drop("digest")
        )
        codes = materialize(_encode_vectors(deduped, search))
        link_reports = _find_cell_links(codes, deduped, search).unionByName(
            _find_clique_links(codes)
        )
        return with_duplicate_groups(digests, exact_groups, link_reports).select(
            col("id").alias(id_column),
            "n_links",
            "component_id",
            (col("id") == col("component_id")).alias("kept"),
        )

    return materialize_with_cleanup(df.sparkSession, build_result)


def _digest_if_valid(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    hex_hashes = [
        lpad(F.hex(xxhash64(lit(salt), vector)), 16, "0") for salt in range(2)
    ]
    return when(
        is_finite & exists(vector, lambda x: x != 0), unhex(concat(*hex_hashes))
    )


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows and their L2-normalized vectors for each distinct vector dimension."""
    dimensions = pc.list_value_length(batch["vector"])
    for dimension in pc.unique(dimensions):
        rows = batch.filter(pc.equal(dimensions, dimension))
        matrix = _to_scaled_matrix(rows["vector"])
        yield rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_group_centroids(vectors: DataFrame, threshold: float) -> list[np.ndarray]:
    """Return the unit centroid of each near-duplicate group large enough to appear in a sample."""
    sample = hash_sample(vectors, "id", CENTRE_SAMPLE).select("vector").toArrow()
    centroids = []
    for batch in sample.combine_chunks().to_batches():
        for _, unit_vectors in _group_by_dimension(batch):
            is_similar = unit_vectors @ unit_vectors.T >= threshold
            while (
                in_group := is_similar[is_similar.sum(axis=1).argmax()].copy()
            ).sum() >= MIN_SAMPLED_MEMBERS:
                vector_sum = unit_vectors[in_group].sum(axis=0)
                centroids.append(vector_sum / np.linalg.norm(vector_sum))
                is_similar[:, in_group] = False
    return centroids


def _encode_vectors(vectors: DataFrame, search: CosineSearchConfig) -> DataFrame:
    """Compute each vector's binary code, LSH `keys` (one per hash table) and `clique`.

    By the triangle inequality, vectors within half the threshold angle of the same centroid are all
    linked to each other. They form a clique, whose links are counted without pairwise comparison.
    """
    num_tables, num_planes = search.layout(vectors.count())
    centroids = _find_group_centroids(vectors, search.threshold)
    half_angle_cosine = math.sqrt((1 + search.threshold) / 2) + _ROUNDING_TOLERANCE

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_rotation = cache(partial(rotation, seed=search.seed))
        for rows, unit_vectors in chain.from_iterable(
            map(_group_by_dimension, batches)
        ):
            num_rows, dimension = unit_vectors.shape
            rng = np.random.default_rng([search.seed, dimension, num_planes])
            sign_bits = (
                unit_vectors @ rng.standard_normal((dimension, num_tables * num_planes))
                > 0
            )
            keys = sign_bits.reshape(num_rows, num_tables, num_planes) @ (
                1 << np.arange(num_planes)
            )
            clique_ids = np.full(num_rows, -1)
            for clique_id, centroid in enumerate(centroids):
                if len(centroid) == dimension:
                    clique_ids[
                        (clique_ids < 0)
                        & (unit_vectors @ centroid >= half_angle_cosine)
                    ] = clique_id
            yield pa.record_batch(
                {
                    "id": rows["id"],
                    "copies": rows["copies"],
                    "keys": pa.array(
                        list(keys + (dimension << num_planes)), pa.list_(pa.int64())
                    ),
                    "clique": pa.array(clique_ids, mask=clique_ids < 0),
                    **QuantizedVectors.encode(
                        unit_vectors @ get_rotation(dimension), search.seed
                    ).columns(),
                }
            )

    schema = (
        f"id BIGINT, copies BIGINT, keys ARRAY<BIGINT>, clique BIGINT, {CODE_SCHEMA}"
    )
    return vectors.mapInArrow(encode_batches, schema)


def _find_candidate_pairs(
    tile: pa.RecordBatch, search: CosineSearchConfig
) -> Iterator[np.ndarray]:
    """Yield row indices of candidate pairs that share neither a clique nor an earlier table's cell."""
    codes = QuantizedVectors.read(tile)
    blocks = tile["block"].to_numpy()
    low_block = tile["low"][0].as_py()
    high_block = tile["high"][0].as_py()
    low_rows = np.flatnonzero(blocks == low_block)
    high_rows = np.flatnonzero(blocks == high_block)
    if not len(low_rows) or not len(high_rows):
        return
    is_candidate = codes[low_rows].may_reach(
        codes[high_rows], search.threshold, search.deviations
    )
    indices = np.nonzero(
        np.triu(is_candidate, 1) if low_block == high_block else is_candidate
    )
    pairs = np.stack([low_rows[indices[0]], high_rows[indices[1]]])
    earlier_keys = (
        tile["keys"].flatten().to_numpy().reshape(tile.num_rows, len(tile["keys"][0]))
    )
    clique_ids = tile["clique"].fill_null(-1).to_numpy()
    for start in range(0, pairs.shape[1], _PAIRS_PER_BATCH):
        left, right = chunk = pairs[:, start : start + _PAIRS_PER_BATCH]
        same_clique = (clique_ids[left] == clique_ids[right]) & (clique_ids[left] >= 0)
        yield chunk[
            :, ~same_clique & (earlier_keys[left] != earlier_keys[right]).all(axis=1)
        ]


def _find_cell_links(
    codes: DataFrame, vectors: DataFrame, search: CosineSearchConfig
) -> DataFrame:
    def screen_candidates(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_candidate = np.zeros(tile.num_rows, bool)
        for pairs in _find_candidate_pairs(tile, search):
            is_candidate[pairs] = True
        yield tile.select(["id", "cell"]).filter(is_candidate)

    def verify_candidates(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        matrix = _to_scaled_matrix(tile["vector"])
        norms, links = np.linalg.norm(matrix, axis=1), []
        for pairs in _find_candidate_pairs(tile, search):
            cosines = np.einsum("ij,ij->i", *matrix[pairs]) / norms[pairs].prod(axis=0)
            links.append(pairs[:, cosines >= search.threshold])
        if links:
            yield build_link_report(
                tile["id"].to_numpy(), tile["copies"].to_numpy(), *np.hstack(links)
            )

    capacity = 2 * search.cell_size
    members = _explode_to_cells(codes.drop("copies"))
    members = members.withColumn("keys", F.slice("keys", 1, _SCREENED_KEYS))
    candidates = map_tiles(
        members, capacity, screen_candidates, "id BIGINT, cell BIGINT"
    )
    cells_by_id = candidates.groupBy("id").agg(collect_set("cell").alias("cells"))
    with_vectors = materialize(
        codes.join(cells_by_id, "id").join(vectors.select("id", "vector"), "id")
    )
    candidates = (
        _explode_to_cells(with_vectors)
        .filter(array_contains("cells", col("cell")))
        .drop("cells")
    )
    return map_tiles(candidates, capacity, verify_candidates, LINK_REPORT_SCHEMA)


def _explode_to_cells(codes: DataFrame) -> DataFrame:
    """Explode to one row per vector and cell, truncating `keys` to the preceding hash tables."""
    cell_columns = {
        "cell": col("key") * size("keys") + col("table"),
        "keys": F.slice("keys", 1, col("table")),
        "load": lit(1),
    }
    exploded = codes.select("*", posexplode("keys").alias("table", "key"))
    return exploded.withColumns(cell_columns).drop("table", "key")


def _find_clique_links(codes: DataFrame) -> DataFrame:
    members = codes.filter(col("clique").isNotNull())
    # Safe to broadcast: there is at most one clique per MIN_SAMPLED_MEMBERS sampled vectors.
    clique_stats = members.groupBy("clique").agg(
        F.sum("copies").alias("all"), F.min("id").alias("mate")
    )
    return members.join(broadcast(clique_stats), "clique").select(
        "id", (col("all") - col("copies")).alias("links"), "mate"
    )
