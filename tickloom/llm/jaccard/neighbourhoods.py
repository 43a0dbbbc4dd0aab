"""Candidate filtering and initial region assignment for the pivot-based join.

Almost all document pairs in a corpus are at Jaccard distance 1, so pivots sampled from the whole
corpus are equidistant from nearly everything and cannot partition it. Two lower bounds on the
distance (a shared-shingle count filter and a prefix filter) first narrow the search to
neighbourhoods in which distances vary. Neither filter produces false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    conv,
    count,
    desc,
    explode,
    posexplode,
    substring,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tickloom.llm.jaccard.shingles import mark_run_starts, compute_shingle_sets
from tickloom.llm.words import SLICE_ROWS, slice_text_batches
from tickloom.storage.scratch import materialize

SHINGLES_PER_TASK = 1_000_000
# For sorting, each posting is packed into a 64-bit integer: bucket, key and the text's row index.
_KEY_BITS = 32
_ROW_INDEX_BITS = (SLICE_ROWS - 1).bit_length()
_BUCKET_SHIFT = _KEY_BITS + _ROW_INDEX_BITS
_OWNER_BYTES = 7
# Shuffle payload from one task to one bucket: 32-bit values (keys or counts) and their owners.
_POSTINGS_SCHEMA = "bucket INT, numbers BINARY, owners BINARY"


def find_candidate_sets(
    texts: DataFrame, summaries: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Return the `digest` of each set sharing at least `threshold` of its shingles with other sets.

    The remaining sets can only match their exact duplicates. Shingles are shuffled as 32-bit keys
    within a bucket. A key collision only makes a shingle look shared, so it can cause a false
    positive but never a false negative.
    """
    total_shingles = summaries.agg(F.sum("size")).first()[0] or 1
    num_buckets = min(
        math.ceil(total_shingles / SHINGLES_PER_TASK), 1 << (64 - _BUCKET_SHIFT)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield from _build_postings(
                compute_shingle_sets(batch["text"], width), num_buckets
            )

    shared_counts = (
        texts.select("text")
        .mapInArrow(emit_postings, _POSTINGS_SCHEMA)
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(
            lambda batches: _count_shared(batches, num_buckets), _POSTINGS_SCHEMA
        )
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(_sum_counts, "owner BIGINT, shared BIGINT")
    )
    owner = conv(F.hex(substring("digest", 1, _OWNER_BYTES)), 16, 10).cast("long")
    distinct_sets = (
        summaries.select("digest", "size").distinct().withColumn("owner", owner)
    )
    return (
        distinct_sets.join(shared_counts, "owner")
        .filter(_meets_threshold("shared", threshold))
        .select("digest")
    )


def assign_initial_regions(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set `id` and initial `region`, with the set's lower region ids as `tags`.

    Uses prefix filtering, with shingles ordered globally from rarest to most frequent. The suffix
    starting at the first shingle that two linked sets share covers at least `threshold` of each
    set, so a set is only assigned to the regions of shingles with a suffix that long. Shingles with
    the same minimum document id map to one region, which keeps a near-duplicate group in very few
    regions. Boilerplate shingles sort last, so they do not form regions.
    """
    postings = shingle_sets.select("id", "size", explode("shingles").alias("shingle"))
    doc_freqs = postings.groupBy("shingle").agg(
        count("*").alias("holders"), xxhash64(F.min("id")).alias("region")
    )
    most_frequent_first = Window.partitionBy("id").orderBy(
        desc("holders"), desc("region")
    )
    return (
        # Join against a materialized table so AQE can split partitions skewed by a hot shingle.
        postings.join(
            materialize(doc_freqs.filter(col("holders") > 1)).hint("shuffle_hash"),
            "shingle",
        )
        .groupBy("id", "size", "holders", "region")
        .count()
        .withColumn("remaining", F.sum("count").over(most_frequent_first))
        .filter(_meets_threshold("remaining", threshold))
        .groupBy("id")
        .agg(array_sort(collect_set("region")).alias("regions"))
        .select("id", "regions", posexplode("regions").alias("place", "region"))
        .select("id", "region", F.slice("regions", 1, col("place")).alias("tags"))
    )


def _meets_threshold(count_column: str, threshold: Fraction) -> Column:
    return (
        col(count_column) * threshold.denominator >= col("size") * threshold.numerator
    )


def _build_postings(
    shingle_sets: list[np.ndarray], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Pack shingles into postings by bucket, using a hash of each shingle's set as its owner.

    A shingle that occurs in several of the sets is emitted once with owner 0, so hot shingles do not
    skew a bucket. Its actual owners are emitted in a separate row without keys.
    """
    sets_by_owner = {
        int.from_bytes(xxh3_128_digest(shingles)[:_OWNER_BYTES], "big"): shingles
        for shingles in shingle_sets
    }
    owners = np.fromiter(sets_by_owner, np.int64)
    hashes = np.concatenate(list(sets_by_owner.values())).view(np.uint64)
    row_indices = np.repeat(
        np.arange(len(owners), dtype=np.uint64), list(map(len, sets_by_owner.values()))
    )
    bucket_ids = (hashes >> _KEY_BITS) * np.uint64(num_buckets) >> _KEY_BITS
    keys = hashes & ((1 << _KEY_BITS) - 1)
    postings = np.sort(
        bucket_ids << _BUCKET_SHIFT | keys << _ROW_INDEX_BITS | row_indices
    )

    is_run_start = mark_run_starts(postings >> _ROW_INDEX_BITS)
    is_singleton = is_run_start & np.roll(is_run_start, -1)
    bucket_ids = postings >> _BUCKET_SHIFT
    row_indices = postings & (SLICE_ROWS - 1)
    keys = (postings >> _ROW_INDEX_BITS).astype(np.uint32)
    is_shared_start = is_run_start & ~is_singleton
    yield _pack_postings(
        bucket_ids[is_shared_start],
        keys[is_shared_start],
        np.zeros(is_shared_start.sum(), np.int64),
    )
    yield pa.record_batch(
        {
            "bucket": pa.array([owners[0] % num_buckets], pa.int32()),
            "numbers": pa.nulls(1, pa.binary()),
            "owners": [owners[np.sort(row_indices[~is_singleton])].tobytes()],
        }
    )
    # Sort by owner so that repeated owners compress well in the shuffle.
    singletons = np.sort(
        (bucket_ids << _BUCKET_SHIFT | row_indices << _KEY_BITS | keys)[is_singleton]
    )
    row_indices = (singletons >> _KEY_BITS) & (SLICE_ROWS - 1)
    yield _pack_postings(
        singletons >> _BUCKET_SHIFT, singletons.astype(np.uint32), owners[row_indices]
    )


def _pack_postings(
    bucket_ids: np.ndarray, numbers: np.ndarray, owners: np.ndarray
) -> pa.RecordBatch:
    starts = np.flatnonzero(mark_run_starts(bucket_ids))

    def to_binary_array(values: np.ndarray) -> pa.Array:
        offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        return pa.Array.from_buffers(pa.binary(), len(starts), buffers)

    buckets = bucket_ids[starts].astype(np.int32)
    return pa.record_batch(
        {
            "bucket": buckets,
            "numbers": to_binary_array(numbers),
            "owners": to_binary_array(owners),
        }
    )


def _unpack_postings(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one bucket's numbers, their owners, and the owners from rows with null `numbers`."""
    numbers = bytearray()
    owners = bytearray()
    keyless_owners = bytearray()
    for batch in batches:
        for row in batch.to_pylist():
            if row["numbers"] is None:
                keyless_owners += row["owners"]
            else:
                numbers += row["numbers"]
                owners += row["owners"]
    owners = np.frombuffer(owners, np.int64)
    keyless_owners = np.frombuffer(keyless_owners, np.int64)
    return np.frombuffer(numbers, np.uint32), owners, keyless_owners


def _count_shared(
    batches: Iterator[pa.RecordBatch], num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield an upper bound on how many of a bucket's shingles each owner shares with other owners."""
    keys, owners, keyless_owners = _unpack_postings(batches)
    postings = np.sort(
        keys.astype(np.uint64) << _KEY_BITS | np.arange(len(keys), dtype=np.uint64)
    )
    owners = owners[postings.astype(np.uint32)]
    is_run_start = mark_run_starts(postings >> _KEY_BITS)
    run_ids = np.cumsum(is_run_start)
    is_shared = np.zeros(len(run_ids) + 1, bool)
    is_shared[run_ids[mark_run_starts(owners) & ~is_run_start]] = True
    unique_owners, counts = np.unique(
        np.append(owners[is_shared[run_ids]], keyless_owners), return_counts=True
    )
    # Owners are uniformly distributed hashes, so range partitioning gives balanced buckets.
    yield _pack_postings(
        unique_owners // (256**_OWNER_BYTES // num_buckets + 1),
        counts.astype(np.uint32),
        unique_owners,
    )


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, owners, _ = _unpack_postings(batches)
    owners, owner_indices = np.unique(owners, return_inverse=True)
    yield pa.record_batch(
        {"owner": owners, "shared": np.bincount(owner_indices, counts).astype(np.int64)}
    )
