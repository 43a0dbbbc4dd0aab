"""SimHash fingerprinting and near-duplicate search (Charikar, 2002; Manku et al., 2007).

Uses only Spark built-in functions, so everything runs in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_position,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    least,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    xxhash64,
)

from tickloom.operators.components import connected_components
from tickloom.storage.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_cleanup,
)

FINGERPRINT_BITS = 64
MAX_TERM_WEIGHT = 12
MAX_TABLES = 128
BLOCK_SIZE = 512

_TERM_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Each 64-bit sum packs the counters for two bits. Total weight is at most the text length, so they fit.
_LANE_BITS = 32
_LANE_ONES = (1 << _LANE_BITS) + 1
_LANE_MASK = (1 << _LANE_BITS) - 1


def compute_fingerprints(
    docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each document's id and 64-bit SimHash `fingerprint`.

    Terms are the distinct lowercased words of the full text, without ASCII punctuation. Each
    fingerprint bit is the weighted majority of that bit across the term hashes, and ties give 0.
    Terms are weighted by length, capped at 12: longer words are rarer, and avoiding corpus
    statistics keeps fingerprints comparable across corpora.

    Null texts and texts with no terms get fingerprint 0. Duplicate rows are deduplicated, different
    texts with the same id produce one row each, and a null id is treated like any other id. Other
    columns are ignored, and empty input gives an empty result.
    """
    texts_df = docs_df.select(id_column, coalesce(text_column, lit(""))).toDF(
        "id", "text"
    )
    terms = array_distinct(split(lower("text"), _TERM_SEPARATORS))
    lane_sums = [
        expr(
            f"sum((shiftrightunsigned(hash, {lane}) & {_LANE_ONES}) * weight) AS lane_{lane}"
        )
        for lane in range(_LANE_BITS)
    ]
    bit_weights = [
        f"(shiftright(lane_{bit % _LANE_BITS}, {bit - bit % _LANE_BITS}) & {_LANE_MASK})"
        for bit in range(FINGERPRINT_BITS)
    ]
    bit_exprs = [
        f"if(2 * {bit_weight} > weight, shiftleft(1L, {bit}), 0)"
        for bit, bit_weight in enumerate(bit_weights)
    ]
    return (
        texts_df.select("id", xxhash64("text").alias("version"), terms.alias("terms"))
        .select("id", "version", explode_outer("terms").alias("term"))
        .select(
            "id",
            "version",
            xxhash64("term").alias("hash"),
            least(length("term"), lit(MAX_TERM_WEIGHT)).alias("weight"),
        )
        .groupBy("id", "version")
        .agg(F.sum("weight").alias("weight"), *lane_sums)
        .select(
            col("id").alias(id_column), expr(" | ".join(bit_exprs)).alias("fingerprint")
        )
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of bits that match between two fingerprints."""
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def find_near_fingerprints(
    fingerprints_df: DataFrame,
    id_column: str = "doc_id",
    *,
    radius: int = 3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """For each id and `fingerprint`, find the other rows within Hamming distance `radius`.

    Returns the neighbour count `n_near`, the smallest id among the row and its neighbours as
    `first_near_id`, and the smallest id in its connected component as `component_id`. The search
    is exact. Fingerprints are deduplicated first, and oversized buckets are split into blocks of
    about `block_size`, so no task holds a large group and no group is exploded into all its pairs.

    Null fingerprints have no neighbours, and duplicate rows count as neighbours of each other. Rows
    with a null id are counted and linked as usual, but null is never the smallest id. Other columns
    are ignored, and empty input gives an empty result. `fingerprints_df` is read twice.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(
            f"the radius must be from 0 to {FINGERPRINT_BITS - 1}, not {radius}"
        )
    fingerprints_df = fingerprints_df.select(id_column, "fingerprint").toDF(
        "id", "fingerprint"
    )

    def build_result() -> DataFrame:
        classes = fingerprints_df.dropna(subset="fingerprint").groupBy("fingerprint")
        classes = materialize(
            classes.agg(count("*").alias("copies"), F.min("id").alias("first_id"))
        )
        masks = build_table_masks(radius, classes.count())
        search_fn = partial(_search, masks=masks, radius=radius, block_size=block_size)
        neighbourhoods_df = _with_components(
            _find_neighbourhoods(classes, search_fn), search_fn
        )
        return fingerprints_df.join(neighbourhoods_df, "fingerprint", "left").select(
            col("id").alias(id_column),
            "fingerprint",
            coalesce("n_near", lit(0)).alias("n_near"),
            coalesce("first_near_id", "id").alias("first_near_id"),
            coalesce("component_id", "id").alias("component_id"),
        )

    return materialize_with_cleanup(fingerprints_df.sparkSession, build_result)


def build_table_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return a key bitmask per hash table, so fingerprints within `radius` share at least one key.

    When split into b blocks, two such fingerprints match on at least b - `radius` blocks. Each
    combination of that many blocks defines a table; masking them is equivalent to permuting them to
    the front. Uses just enough blocks for `num_fingerprints` unrelated fingerprints to rarely collide.
    """
    for num_blocks in range(radius + 1, FINGERPRINT_BITS + 1):
        key_bits = FINGERPRINT_BITS * (num_blocks - radius) // num_blocks
        if (
            1 << key_bits >= 8 * num_fingerprints
            or math.comb(num_blocks + 1, radius) > MAX_TABLES
        ):
            break
    boundaries = [
        1 << (FINGERPRINT_BITS * block // num_blocks) for block in range(num_blocks + 1)
    ]
    block_combinations = combinations(
        [high - low for low, high in pairwise(boundaries)], num_blocks - radius
    )
    return [
        mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
        for mask in map(sum, block_combinations)
    ]


def _find_neighbourhoods(
    classes: DataFrame, search_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return fingerprints with neighbouring rows. `centre` is the minimum fingerprint within the radius."""
    matches_df = search_fn(classes).select(
        "own.fingerprint",
        aggregate("near.copies", lit(0).cast("long"), lambda acc, x: acc + x).alias(
            "copies"
        ),
        array_min("near.first_id").alias("first_id"),
        array_min("near.fingerprint").alias("centre"),
    )
    return materialize(
        matches_df.unionByName(classes.withColumn("centre", col("fingerprint")))
        .groupBy("fingerprint")
        .agg(
            (F.sum("copies") - 1).alias("n_near"),
            F.min("first_id").alias("first_near_id"),
            F.min("centre").alias("centre"),
            (count("centre") > 1).alias("has_neighbour"),
        )
        .filter(col("n_near") > 0)
    )


def _with_components(
    neighbourhoods_df: DataFrame, search_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add `component_id`, using a second search over the fingerprints that have a neighbour.

    Fingerprints that share a centre are already connected, so only edges between centres are emitted.
    """
    edges_df = search_fn(
        neighbourhoods_df.filter("has_neighbour").select("fingerprint", "centre")
    ).select(
        col("own.centre").alias("a"), explode(array_distinct("near.centre")).alias("b")
    )
    components_df = connected_components(
        materialize(edges_df.filter("a < b").distinct()), in_jvm=True
    )
    # Materialize both join sides so that AQE can split the skewed partition of a giant component.
    roots_df = materialize(
        components_df.select(col("node").alias("centre"), "smallest")
    )
    with_root_df = neighbourhoods_df.join(roots_df, "centre", "left").withColumn(
        "root", coalesce("smallest", "centre")
    )
    with_root_df = materialize(
        with_root_df.select("fingerprint", "n_near", "first_near_id", "root")
    )
    component_ids_df = materialize(
        with_root_df.groupBy("root").agg(F.min("first_near_id").alias("component_id"))
    )
    return materialize(with_root_df.join(component_ids_df, "root").drop("root"))


def _search(
    classes: DataFrame, masks: Sequence[int], radius: int, block_size: int
) -> DataFrame:
    """Return each row (`own`) with its non-identical neighbours (`near`), one row per block searched."""
    masks_array = array(*[lit(mask).cast("long") for mask in masks])
    entries_df = classes.select(
        struct(*classes.columns).alias("entry"),
        posexplode(masks_array).alias("table", "mask"),
    ).select(
        "entry", "table", col("entry.fingerprint").bitwiseAND(col("mask")).alias("key")
    )
    buckets_df = entries_df.groupBy("table", "key").count().filter(col("count") > 1)
    buckets_df = buckets_df.select(
        "table", "key", ceil(col("count") / block_size).alias("blocks")
    )
    blocks_df = materialize(
        entries_df.join(
            broadcast_if_small(materialize(buckets_df), row_bytes=96), ["table", "key"]
        )
        .withColumn("block", pmod(xxhash64("entry.fingerprint"), col("blocks")))
        .groupBy("table", "key", "blocks", "block")
        .agg(collect_list("entry").alias("entries"))
    )
    replicated_df = blocks_df.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )
    join_keys = ["table", "key", "block", "partner"]
    partners_df = replicated_df.select(
        "table", "key", "partner", "block", "entries"
    ).toDF(*join_keys, "others")

    def is_first_match(other: Column) -> Column:
        """Check that the pair is within the radius and this is the first table where their keys match."""
        differing_bits = other["fingerprint"].bitwiseXOR(col("own.fingerprint"))
        key_matches = transform(
            masks_array, lambda mask: differing_bits.bitwiseAND(mask) == 0
        )
        is_first_table = array_position(key_matches, True) == col("table") + 1
        return bit_count(differing_bits).between(1, radius) & is_first_table

    return (
        replicated_df.join(partners_df, join_keys)
        .select("table", "others", explode("entries").alias("own"))
        .select("own", F.filter("others", is_first_match).alias("near"))
    )
