"""Spark job for the Jaccard join: split oversized regions, then join each region within tasks."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.llm.duplicates import (
    LINK_REPORT_SCHEMA,
    group_exact_duplicates,
    with_duplicate_groups,
)
from tickloom.llm.jaccard.neighbourhoods import (
    find_candidate_sets,
    assign_initial_regions,
)
from tickloom.llm.jaccard.shingles import summarize_shingle_sets
from tickloom.llm.jaccard.voronoi import (
    MAX_PAIR_SHARE,
    PIVOT_SAMPLE_SIZE,
    JaccardSpace,
    to_region_members,
    make_subregion_id,
)
from tickloom.llm.tiles import map_tiles
from tickloom.operators.conform import to_struct_type, union_all
from tickloom.storage.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_cleanup,
)

BLOCK_SHINGLES = 1_000_000
# Each set counts as at least this many shingles, which caps the number of members per block.
MIN_LOAD = 2_000

_MEMBERS_SCHEMA = (
    "region BIGINT, id BIGINT, copies BIGINT, shingles ARRAY<BIGINT>, tags ARRAY<BIGINT>, "
    "load BIGINT, clique BIGINT, parent BIGINT, parent_load BIGINT"
)


def jaccard_join(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Returns one row per integer id with `n_shingles`, `component_id` (the smallest id in its
    connected component) and `n_links` (the number of other documents directly linked to it). The
    comparison uses integer arithmetic, so pairs exactly at the threshold are linked, and no link is
    missed unless two 64-bit shingle hashes collide.

    Counting links is quadratic in the size of a near-duplicate group. If `count_links` is False,
    `n_links` is omitted and members already known to be connected are not compared.

    A text shorter than `width` words is a single shingle. A text that is null or has no words has no
    shingles and no links. Long texts are not truncated. Rows with a null id are dropped, and
    duplicate ids are deduplicated to the text with the most shingles. Other columns are ignored, and
    empty input returns an empty result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )
    space = JaccardSpace(Fraction(threshold).limit_denominator(10**6))
    texts = docs.select(col(id_column).cast("long"), text_column).toDF("id", "text")
    texts = texts.where(col("id").isNotNull())

    def build_result() -> DataFrame:
        largest_set = F.max(struct("size", "digest")).alias("set")
        summaries = materialize(
            summarize_shingle_sets(texts, width)
            .groupBy("id")
            .agg(largest_set)
            .select("id", "set.*")
        )
        exact_groups = group_exact_duplicates(summaries)
        candidates = exact_groups.join(
            find_candidate_sets(texts, summaries, width, space.threshold), "digest"
        )
        shingle_sets = _materialize_shingle_sets(
            texts, broadcast_if_small(materialize(candidates), row_bytes=96), width
        )
        members = _split_large_regions(
            _build_initial_members(shingle_sets, space), space, block_shingles
        )
        link_reports = _join_regions(
            members, space, block_shingles, use_cliques=not count_links
        )
        return with_duplicate_groups(summaries, exact_groups, link_reports).select(
            col("id").alias(id_column),
            col("size").alias("n_shingles"),
            "component_id",
            *["n_links"] * count_links,
        )

    return materialize_with_cleanup(docs.sparkSession, build_result)


def _materialize_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    shingle_sets = summarize_shingle_sets(
        texts.join(candidates, "id", "left_semi"), width, with_shingles=True
    )
    shingle_sets = shingle_sets.join(candidates, ["id", "digest"]).drop("digest")
    return materialize(shingle_sets.repartition("id").dropDuplicates(["id"]))


def _build_initial_members(shingle_sets: DataFrame, space: JaccardSpace) -> DataFrame:
    members = shingle_sets.join(
        assign_initial_regions(shingle_sets, space.threshold), "id"
    )
    null_columns = dict.fromkeys(
        ("clique", "parent", "parent_load"), lit(None).cast("long")
    )
    load = greatest("size", lit(MIN_LOAD))
    return materialize(members.withColumns({"load": load, **null_columns}).drop("size"))


def _split_large_regions(
    members: DataFrame, space: JaccardSpace, capacity: int
) -> DataFrame:
    """Split regions level by level until each fits in a task or pivots no longer separate it."""
    finished_dfs = []
    while not (
        large_regions := materialize(_find_large_regions(members, capacity))
    ).isEmpty():
        large_regions = broadcast_if_small(large_regions, row_bytes=64)
        finished_dfs.append(members.join(large_regions, "region", "left_anti"))
        members = materialize(
            _split_regions_once(members.join(large_regions, "region"), space, capacity)
        )
    return union_all([*finished_dfs, members])


def _find_large_regions(members: DataFrame, capacity: int) -> DataFrame:
    region_stats = members.groupBy("region", "parent", "parent_load").agg(
        F.sum("load").alias("region_load"),
        count("*").alias("region_size"),
        F.min("id").alias("first_id"),
    )
    pair_share = F.pow(col("region_load") / col("parent_load"), 2)
    parent_window = Window.partitionBy(coalesce("parent", "region"))
    return (
        region_stats.where((col("region_load") > capacity) & (col("region_size") > 1))
        .withColumn(
            "pair_share", coalesce(F.sum(pair_share).over(parent_window), lit(0))
        )
        .where(col("pair_share") <= MAX_PAIR_SHARE)
        .select("region", "region_load", "region_size", "first_id")
    )


def _split_regions_once(
    members: DataFrame, space: JaccardSpace, capacity: int
) -> DataFrame:
    """Split each region once, replicating its sample to all blocks so they pick the same pivots."""
    schema = to_arrow_schema(to_struct_type(_MEMBERS_SCHEMA))

    def split_block(block: pa.Table) -> pa.Table:
        block_members = to_region_members(block.filter(pc.invert(block["is_sample"])))
        if not block_members:
            return schema.empty_table()
        region = block["region"][0].as_py()
        region_load = block["region_load"][0].as_py()
        sample = to_region_members(block.filter(block["is_sample"]).sort_by("id"))
        subregions = space.divide(region, block_members, space.choose_pivots(sample))
        clique_by_id = space.cliques(block_members, sample)
        output_rows = [
            {
                **member._asdict(),
                "region": subregion_id,
                "load": max(len(member.shingles), MIN_LOAD),
                "clique": clique_by_id.get(member.id),
                "parent": region,
                "parent_load": region_load,
            }
            for subregion_id, subregion_members in subregions.items()
            for member in subregion_members
        ]
        return pa.Table.from_pylist(output_rows, schema)

    num_blocks = ceil(col("region_load") / capacity)
    is_sampled = pmod(xxhash64("region", "id"), col("region_size")) < PIVOT_SAMPLE_SIZE
    sample_df = members.where(is_sampled | (col("id") == col("first_id")))
    sample_df = sample_df.withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
    blocked_df = members.withColumn("block", pmod(xxhash64("id"), num_blocks))
    combined_df = blocked_df.withColumn("is_sample", lit(False)).unionByName(
        sample_df.withColumn("is_sample", lit(True))
    )
    return combined_df.groupBy("region", "block").applyInArrow(
        split_block, _MEMBERS_SCHEMA
    )


def _join_regions(
    members: DataFrame, space: JaccardSpace, capacity: int, use_cliques: bool
) -> DataFrame:
    def join_tile(tile: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        region, tile_members = tile["cell"][0].as_py(), to_region_members(tile)
        if tile["low"][0] != tile["high"][0]:
            tags = [
                make_subregion_id(region, f"block {block}")
                for block in tile["block"].to_pylist()
            ]
            tile_members = [
                member.tagged(tag) for member, tag in zip(tile_members, tags)
            ]
        return space.join(region, tile_members)

    cells = members.withColumnRenamed("region", "cell").drop("parent", "parent_load")
    cells = cells.withColumn("clique", when(lit(use_cliques), col("clique")))
    member_links = cells.select(
        "id", lit(1).alias("links"), col("clique").alias("mate")
    )
    member_links = member_links.where(col("id") != col("mate"))
    representative_links = member_links.withColumn("id", col("mate")).distinct()
    return union_all(
        [
            map_tiles(cells, capacity, join_tile, LINK_REPORT_SCHEMA),
            member_links,
            representative_links,
        ]
    )
