"""Mix sources to target weights using a low-discrepancy schedule.

The mix is a sequence of slots, each holding one block of words. Each slot maps to a golden-ratio
point and is assigned to the source whose cumulative weight interval contains that point. Any
contiguous range of slots therefore holds each source in nearly its target proportion. A source's
n-th slot holds the n-th block of its documents, which are reshuffled every epoch.

Everything here uses built-in Spark functions and runs in the JVM. No single task holds all sources,
so this scales to high cardinalities, such as one source per host in a web crawl.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.llm.ordering import (
    get_bucket_count,
    hash_bucket,
    with_exclusive_prefix_sum,
)
from tickloom.llm.words import word_count
from tickloom.storage.scratch import broadcast_if_small, materialize

BLOCK_WORDS = 2048
MAX_EPOCHS = 3


def compute_document_sizes(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return a materialized DataFrame of each document's `doc_id`, `source` and `size` in words.

    Null texts have size 0, and null sources and ids are treated as ordinary values. Rows are
    deduplicated by id, keeping the largest. Other columns are ignored.
    """
    sizes_df = docs_df.select(id_column, word_count(col(text_column)), source_column)
    largest_row = F.max(struct("size", "source")).alias("row")
    sizes_df = (
        sizes_df.toDF("doc_id", "size", "source").groupBy("doc_id").agg(largest_row)
    )
    return materialize(sizes_df.select("doc_id", "row.source", "row.size"))


def compute_source_targets(
    sizes_df: DataFrame,
    weights_df: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
) -> DataFrame:
    """Return each `source` with its `source_size` and `target` word count.

    The budget, `share` times the total word count, is allocated in proportion to each source's
    `weight` in `weights_df`. Targets are capped at `max_epochs` times the source size, and the
    excess is redistributed. Weights for duplicate sources are summed. A source without a positive,
    finite weight gets a target of 0.
    """
    totals_df = sizes_df.groupBy("source").agg(F.sum("size").alias("source_size"))
    weight = col("weight").cast("double")
    weights_df = weights_df.filter((weight > 0) & (weight < math.inf)).select(
        "source", weight
    )
    sources_df = materialize(
        totals_df.unionByName(weights_df, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("source_size").alias("source_size"),
            zeroifnull(F.sum(weight)).alias("weight"),
        )
        .filter(col("source_size").isNotNull())
    )
    cap = max_epochs * col("source_size")
    target = least(
        weight * _solve_words_per_weight(sources_df, cap, share), cap.cast("double")
    )
    return sources_df.select("source", "source_size", target.alias("target"))


def mix_sources(
    sizes_df: DataFrame,
    targets_df: DataFrame,
    *,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Return the mix, with one row per document span assigned to a slot.

    Each row has the `slot`, the `offset` within it, the `doc_id`, the `epoch`, and the span's
    `start` and `length` in words. Slots are numbered consecutively from 0 and hold `block_words`
    words, except for each source's last slot. Each source contributes its target, rounded to a
    whole word, and uses all of its documents before repeating any.

    Documents without words are skipped, long documents span multiple slots, and empty input returns
    an empty mix. The order is deterministic and depends only on the ids and `seed`.
    """
    if block_words < 1:
        raise ValueError(f"a block needs at least one word, not {block_words}")
    sources_df = materialize(_allocate_source_intervals(targets_df, block_words))
    num_sources, num_slots, max_name_bytes = sources_df.agg(
        count("*"), F.max("end"), F.max(octet_length(col("source").cast("string")))
    ).first()
    schedule_df = _build_slot_schedule(sources_df, num_sources, num_slots or 0)
    sources_df = broadcast_if_small(sources_df, row_bytes=96 + (max_name_bytes or 0))
    blocks_df = _split_into_blocks(sizes_df, sources_df, block_words, seed)
    return blocks_df.join(schedule_df, ["begin", "block"]).select(
        "slot", "offset", "doc_id", "epoch", "start", "length"
    )


def compute_golden_ratio_stride(num_points: int) -> int:
    """Return the stride of the `num_points` lattice that best approximates golden-ratio points.

    The stride is coprime with `num_points`, so its multiples visit 0 to `num_points` - 1 once each
    and every source gets its exact slot count. Among strides near `num_points` / golden ratio, the
    one with the smallest continued fraction terms gives the most uniform distribution.
    """

    def sum_partial_quotients(stride: int) -> float:
        dividend, quotients = num_points, []
        while stride:
            quotients.append(dividend // stride)
            dividend, stride = stride, dividend % stride
        return sum(quotients) if dividend == 1 else math.inf

    estimate = (math.isqrt(5 * num_points * num_points) - num_points) // 2
    return min(range(max(estimate - 64, 1), estimate + 65), key=sum_partial_quotients)


def _integer_divide(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))


def _solve_words_per_weight(sources_df: DataFrame, cap: Column, share: float) -> float:
    """Solve for the words per unit weight at which the capped sources total `share` of all words.

    Each iteration runs one aggregation and redistributes the excess from sources at their `cap`.
    This is Newton's method on a concave function, so it converges in a few iterations regardless
    of the number of sources.
    """
    rate, prev_num_capped = 0.0, None
    while True:
        is_capped = col("weight") * rate >= cap
        num_capped, total_words, capped_words, uncapped_weight = sources_df.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return rate
        rate = max(rate, (share * total_words - capped_words) / uncapped_weight)
        prev_num_capped = num_capped


def _allocate_source_intervals(targets_df: DataFrame, block_words: int) -> DataFrame:
    """Assign each source a word `quota` and an interval [`begin`, `end`) of one point per block."""
    quota = F.round("target").cast("long")
    source_hash = xxhash64("source")
    quotas_df = targets_df.filter(quota > 0).select(
        "source", "source_size", quota.alias("quota")
    )
    num_blocks = _integer_divide(col("quota") + block_words - 1, block_words)
    bucket = hash_bucket(targets_df.sparkSession, source_hash)
    intervals_df = with_exclusive_prefix_sum(
        quotas_df,
        "begin",
        num_blocks,
        group=[],
        bucket=bucket,
        order=[source_hash, "source"],
    )
    return intervals_df.withColumn("end", col("begin") + num_blocks)


def _build_slot_schedule(
    sources_df: DataFrame, num_sources: int, num_slots: int
) -> DataFrame:
    """Return each `slot` with its source key (`begin`) and rank within that source (`block`)."""
    spark = sources_df.sparkSession
    slot = col("slot")
    # Bin the intervals into a grid with one cell per source, so the range join is an equi-join.
    cell_width = num_slots // max(num_sources, 1) + 1
    cells = sequence(
        _integer_divide(col("begin"), cell_width),
        _integer_divide(col("end") - 1, cell_width),
    )
    grid_df = sources_df.select("begin", "end", explode(cells).alias("cell"))
    point = (
        slot.cast("decimal(19)")
        * compute_golden_ratio_stride(num_slots)
        % max(num_slots, 1)
    ).cast("long")
    assignments_df = (
        spark.range(num_slots)
        .toDF("slot")
        .withColumn("point", point)
        .withColumn("cell", _integer_divide(col("point"), cell_width))
        .join(broadcast_if_small(grid_df, row_bytes=48), "cell")
        .filter((col("begin") <= col("point")) & (col("point") < col("end")))
        .select("slot", "begin")
    )
    bucket = _integer_divide(slot, num_slots // get_bucket_count(spark) + 1)
    return with_exclusive_prefix_sum(
        assignments_df, "block", lit(1), group=["begin"], bucket=bucket, order=[slot]
    )


def _split_into_blocks(
    sizes_df: DataFrame, sources_df: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs up to its quota and split them into blocks."""
    spark = sizes_df.sparkSession
    size = col("size")
    position = col("position")
    sources_df = sources_df.withColumnRenamed("source", "name")
    last_epoch = expr("CAST((quota - 1) div source_size AS INT)")
    doc_epochs_df = (
        sizes_df.filter(size > 0)
        .join(sources_df, col("source").eqNullSafe(col("name")))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .select("doc_id", "size", "begin", "quota", "epoch")
        .withColumn("draw", xxhash64("doc_id", "epoch", lit(seed)))
    )
    bucket = shiftleft(col("epoch").cast("long"), 32) + hash_bucket(spark, col("draw"))
    positions_df = with_exclusive_prefix_sum(
        doc_epochs_df,
        "position",
        size,
        group=["begin"],
        bucket=bucket,
        order=["draw", "doc_id"],
    )
    doc_end = least(position + size, "quota")
    spanned_blocks = sequence(
        _integer_divide(position, block_words),
        _integer_divide(doc_end - 1, block_words),
    )
    block_start = col("block") * block_words
    span_start = greatest(position, block_start)
    return (
        positions_df.filter(position < col("quota"))
        .withColumn("block", explode(spanned_blocks))
        .select(
            "begin",
            "block",
            "doc_id",
            "epoch",
            (span_start - block_start).alias("offset"),
            (span_start - position).alias("start"),
            (least(doc_end, block_start + block_words) - span_start).alias("length"),
        )
    )
