"""Count-based sliding and tumbling windows per key, and the rows that they evict.

Each output row is the input row that triggered it, with additional columns. An evicted row is
attached to the row that displaced it, and a batch to its last row, so results can be ordered and
windowed again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.arrays import array_tail
from tickloom.functions.columns import ColumnOrName, as_column
from tickloom.operators.conform import to_struct_type
from tickloom.operators.sequences import (
    POSITION,
    WindowContext,
    OrderedRows,
    cumulative_window,
)

# Window functions build an array for every row. Above this batch size, a groupBy is cheaper.
MAX_WINDOWED_BATCH = 16


def validate_window_size(size: int, minimum: int = 1) -> None:
    if size < minimum:
        raise ValueError(f"the window size must be at least {minimum}, not {size}")


def add_row_numbers(events: OrderedRows) -> DataFrame:
    """Add each row's 1-based `position` within its key."""
    return events.frame().emit()


def sliding(
    events: OrderedRows, size: int, keep_short: bool = False, **values: ColumnOrName
) -> DataFrame:
    """Return each row with arrays of its key's last `size` values, oldest first.

    Each keyword argument maps an output array name to its source column. The first rows of a key
    have partial windows and are dropped unless `keep_short` is set.
    """
    validate_window_size(size)
    df = events.frame(before=size - 1).with_recent(size, **values).emit()
    if not keep_short:
        return df.where(col(POSITION) >= size)
    return df.withColumns({name: array_tail(name, col(POSITION)) for name in values})


def get_evicted_rows(
    events: OrderedRows, size: int, **values: ColumnOrName
) -> DataFrame:
    """Return each row that evicts an older one from a window of `size`, with the evicted values."""
    validate_window_size(size)
    context = events.frame(before=size)
    df = context.emit(
        {name: context.lag(value, size) for name, value in values.items()}
    )
    return df.where(col(POSITION) > size)


def batches(
    events: OrderedRows, size: int, keep_short: bool = False, **values: ColumnOrName
) -> DataFrame:
    """Return the last row of each consecutive batch of `size`, with `batch_no` and value arrays.

    A key's partial last batch is dropped unless `keep_short` is set.
    """
    validate_window_size(size)
    context = events.frame(before=size - 1, after=int(keep_short))
    context = context.with_columns({"batch_no": expr(f"({POSITION} - 1) div {size}")})
    is_batch_end = col(POSITION) % size == 0
    if size > MAX_WINDOWED_BATCH:
        df = _aggregate_batches(context, values)
        return df if keep_short else df.where(is_batch_end)
    context = context.with_recent(size, **values)
    if not keep_short:
        return context.emit().where(is_batch_end)
    batch_length = (col(POSITION) - 1) % size + 1
    return (
        context.emit({"_is_last": context.lead(POSITION).isNull()})
        .where(is_batch_end | col("_is_last"))
        .withColumns({name: array_tail(name, batch_length) for name in values})
        .drop("_is_last")
    )


def _aggregate_batches(
    context: WindowContext, values: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Build batches with a groupBy, reusing the existing partitioning to avoid a shuffle."""
    item = struct(
        POSITION, *[as_column(value).alias(name) for name, value in values.items()]
    )
    grouped_df = context.rows.groupBy(*context.events.group, "batch_no").agg(
        max_by(struct(*context.rows.columns), POSITION).alias("_closing"),
        sort_array(collect_list(item)).alias("_items"),
    )
    batch_context = replace(context, rows=grouped_df.select("_closing.*", "_items"))
    return batch_context.emit({name: col("_items")[name] for name in values}).drop(
        "_items"
    )


def tumbling(events: OrderedRows, size: int, item: ColumnOrName) -> DataFrame:
    """Explode each full batch, repeating its last row for each `item` with a 1-based `slot_no`."""
    batches_df = batches(events, size, _items=item)
    exploded_df = batches_df.select(
        "*", posexplode("_items").alias("slot_no", "item")
    ).drop("_items")
    return exploded_df.withColumn("slot_no", col("slot_no") + 1)


def sliding_stats(events: OrderedRows, size: int, value_col: str) -> DataFrame:
    """Return each row with the `count`, `total`, `low` and `high` of its key's last `size` values.

    The cost per row does not depend on `size`. Rows are grouped into tiles of `size`, so a window
    is a suffix of one tile followed by a prefix of the next, and both are running aggregates
    (van Herk, 1992). Nothing is subtracted, so a very large value causes no floating-point error
    in later windows. Nulls count towards the window size but are excluded from the aggregates.
    """
    validate_window_size(size)
    context = events.frame(before=size - 1)
    context = context.with_columns({"_tile": expr(f"({POSITION} - 1) div {size}")})
    tile_window = Window.partitionBy(*context.events.group, "_tile")
    aggregates = {"count": count, "total": F.sum, "low": F.min, "high": F.max}
    suffix_window = cumulative_window(tile_window.orderBy(desc(POSITION)))
    prefix_window = cumulative_window(tile_window.orderBy(POSITION))
    context = context.with_columns(
        {
            f"_{name}": agg_fn(value_col).over(suffix_window)
            for name, agg_fn in aggregates.items()
        }
    )
    context = context.with_columns(
        {
            name: agg_fn(value_col).over(prefix_window)
            for name, agg_fn in aggregates.items()
        }
    )
    spans_two_tiles = col(POSITION) % size != 0
    # Equivalent to the context's ordering, but written to share the sort of `prefix_window`.
    cross_tile_window = Window.partitionBy(*context.events.group).orderBy(
        "_tile", POSITION
    )
    prev_tile_stats = {
        f"_{name}": when(
            spans_two_tiles, lag(f"_{name}", size - 1).over(cross_tile_window)
        )
        for name in aggregates
    }
    combined_stats = {
        "count": col("count") + coalesce("_count", lit(0)),
        "total": coalesce(col("_total") + col("total"), "total", "_total"),
        "low": least("_low", "low"),
        "high": greatest("_high", "high"),
    }
    return (
        context.emit(prev_tile_stats).withColumns(combined_stats).drop(*prev_tile_stats)
    )


Chunk = dict[str, object]


def apply_to_chunks(
    events: OrderedRows,
    size: int,
    fields: Sequence[str],
    predicate: Callable[[Chunk], bool],
    mapper: Callable[[Chunk], dict],
    schema: StructType | str,
) -> DataFrame:
    """Apply user-defined Python functions to each chunk of `size` rows, including a partial one.

    A chunk is a dict with the value of each key column and, for each of `fields`, a list of its
    values, oldest first. `mapper` converts each chunk that matches `predicate` into a dict with the
    fields of `schema`. Values do not pass through pandas, so 64-bit integers keep full precision
    and null stays distinct from NaN.
    """
    context = events.frame(before=size - 1, after=1)
    array_cols = {f"_{field}_values": field for field in fields}
    chunks_df = batches(context, size, keep_short=True, **array_cols).select(
        *context.events.key,
        *[col(name).alias(field) for name, field in array_cols.items()],
    )
    result_schema = to_arrow_schema(to_struct_type(schema))

    def process_batches(
        chunk_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches:
            results = [mapper(chunk) for chunk in batch.to_pylist() if predicate(chunk)]
            yield pa.RecordBatch.from_pylist(results, schema=result_schema)

    return chunks_df.mapInArrow(process_batches, schema)
