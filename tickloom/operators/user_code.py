"""Apply user-defined predicates and mappers to chunks without a per-chunk Python loop."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.operators.conform import to_struct_type
from tickloom.operators.sequences import OrderedRows
from tickloom.operators.windows import batches

# A batch of equal-length chunks: a vector per key column, and a matrix per field with one row per
# chunk, oldest value first. Columns with nulls use masked arrays, so integers keep full precision.
Chunks = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class ChunkRule:
    """A vectorized NumPy rule applied to each key's consecutive chunks of `size` rows.

    `predicate` returns a boolean per chunk, and `mapper` returns the columns of `schema` for the
    matching chunks. The optional `measure` computes shared values once and adds them to the input
    of both.
    """

    size: int
    fields: Sequence[str]
    predicate: Callable[[Chunks], np.ndarray]
    mapper: Callable[[Chunks], Chunks]
    schema: str
    measure: Callable[[Chunks], Chunks] | None = None

    def apply(self, events: OrderedRows, keep_short: bool = False) -> DataFrame:
        """Filter and map chunks. On a table, `keep_short` includes each key's partial last chunk."""
        context = events.frame(before=self.size - 1, after=int(keep_short))
        key = context.events.key
        array_cols = {f"_{field}_values": field for field in self.fields}
        schema = to_arrow_schema(to_struct_type(self.schema))
        # Capture only the callables: serializing `self` would make tasks load the planning code.
        measure = self.measure
        predicate = self.predicate
        mapper = self.mapper

        def process_batches(
            chunk_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in chunk_batches:
                lengths = pc.list_value_length(batch.columns[-1])
                for length in pc.unique(lengths):
                    sub_batch = batch.filter(pc.equal(lengths, length))
                    chunks = {name: _to_numpy(sub_batch[name]) for name in key}
                    for name, field in array_cols.items():
                        chunks[field] = _to_numpy(sub_batch[name].flatten()).reshape(
                            sub_batch.num_rows, -1
                        )
                    chunks |= measure(chunks) if measure else {}
                    mask = np.ma.filled(predicate(chunks), False)
                    if mask.any():
                        mapped = mapper({name: chunks[name][mask] for name in chunks})
                        yield pa.RecordBatch.from_pydict(dict(mapped), schema)

        chunks_df = batches(context, self.size, keep_short, **array_cols).select(
            *key, *array_cols
        )
        return chunks_df.mapInArrow(process_batches, self.schema)


def select_from_chunks(
    events: OrderedRows,
    size: int,
    fields: Sequence[str],
    predicate: Callable[[Column], Column],
    mapper: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Return the key and mapped columns of each matching full chunk, computed in the JVM.

    `predicate` and `mapper` receive the chunk as an array of structs of `fields`, oldest first.
    """
    context = events.frame(before=size - 1)
    chunk = col("_chunk")
    matched_df = batches(context, size, _chunk=struct(*fields)).where(predicate(chunk))
    mapped_cols = [column.alias(name) for name, column in mapper(chunk).items()]
    return matched_df.select(*context.events.key, *mapped_cols)


def _to_numpy(values: pa.Array) -> np.ndarray:
    non_null = values.drop_null().to_numpy(zero_copy_only=False)
    if not values.null_count:
        return non_null
    is_null = values.is_null().to_numpy(zero_copy_only=False)
    filled = np.zeros(len(values), non_null.dtype)
    filled[~is_null] = non_null
    return np.ma.array(filled, mask=is_null)
