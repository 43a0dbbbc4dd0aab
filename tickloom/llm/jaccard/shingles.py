"""Convert documents to sets of hashed word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from tickloom.llm.words import TokenizedTexts, extended, slice_text_batches


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles, lowercasing ASCII.

    A text shorter than `width` words is a single shingle. A text that is null or has no words has
    no shingles.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    # Zero-pad after each text to complete short texts and stop shingles from spanning two texts.
    padded = np.zeros(len(words.places) + width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.places)) + width * words.owners] = words.hashes()
    shingles = padded[:-width]
    for offset in range(1, width):
        shingles = extended(shingles, padded[offset : offset - width])
    shingles = shingles.view(np.int64)
    starts = np.cumsum(words.counts + width) - words.counts - width
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_shingles = (
        np.sort(shingles[start : start + size]) for start, size in zip(starts, sizes)
    )
    return [hashes[mark_run_starts(hashes)] for hashes in sorted_shingles]


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def summarize_shingle_sets(
    texts: DataFrame, width: int, with_shingles: bool = False
) -> DataFrame:
    """Map `id` and `text` rows to the shingle set's `size` and 128-bit `digest` (null if empty)."""

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = compute_shingle_sets(batch["text"], width)
            digests = [
                xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ]
            columns = {
                "id": batch["id"],
                "size": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(digests, pa.binary()),
            }
            if with_shingles:
                columns["shingles"] = pa.array(shingle_sets, pa.list_(pa.int64()))
            yield pa.record_batch(columns)

    schema = (
        "id BIGINT, size BIGINT, digest BINARY"
        + ", shingles ARRAY<BIGINT>" * with_shingles
    )
    return texts.mapInArrow(summarize_batches, schema)
