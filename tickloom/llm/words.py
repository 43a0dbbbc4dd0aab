"""Word tokenization and hashing. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count
from xxhash import xxh3_64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096


def word_count(text: Column) -> Column:
    """Count the words in `text`, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `SLICE_BYTES` of `text`, excluding each first row."""
    for batch in batches:
        _release_memory()
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_ids = (
            np.cumsum(np.maximum(sizes, SLICE_BYTES // SLICE_ROWS)) // SLICE_BYTES
        )
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)
    _release_memory()


def _release_memory() -> None:
    """Release unused Arrow memory so that reused workers do not retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts, flattened into indices into `vocabulary`."""

    vocabulary: pa.Array
    places: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten()
        is_non_empty = pc.greater(pc.binary_length(words), 0)
        encoded = words.filter(is_non_empty).dictionary_encode()
        text_indices = (
            pc.list_parent_indices(word_lists).filter(is_non_empty).to_numpy()
        )
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    @property
    def owners(self) -> np.ndarray:
        """The index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        encoded = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64)[self.places]


def extended(hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one word. The hash is sensitive to word order."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += next_word_hashes
    return mixed
