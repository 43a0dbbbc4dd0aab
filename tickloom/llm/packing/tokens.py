"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tickloom.llm.words import TokenizedTexts, slice_text_batches

SEQUENCE_TOKENS = 4096
DEFAULT_TOKENIZER = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")
MAX_REMEMBERED_WORDS = 800_000

_WORDS_PER_CALL = 256
# Latin-1 only: other letters can normalize to end in a combining mark, which would be tokenized
# together with the punctuation.
_PUNCTUATED_WORD_PATTERN = r"^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,;:!?]$"
_PROBE_TEXT = (
    "It's 12 o'clock.\n\tThe Café, THE end; (so)  what?! Yes: no! Or? é Straße "
)


def tokenize_into_pieces(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    tokenizer_path: str | None = None,
    end_id: int = 1,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each document, append `end_id` and split the result if it exceeds `capacity`.

    Each row has the document id, the `piece` index, its `start` and `length` in tokens, and its
    `ids` as little-endian uint32 values. `tokenizer_path` is a file for the `tokenizers` library
    and defaults to one in TOKENIZER_DIR. The file is broadcast, so executors don't need a copy.

    A null or empty text produces only `end_id`. Duplicate rows and rows with null ids each produce
    their own pieces. Other columns are ignored, and empty input returns no rows.
    """
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(
        {"file": Path(path).read_bytes()}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, so the word cache persists too.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = CachingEncoder(
                Tokenizer.from_buffer(tokenizer_bc.value["file"])
            )
        end_token = np.array(end_id, ID_TYPE).tobytes()
        piece_bytes = capacity * ID_TYPE.itemsize
        for batch in slice_text_batches(batches):
            encoded_docs = (
                ids + end_token
                for ids in tokenizer_bc.value["encoder"].encode(batch["text"])
            )
            row_indices, piece_indices, pieces = zip(
                *[
                    (row_index, piece_index, ids[start : start + piece_bytes])
                    for row_index, ids in enumerate(encoded_docs)
                    for piece_index, start in enumerate(range(0, len(ids), piece_bytes))
                ]
            )
            yield pa.record_batch(
                {
                    "id": batch["id"].take(np.array(row_indices)),
                    "piece": np.array(piece_indices, np.int32),
                    "start": np.array(piece_indices, np.int64) * capacity,
                    "length": np.fromiter(map(len, pieces), np.int64)
                    // ID_TYPE.itemsize,
                    "ids": pa.array(pieces, pa.binary()),
                }
            )

    texts_df = docs_df.select(id_column, text_column).toDF("id", "text")
    schema = (
        texts_df.select("id").schema.toDDL()
        + ", piece INT, start LONG, length LONG, ids BINARY"
    )
    return texts_df.mapInArrow(tokenize_batches, schema).withColumnRenamed(
        "id", id_column
    )


class CachingEncoder:
    """Wraps a tokenizer and caches token ids per distinct word when it is safe to do so.

    Caching is safe if the tokenizer has an end-of-word suffix, drops whitespace and is
    case-insensitive. Otherwise each text is encoded in full.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        # The same model without normalization, which is a no-op for words containing only a-z.
        self._bare_tokenizer = Tokenizer(tokenizer.model)
        self._bare_tokenizer.pre_tokenizer = WhitespaceSplit()
        self._goes_by_words = False
        if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
            tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
            self._ends_word = np.array([token.endswith(suffix) for token in tokens])
            self._goes_by_words = self._by_words(
                pa.array([_PROBE_TEXT])
            ) == _encode_texts(tokenizer, [_PROBE_TEXT])

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._goes_by_words:
            return self._by_words(texts)
        return _encode_texts(self._tokenizer, texts.fill_null("").to_pylist())

    def _by_words(self, texts: pa.Array) -> list[bytes]:
        words = TokenizedTexts.of(texts)
        parts = pa.concat_arrays(
            _split_trailing_punctuation(words.vocabulary)
        ).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        vocab_size = len(words.vocabulary)
        ids = pc.binary_join_element_wise(ids[:vocab_size], ids[vocab_size:], b"").take(
            words.places
        )
        ids_by_text = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(words.counts)), ids
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding any cache misses.

        Frequent words are cached early, so nothing is evicted once the cache is full.
        """
        entries = self._known.filter(pc.is_in(self._known["word"], words))
        new_entries = self._learn(
            words.filter(pc.invert(pc.is_in(words, entries["word"])))
        )
        if 0 < len(new_entries) <= MAX_REMEMBERED_WORDS - len(self._known):
            self._known = pa.concat_tables([self._known, new_entries])
        entries = pa.concat_tables([entries, new_entries])
        return entries["ids"].combine_chunks().take(pc.index_in(words, entries["word"]))

    def _learn(self, words: pa.Array) -> pa.Table:
        ascii_alpha, unicode_alpha, non_alpha = [], [], []
        for word in words.to_numpy(zero_copy_only=False):
            (
                non_alpha
                if not word.isalpha()
                else ascii_alpha if word.isascii() else unicode_alpha
            ).append(word)
        ids = chain(
            self._together(ascii_alpha, self._bare_tokenizer),
            self._together(unicode_alpha, self._tokenizer),
            _encode_texts(self._tokenizer, non_alpha),
        )
        return pa.table(
            [ascii_alpha + unicode_alpha + non_alpha, list(ids)],
            schema=self._known.schema,
        )

    def _together(self, words: list[str], tokenizer: Tokenizer) -> Iterator[bytes]:
        """Encode words in batches, splitting on end-of-word tokens if there is one per word."""
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            (ids,) = _encode_texts(tokenizer, [" ".join(batch)])
            word_ends = np.flatnonzero(self._ends_word[np.frombuffer(ids, ID_TYPE)]) + 1
            if len(word_ends) == len(batch):
                byte_ranges = pairwise([0, *(word_ends * ID_TYPE.itemsize).tolist()])
                yield from (ids[low:high] for low, high in byte_ranges)
            else:
                yield from _encode_texts(self._tokenizer, batch)


def _encode_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> list[bytes]:
    """Encode texts one at a time, since an `Encoding` uses far more memory than its ids."""
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False) for text in texts
    )
    return [np.array(encoding.ids, ID_TYPE).tobytes() for (encoding,) in encodings]


def _split_trailing_punctuation(words: pa.Array) -> list[pa.Array]:
    """Split each word into a normalized form with the same ids and its trailing punctuation."""
    has_punctuation = pc.match_substring_regex(words, _PUNCTUATED_WORD_PATTERN)
    stems = pc.if_else(has_punctuation, pc.utf8_slice_codeunits(words, 0, -1), words)
    punctuation = pc.if_else(has_punctuation, pc.utf8_slice_codeunits(words, -1), "")
    return [
        pc.if_else(pc.ascii_is_alpha(stems), pc.ascii_lower(stems), stems),
        punctuation,
    ]
