"""Compression-based language identification.

A text compresses best with a dictionary built from text in the same language. Each language has a
Zstandard raw-content dictionary. The language with the smallest compressed size is predicted, and
the prediction is rejected if its margin is too small.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    substring,
    when,
    xxhash64,
)

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 512
DICTIONARY_BYTES = 128 << 10
MAX_LANGUAGES = 512
MIN_MARGIN = 0.02
# Compress each window independently; otherwise a long text would act as its own dictionary.
WINDOW_BYTES = 2048
_EXCERPT_CHARS = 256
_COMPRESSION_LEVEL = 5
# Pad inputs because Zstandard leaves tiny ones uncompressed and skips matching in the last bytes.
_PADDING = bytes(32)
_LETTER_PATTERN = r"\p{L}"
_NORMALIZATION_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.whitespace).encode(),
    (string.ascii_lowercase + " " * len(string.whitespace)).encode(),
)
_IGNORED_BYTES = (string.digits + string.punctuation).encode()


def fit_dictionaries(
    labelled_df: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    *,
    sample_documents: int = SAMPLE_DOCUMENTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
    max_languages: int = MAX_LANGUAGES,
) -> dict[str, bytes]:
    """Build one dictionary per language from excerpts of at most `sample_documents` texts.

    Sampling is hash-based, so it is deterministic and duplicate texts count once. Rows with a null
    language or no letters are ignored, and empty input returns no dictionaries. Raises ValueError
    for more than `max_languages` labels, since every text is compressed once per language.
    """
    texts_df = labelled_df.select(language_column, text_column).toDF("language", "text")
    texts_df = texts_df.filter(
        col("language").isNotNull() & col("text").rlike(_LETTER_PATTERN)
    )
    texts_df = texts_df.withColumn("draw", xxhash64("language", "text"))
    counts_df = texts_df.groupBy("language").agg(
        approx_count_distinct("draw").alias("count")
    )
    counts = counts_df.limit(max_languages + 1).toArrow()
    if len(counts) > max_languages:
        raise ValueError(f"{language_column} has more than {max_languages} values")

    doc_budget = ceil(dictionary_bytes / least("count", lit(sample_documents))).cast(
        "int"
    )
    length = greatest(doc_budget, lit(_EXCERPT_CHARS))
    start = (
        pmod("draw", greatest(F.length("text") - length + 1, lit(1))).cast("int") + 1
    )
    excerpts_df = (
        texts_df.join(
            broadcast(texts_df.sparkSession.createDataFrame(counts)), "language"
        )
        # Prefilter to about twice the sample size so common languages don't skew the window.
        .filter(pmod("draw", col("count")) < 2 * sample_documents)
        .select("language", "draw", substring("text", start, length))
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("language").orderBy("draw"))
        )
        .filter(col("place") <= sample_documents)
        .drop("place")
    )
    contents = defaultdict(bytearray)
    for language, _, excerpt in sorted(excerpts_df.collect()):
        contents[language] += _normalize_text(excerpt.encode())[1:]
    return {
        language: bytes(content[:dictionary_bytes])
        for language, content in contents.items()
    }


def identify_language(
    docs_df: DataFrame,
    dictionaries: Mapping[str, bytes],
    text_column: str = "text",
    *,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected` columns, replacing any with the same names.

    The score is the margin: the relative reduction in compressed size from the second-best language
    to the best, over the whole text. Rows with a margin below `min_margin` are rejected but keep
    their `lang_pred`. Ties are broken by language name. If there is only one language, it is
    compared against compression without a dictionary.

    Null texts and texts without letters are labelled `und`, scored 0 and rejected, as are all texts
    if there are no dictionaries. Rows are classified independently, so duplicates are preserved and
    empty input returns an empty DataFrame.
    """
    languages = sorted(dictionaries) or [UNDETERMINED]
    contents = [dictionaries.get(language, b"") for language in languages]
    contents += [b""] * (len(contents) < 2)

    @arrow_udf("language STRING, margin DOUBLE")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = list(map(_build_compressor, contents))
        labels = np.array([*languages, languages[0]], object)
        for texts in batches:
            sizes = _compute_compressed_sizes(texts, compressors)
            best, second_best = np.sort(sizes, axis=1)[:, :2].T
            predictions = np.where(
                second_best > 0, labels[sizes.argmin(axis=1)], UNDETERMINED
            )
            margins = (second_best - best) / np.maximum(second_best, 1)
            margins[sizes.argmin(axis=1) >= len(languages)] = 0
            fields = [pa.array(predictions, pa.string()), pa.array(margins)]
            yield pa.StructArray.from_arrays(fields, ["language", "margin"])

    result = classify(_to_binary_if_has_letters(col(text_column)))
    return docs_df.withColumns(
        {
            "lang_pred": result["language"],
            "score": result["margin"],
            "rejected": (result["margin"] < min_margin)
            | (result["language"] == UNDETERMINED),
        }
    )


def _to_binary_if_has_letters(text: Column) -> Column:
    return when(text.rlike(_LETTER_PATTERN), text).otherwise("").cast("binary")


def _normalize_text(text: bytes) -> bytes:
    """Pad with spaces and drop ASCII case, digits and punctuation, which carry little signal."""
    return text and b" %b " % text.translate(_NORMALIZATION_TABLE, _IGNORED_BYTES)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=WINDOW_BYTES,
        dict_size=len(content),
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = None
    if content:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compute_compressed_sizes(
    texts: pa.Array, compressors: list[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return the compressed size in bytes of each text per compressor, or 0 for empty texts."""
    sizes = np.zeros((len(texts), len(compressors)), np.int64)
    for i, text in enumerate(texts):
        normalized = _normalize_text(text.as_py())
        starts = range(0, len(normalized), WINDOW_BYTES)
        windows = [
            normalized[start : start + WINDOW_BYTES] + _PADDING for start in starts
        ]
        sizes[i] = [
            sum(map(len, map(compressor.compress, windows)))
            for compressor in compressors
        ]
    return sizes
