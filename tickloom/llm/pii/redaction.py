"""Score candidate PII spans with boosted trees and redact those above a calibrated threshold."""

from __future__ import annotations

import codecs
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    exists,
    exp,
    explode,
    format_string,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from tickloom.llm.pii.arrays import let, scan
from tickloom.llm.pii.boosting import (
    BoostedTrees,
    fit_boosted_trees,
    fit_calibration,
    sigmoid,
)
from tickloom.llm.pii.candidates import (
    GENERATORS,
    extract_candidates,
    features,
    is_standard_format,
    get_candidate_kind,
)

MAX_TRAINING_CANDIDATES = 20_000
_MIN_OVERLAP = 0.8
_HOLDOUT_INTERVAL = 4
_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, their calibration, and each generator's probability threshold for redaction."""

    trees: BoostedTrees
    slope: float
    intercept: float
    thresholds: list[float]

    def chance(self, candidate: Column) -> Column:
        margin = let(
            features(candidate),
            lambda feature_vector: self.trees.margin(feature_vector),
        )
        return 1 / (1 + exp(-(self.slope * margin + self.intercept)))


def fit_span_model(
    labelled_df: DataFrame,
    *,
    miss_cost: float = 1.0,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
) -> SpanModel:
    """Train on rows of `text` and ground-truth `spans`, each with a `start` and an `end`.

    Samples at most `max_candidates` candidates, labelling one positive if its intersection over
    union with a true span is at least `_MIN_OVERLAP`. A quarter is held out to calibrate the
    probabilities and pick each generator's minimum-cost threshold, where a false negative costs
    `miss_cost` false positives. Null texts and spans are treated as empty. Raises `ValueError`
    unless the training split has both positive and negative candidates.
    """
    candidate = col("candidate")
    start = candidate["start"]
    end = candidate["start"] + length(candidate["value"])

    def has_min_overlap(span: Column) -> Column:
        intersection = least(end, span["end"]) - greatest(start, span["start"])
        union = greatest(end, span["end"]) - least(start, span["start"])
        return intersection >= _MIN_OVERLAP * union

    sample = (
        labelled_df.select(
            "text", "spans", explode(extract_candidates(col("text"))).alias("candidate")
        )
        .select(
            features(candidate),
            coalesce(exists("spans", has_min_overlap), lit(False)),
            candidate["generator"],
            pmod(xxhash64("text"), _HOLDOUT_INTERVAL) == 0,
            xxhash64("text", "candidate").alias("draw"),
        )
        .orderBy("draw")
        .take(max_candidates)
    )
    if len({label for _, label, _, is_holdout, _ in sample if not is_holdout}) < 2:
        raise ValueError("the labelled texts must give both right and wrong proposals")
    feature_matrix, labels, generator_indices, is_holdout, _ = map(
        np.array, zip(*sample)
    )
    trees = fit_boosted_trees(feature_matrix[~is_holdout], labels[~is_holdout])
    margins = trees.margins(feature_matrix)
    slope, intercept = fit_calibration(margins[is_holdout], labels[is_holdout])
    probabilities = sigmoid(slope * margins + intercept)
    holdout_masks = (
        is_holdout & (generator_indices == index) for index in range(len(GENERATORS))
    )
    thresholds = [
        _find_min_cost_threshold(probabilities[mask], labels[mask], miss_cost)
        for mask in holdout_masks
    ]
    return SpanModel(trees, slope, intercept, thresholds)


def find_personal_data(
    docs_df: DataFrame, model: SpanModel, text_column: str = "text"
) -> DataFrame:
    """Add the detected PII `spans` and the `redacted` text, overwriting columns with those names.

    Each span has a `start` and an exclusive `end` in code points, a `kind`, the model probability
    `chance`, and a `standard` format flag. Standard spans are always kept, even if they overlap.
    Other spans are kept if the model accepts them and no other span contains them. In `redacted`,
    each run of overlapping spans is replaced with the first span's kind, such as `[EMAIL]`.

    Null text has no spans and stays null. Each text is searched in full within its own row, so
    there is no shuffle, duplicate rows are preserved and empty input gives an empty result.
    """
    text = col(text_column)
    spans = let(
        coalesce(text, lit("")),
        lambda non_null_text: _detect_spans(non_null_text, model),
    )
    return docs_df.withColumn("spans", spans).withColumn(
        "redacted", _redact_text(text, col("spans"))
    )


def _detect_spans(text: Column, model: SpanModel) -> Column:
    def score_candidate(candidate: Column) -> Column:
        """Build a scored struct that sorts by start, then longest, standard and most specific first."""
        return struct(
            candidate["start"].alias("start"),
            (-length(candidate["value"])).alias("minus_length"),
            (~is_standard_format(candidate)).alias("added"),
            (-candidate["generator"]).alias("minus_generator"),
            model.chance(candidate).alias("chance"),
            get_candidate_kind(candidate).alias("kind"),
            lit(model.thresholds)[candidate["generator"]].alias("threshold"),
        )

    def is_accepted(scored: Column) -> Column:
        return ~scored["added"] | (scored["chance"] >= scored["threshold"])

    def to_span(scored: Column) -> Column:
        return struct(
            scored["start"].alias("start"),
            (scored["start"] - scored["minus_length"]).alias("end"),
            scored["kind"].alias("kind"),
            scored["chance"].alias("chance"),
            (~scored["added"]).alias("standard"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span["standard"] | (span["end"] > max_ends[i])
            )

        return let(_running_max_end(spans), filter_spans)

    accepted = F.filter(
        transform(extract_candidates(text), score_candidate), is_accepted
    )
    return let(transform(sort_array(accepted), to_span), drop_nested_spans)


def _running_max_end(spans: Column) -> Column:
    """Return the maximum `end` preceding each sorted span, followed by the overall maximum."""
    return scan(spans["end"], lambda acc, end: greatest(acc, end))


def _redact_text(text: Column, spans: Column) -> Column:
    def replace_spans(precomputed: Column) -> Column:
        max_ends = precomputed["ends"]

        def slice_text(start: Column, end: Column) -> Column:
            segment_bytes = substring(
                precomputed["wide"], 4 * start + 1, 4 * (end - start)
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), segment_bytes), "UTF-32")

        def render_segment(span: Column, index: Column) -> Column:
            placeholder = format_string("[%s]", upper(span["kind"]))
            segment = concat(slice_text(max_ends[index], span["start"]), placeholder)
            return when(span["start"] >= max_ends[index], segment)

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, render_segment), ""), suffix)

    # UTF-32 uses four bytes per code point, so slicing does not rescan the text from the start.
    utf32_text = encode(make_valid_utf8(text), "UTF-32").alias("wide")
    precomputed = struct(utf32_text, _running_max_end(spans).alias("ends"))
    return when(size(spans) > 0, let(precomputed, replace_spans)).otherwise(text)


def _find_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the minimum-cost threshold, breaking ties by distance to the Bayes-optimal one."""

    def compute_cost(threshold: float) -> tuple[float, float]:
        accepted = probabilities >= threshold
        weighted_errors = (
            miss_cost * (labels & ~accepted).sum() + (accepted & ~labels).sum()
        )
        return weighted_errors, abs(threshold - 1 / (1 + miss_cost))

    return min((step / 100 for step in range(1, 100)), key=compute_cost)
