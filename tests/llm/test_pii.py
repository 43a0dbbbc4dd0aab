"""Tests for PII detection and redaction against a Python regex reference. All values are synthetic."""

import hashlib
import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, expr

from tests.llm.corpus import documents, read_documents
from tests.support import assert_rows, append_rows, frame, get_physical_plan, to_tuples
from tickloom.llm.pii.boosting import fit_boosted_trees, fit_calibration, sigmoid
from tickloom.llm.pii.examples import generate_synthetic_examples
from tickloom.llm.pii.redaction import find_personal_data, fit_span_model
from tickloom.llm.queries import personal_data_spans
from tickloom.llm.tables import DOCUMENTS


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + index % 2), 10))
        for index, d in enumerate(digits(value)[::-1])
    )
    return 16 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}


def find_standard_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_query_detects_all_standard_format_spans(spark, sample_dir, tmp_path):
    rng = Random(0)
    fragments = (
        "a@b.c _ . @ - + 1 25 256 007 1.2.3.4 4111111111111111 +49 (0) é 𝛽 x@y.".split()
    )
    fragments += [" ", " ", "\n", "4111 1111-1111 1111", "+1 (202) 555-0100"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1500)]
    texts += [None, "", *(row[1] for row in read_documents(sample_dir))]
    append_rows(tmp_path, DOCUMENTS, enumerate(texts))
    rows = sorted(to_tuples(personal_data_spans(spark, tmp_path)))
    for text, (_, *counts, digest, spans) in zip(texts, rows, strict=True):
        expected = find_standard_spans(text)
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in FORMATS
        ], text
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest(), text
        assert [span for span in spans.split(",") if span in expected] == expected, text


def test_classifies_nonstandard_spans_by_format_and_context(spark, model):
    digest = "3f786850e387550fdab836ed7e6dc881de23001b"
    redactions = {
        "please call 2025550147 today": "please call [PHONE] today",
        "write to kim [at] example [dot] org": "write to [EMAIL]",
        "her SSN is 078-05-1120.": "her SSN is [SSN].",
        "from 2001:db8::8a2e at noon": "from [IP] at noon",
        f'token = "{digest}"': 'token = "[SECRET]"',
        "use password=hunter22 here": "use password=[SECRET] here",
    }
    non_pii_texts = [
        "please order 2025550147 today",
        f"see commit {digest} for more",
        "on 2025-03-04 at 12:30:45, version 3.14.15",
        "Note: something about internationalization and mode=automatic",
    ]
    expected = [*redactions.items(), *zip(non_pii_texts, non_pii_texts)]
    result = find_personal_data(
        documents(spark, [(1, text) for text, _ in expected]), model
    )
    assert_rows(result.select("text", "redacted"), expected)


def test_accuracy_on_unseen_examples(spark, model):
    examples = generate_synthetic_examples(spark, 2000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    result = find_personal_data(examples, model)
    is_correct = expr("truth.start = spans.start AND truth.end = spans.end").cast("int")
    assert result.agg(avg(is_correct)).first()[0] > 0.97


def test_edge_case_rows(spark, model):
    long_runs = "a" * 300_000 + " @ " + "1-" * 100_000 + " " + "1" * 100_000
    expected = [
        (None, None),
        ("", ""),
        *[("\ufeff𝛽 a@b.co\ufeff10.0.0.1", "\ufeff𝛽 [EMAIL]\ufeff[IP]")] * 2,
        ("mail x1.2.3.4@b.co.", "mail [EMAIL]."),
        (f"{long_runs} a@{'b.' * 50_000}c", f"{long_runs} [EMAIL]"),
        ("é a@b.co " * 3000, "é [EMAIL] " * 3000),
    ]
    result = find_personal_data(
        documents(spark, [(None, text) for text, _ in expected]), model
    )
    assert_rows(result.select("text", "redacted"), expected)
    assert_rows(find_personal_data(documents(spark, []), model), [])


def test_redaction_plan_has_no_python_udf_or_shuffle(spark, sample_dir, model):
    plan = get_physical_plan(
        find_personal_data(DOCUMENTS.load(spark, sample_dir), model)
    )
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_rejects_empty_training_set(spark):
    with pytest.raises(ValueError, match="both right and wrong"):
        fit_span_model(generate_synthetic_examples(spark, 0))


def test_boosted_trees_learn_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 6, (600, 3)).astype(float)
    labels = (features[:, 0] > 1) ^ (features[:, 1] > 3)
    trees = fit_boosted_trees(features, labels)
    assert ((trees.margins(features) > 0) == labels).all()
    df = frame(spark, "features ARRAY<DOUBLE>", zip(features))
    assert_rows(
        df.select(trees.margin(col("features"))), zip(trees.margins(features).tolist())
    )


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=20_000)
    slope, intercept = fit_calibration(
        4 * logits + 2, rng.random(len(logits)) < sigmoid(logits)
    )
    assert (slope, intercept) == pytest.approx((0.25, -0.5), abs=0.04)
