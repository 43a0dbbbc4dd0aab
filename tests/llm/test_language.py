"""Tests for language identification on held-out documents."""

import zlib
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_words, read_documents
from tests.support import assert_rows, append_rows, to_tuples
from tickloom.llm.language import fit_dictionaries, identify_language
from tickloom.llm.queries import document_languages
from tickloom.llm.tables import DOCUMENTS

# Syllables for two synthetic languages.
SYLLABLES = {"north": "ta ko ri men sul va", "south": "bé chu dra fil gou zy"}


def generate_text(language, num_words, seed=0):
    return " ".join(generate_words(Random(seed), num_words, SYLLABLES[language]))


def test_held_out_accuracy_without_label_leakage(spark, medium_dir, tmp_path):
    rows = read_documents(medium_dir)
    held_out = {row[0] for row in rows if zlib.crc32(str(row[0]).encode()) % 4 == 2}
    result = {row[0]: row for row in to_tuples(document_languages(spark, medium_dir))}
    assert {doc_id for doc_id, row in result.items() if row[1]} == held_out
    assert (
        np.mean([result[n][2] == lang for n, _, lang, *_ in rows if n in held_out])
        > 0.98
    )
    assert np.mean([row[4] for row in result.values()]) < 0.02
    assert all(0 <= row[3] <= 1 for row in result.values())

    append_rows(
        tmp_path,
        DOCUMENTS,
        [(*row[:2], "xx") if row[0] in held_out else row for row in rows],
    )
    assert_rows(document_languages(spark, tmp_path), result.values())


def test_edge_case_rows(spark):
    labelled = [
        (1, generate_text(language, 3000), language) for language in SYLLABLES
    ] * 2
    labelled += [(2, None, "none"), (3, "123", "digits"), (4, "unlabelled", None)]
    dictionaries = fit_dictionaries(documents(spark, labelled))
    assert set(dictionaries) == set(SYLLABLES)
    expected = [
        *[(text, "und", True) for text in (None, "", " 12 + 3! ")],
        *[(generate_text("south", 30, seed=1).upper(), "south", False)] * 2,
        (
            generate_text("north", 2000, seed=2)
            + " "
            + generate_text("south", 200_000, seed=3),
            "south",
            False,
        ),
        ("Drafil gouzy.", "south", False),
        ("ни один словарь не помогает", "north", True),
    ]
    result = identify_language(
        documents(spark, [(None, row[0]) for row in expected]), dictionaries
    )
    assert_rows(result.select("text", "lang_pred", "rejected"), expected)
    assert dict(result.dtypes)["score"] == "double"


def test_zero_one_and_too_many_languages(spark):
    docs = documents(spark, [(1, generate_text("north", 50), "north")])
    empty_docs = documents(spark, [])
    assert fit_dictionaries(empty_docs) == {}
    assert_rows(identify_language(empty_docs, {}), [])
    assert_rows(
        identify_language(docs, {}).select("lang_pred", "score"), [("und", 0.0)]
    )
    result = identify_language(
        docs, {"north": generate_text("north", 3000, seed=1).encode()}
    )
    assert_rows(result.select("lang_pred", "rejected"), [("north", False)])
    with pytest.raises(ValueError, match="more than 0 values"):
        fit_dictionaries(docs, max_languages=0)
