"""Pipeline tests on a corpus with injected edge cases. The texts and email address are synthetic."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, mutate_words, generate_words, split_words
from tests.llm.test_language import SYLLABLES
from tests.llm.test_packing import compute_expected_pieces
from tests.support import assert_rows, append_rows, to_tuples
from tickloom.llm.tables import DOCUMENTS
from tickloom.operators.conform import to_struct_type


def make_test_corpus():
    rng, rows = Random(0), []
    for doc_id in range(60):
        language = list(SYLLABLES)[doc_id % 2]
        words = generate_words(rng, 30_000 if doc_id == 5 else 200, SYLLABLES[language])
        rows.append((doc_id, " ".join(words), language, [None, "a", "b"][doc_id % 3]))
    rows[3] = (3, rows[3][1] + " kim@example.org", None, None)
    near_duplicate = " ".join(mutate_words(rng, split_words(rows[1][1]), 2))
    dirty_rows = [
        (60, rows[0][1].upper()),
        (61, near_duplicate),
        (62, None),
        (63, ""),
        (64, "12 34"),
    ]
    return rows, [*dirty_rows, (None, rows[4][1]), rows[2]]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows, dirty_rows = make_test_corpus()
    rows, outputs = clean_rows + dirty_rows, {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, documents(spark, rows), str(tmp_path))
        assert (
            name == "packing"
            or result.columns == to_struct_type(DOCUMENTS.schema).names
        )
        outputs[name] = rows = to_tuples(result)

    def count_ids(name):
        return Counter(row[0] for row in outputs[name])

    assert count_ids("language_id") == Counter([*range(62), None, 2])
    assert count_ids("near_duplicates") == Counter(range(60))
    expected_texts = {
        row[0]: row[1].replace("kim@example.org", "[EMAIL]") for row in clean_rows
    }
    assert {row[0]: row[1] for row in outputs["personal_data"]} == expected_texts
    assert all(
        row[1] == expected_texts[row[0]] and row[4] == len(row[1])
        for row in outputs["source_mix"]
    )
    # The null source is capped at three times its 4,000 words; source "a" gets about 9,900.
    copy_counts = [
        {count_ids("source_mix")[doc_id] for doc_id in range(start, 60, 3)}
        for start in (0, 1)
    ]
    assert copy_counts == [{3}, {2, 3}]
    assert_rows(
        [row[:5] for row in outputs["packing"]],
        compute_expected_pieces(outputs["source_mix"]),
    )


@pytest.mark.parametrize(
    "name, kept", [("near_duplicates", 3), ("source_mix", 1), ("packing", 7)]
)
def test_downstream_stages_handle_unfiltered_input(spark, tmp_path, name, kept):
    rows = [(1, None), (2, ""), (3, "text")] * 2 + [(None, "text")]
    stage = dict(corpus_pipeline.STAGES)[name]
    assert stage(spark, documents(spark, rows), str(tmp_path)).count() == kept


def test_empty_corpus_returns_no_rows_and_restores_config(spark, tmp_path):
    append_rows(tmp_path, DOCUMENTS, [])
    spark.conf.unset(corpus_pipeline.BATCH_BYTES_SETTING)
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
    assert spark.conf.get(corpus_pipeline.BATCH_BYTES_SETTING, None) is None
