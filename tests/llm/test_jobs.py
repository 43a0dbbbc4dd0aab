"""End-to-end CLI tests for each job. All texts, chat turns and addresses are synthetic."""

import json
from collections import Counter

import pytest

from tests.llm.test_language import generate_text
from tests.support import assert_rows, append_rows, to_tuples
from tickloom.cli import main
from tickloom.llm import tables
from tickloom.llm.jobs import JOBS

NORTH = generate_text("north", 300)
SOUTH = generate_text("south", 300)
ROWS = [
    (1, NORTH, "north", "a"),
    (2, NORTH.upper(), "north", "a"),
    (3, SOUTH, "south", "b"),
]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job and reads its output as a downstream consumer would."""

    def run_job(job, **options):
        options["output"] = tmp_path / "out"
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([job, *flags], JOBS)
        return spark.read.parquet(str(tmp_path / "out" / "current"))

    return run_job


@pytest.fixture
def docs(tmp_path):
    return append_rows(tmp_path, tables.DOCUMENTS, ROWS)


def write_json_lines(path, records):
    path.write_text("\n".join(map(json.dumps, records)))
    return path


@pytest.mark.parametrize("job", ["group-texts", "group-fingerprints"])
def test_groups_duplicate_documents(run, docs, job):
    assert_rows(
        run(job, documents=docs).select("doc_id", "component_id"),
        [(1, 1), (2, 1), (3, 3)],
    )


def test_groups_embeddings_at_custom_threshold(run, tmp_path):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [-1.0, 0.0])]
    vectors = append_rows(tmp_path, tables.EMBEDDINGS, rows)
    result = run("group-embeddings", embeddings=vectors, threshold=0.7)
    assert_rows(result.filter("kept").select("vec_id"), [(1,), (3,)])


def test_applies_url_rules_from_csv(run, tmp_path):
    pages = append_rows(
        tmp_path, tables.PAGES, [(1, "http://a.example.org/x"), (2, "http://b.test/")]
    )
    (rules := tmp_path / "rules.csv").write_text(
        "verdict,host,path\nallow,example.org,/\n"
    )
    result = run("judge-pages", pages=pages, rules=rules, default="block")
    assert_rows(result.select("page_id", "verdict"), [(1, "allow"), (2, "block")])


def test_predicts_language_of_unlabelled_documents(run, docs, tmp_path):
    unlabelled = write_json_lines(
        tmp_path / "new.jsonl",
        [{"doc_id": 9, "text": generate_text("south", 50, seed=1)}],
    )
    result = run("label-languages", documents=unlabelled, labelled=docs)
    assert_rows(result.select("doc_id", "lang_pred", "rejected"), [(9, "south", False)])


def test_resampling_favours_target_distribution(run, docs, tmp_path):
    target = write_json_lines(tmp_path / "target.jsonl", [{"text": SOUTH}] * 50)
    result = run("resample", documents=docs, target=target, share=0.3)
    assert_rows(result.filter("selected").select("doc_id"), [(3,)])


def test_redaction_trains_on_labelled_spans_and_omits_original_text(run, tmp_path):
    spans = {"call": [{"start": 5, "end": 14}], "order": []}
    examples = [
        {"text": f"{cue} {555_000_000 + number}", "spans": spans[cue]}
        for cue in spans
        for number in range(100)
    ]
    texts = [(1, "call 555123456"), (2, "order 555123456"), (3, "to kim@example.org")]
    result = run(
        "redact",
        documents=append_rows(tmp_path, tables.DOCUMENTS, texts),
        labelled=write_json_lines(tmp_path / "spans.jsonl", examples),
    )
    rows_by_id = {row[0]: row for row in to_tuples(result.select("doc_id", "text"))}
    assert "555" not in rows_by_id[1][1] and rows_by_id[2] == texts[1]
    assert "kim@" not in str(to_tuples(result))


def test_parses_transcripts_into_chat_turns(run, tmp_path):
    turns = [
        {"role": "user", "text": "Q: why?"},
        {"role": "assistant", "text": "A: because."},
    ]
    result = run(
        "format-chats",
        transcripts=append_rows(
            tmp_path, tables.TRANSCRIPTS, [(1, "Q: how?\nA: like so.")]
        ),
        labelled=write_json_lines(tmp_path / "turns.jsonl", [{"turns": turns}] * 20),
    )
    expected = [(["user", "assistant"], ["how?", "like so."])]
    assert_rows(result.select("turns.role", "turns.text"), expected)


def test_mixes_sources_by_custom_weights(run, docs, tmp_path):
    weights = append_rows(tmp_path, tables.SOURCE_WEIGHTS, [("a", 1), ("b", 2)])
    sampled_words = Counter()
    result = run("mix", documents=docs, weights=weights, block_words=100)
    for doc_id, length in to_tuples(result.select("doc_id", "length")):
        sampled_words[ROWS[doc_id - 1][3]] += length
    assert sampled_words == {"a": 300, "b": 600}


def test_packs_all_documents_within_sequence_capacity(run, docs):
    result = run("pack", documents=docs, capacity=256, end_id=60_000)
    sequences = [
        memoryview(ids).cast("I").tolist() for (ids,) in to_tuples(result.select("ids"))
    ]
    assert max(map(len, sequences)) == 256
    assert sum(ids.count(60_000) for ids in sequences) == len(ROWS)
