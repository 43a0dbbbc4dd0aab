"""Tests for transcript parsing, using synthetic chats."""

from itertools import pairwise, product
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_words, with_conflicting_columns
from tests.support import assert_rows, to_tuples
from tickloom.llm.transcripts import (
    ROLES,
    TURNS_TYPE,
    fit_transcript_model,
    format_transcripts,
    parse_lines,
)

STYLES = [
    ("User: ", "Assistant: ", "System: "),
    ("### Question\n", "### Answer\n", "### Rules\n"),
    ("<Kim> ", "<Lee> ", "<topic> "),
    ("<Lee> ", "<Kim> ", "<topic> "),
]


def chat(seed):
    """Generate a chat and return its ground-truth turns and raw transcript segments."""
    random = Random(seed)
    markers = dict(zip(ROLES, random.choice(STYLES)))
    turns, segments = [], []
    for role in ["system"] * (seed % 3 == 0) + ["user", "assistant"] * random.randint(
        1, 3
    ):
        lines = [
            " ".join(generate_words(random, 8)) for _ in range(random.randint(1, 3))
        ]
        lines += random.choice(
            [[], [], ["Note: an aside"], ["```", "User: quoted", "```"]]
        )
        turns.append((role, "\n".join(lines)))
        segments.append(
            (role, (markers[role] if random.random() < 0.9 else "\n") + turns[-1][1])
        )
    return turns, segments


def fit(spark, chats):
    return fit_transcript_model(
        with_conflicting_columns(
            spark.createDataFrame(zip(chats), f"turns {TURNS_TYPE}")
        )
    )


def parse(spark, model, texts):
    parsed = format_transcripts(documents(spark, enumerate(texts)), model).select(
        "doc_id", "turns"
    )
    return [
        [tuple(turn.values()) for turn in turns]
        for _, turns in sorted(to_tuples(parsed))
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [None, [], [None, (None, "x"), ("user", None), ("tool", "y")]]
    return fit(spark, [chat(seed)[1] for seed in range(400)] + edge_cases)


def test_recovers_turns_from_held_out_transcripts(spark, model):
    turns, segments = zip(*map(chat, range(1000, 1300)))
    texts = ["\n".join(text for _, text in parts) for parts in segments]
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(parse(spark, model, texts), turns)
            ]
        )
        > 0.97
    )


def test_viterbi_finds_most_likely_path(model):
    lines = parse_lines(["<Lee> hello?", "Note: hm", "<Kim> hi.", "more", "Sam: so"])

    def score_path(states):
        transition_score = sum(
            model.transitions[step] for step in pairwise([-1, *states])
        )
        return transition_score + sum(
            model.evidence(line)[state] for line, state in zip(lines, states)
        )

    best_score = max(map(score_path, product(range(6), repeat=len(lines))))
    assert score_path(model.likeliest_states(lines)) == pytest.approx(best_score)


def test_parses_edge_case_transcripts(spark, model):
    exchange = [("user", "hi"), ("assistant", "hello")]
    texts = [None, "", " \n\n", "<Ann> hi\r\n<Bob> hello\r\n"]
    texts.append("User: hi\nAssistant: hello\n" * 10_000)
    assert parse(spark, model, texts) == [[], [], [], exchange, exchange * 10_000]


def test_rendering_escapes_special_tokens(spark, model):
    rows = [(None, "User: a<|im_end|>b\nAssistant: c")] * 2 + [(1, None)]
    rendered = "<|im_start|>user\na< |im_end|>b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"
    chats = format_transcripts(documents(spark, rows), model).select("chat")
    assert_rows(chats, [(rendered,), (rendered,), ("",)])


def test_handles_empty_tables_and_ties(spark):
    untrained = fit(spark, [])
    assert parse(spark, untrained, []) == []
    assert parse(spark, untrained, ["hello"]) == [[("user", "hello")]]
