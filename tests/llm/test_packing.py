"""Tests for sequence packing: exact token id round trips and bounds on the sequence count."""

import math
import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    documents,
    generate_words,
    read_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, to_tuples
from tickloom.llm.packing import tokens
from tickloom.llm.packing.plan import plan_sequences, solve_configuration_program
from tickloom.llm.packing.sequences import assemble_sequences, pack_pieces
from tickloom.llm.queries import packed_documents

FRAGMENTS = [
    *"aZ J.,!'s7 \n\t\x1c\x85\xa0\u030cΣİßé株🙂",
    "<|endoftext|>",
    "'ll",
    "</w>",
    " The",
]


def load(name=tokens.DEFAULT_TOKENIZER):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def compute_expected_pieces(rows, capacity=4096):
    tokenizer = load()
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, piece, start, len(piece_ids), piece_ids.tobytes()


def best_fit_decreasing(histogram, capacity):
    free_space = []
    for length in sorted(histogram.elements(), reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def build_and_validate_plan(histogram, capacity):
    plan = plan_sequences(histogram, capacity)
    packed_counts = Counter()
    for configuration, count in plan.items():
        assert sum(configuration) <= capacity
        packed_counts.update(
            {length: count * n for length, n in Counter(configuration).items()}
        )
    assert packed_counts == Counter(histogram)
    return plan


@pytest.mark.parametrize("name", [tokens.DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_WORDS", 300)
    tokenizer = load(name)
    encoder = tokens.CachingEncoder(load(name))
    rng = Random(0)
    for _ in range(20):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(300)
        ]
        actual = [
            np.frombuffer(ids, "<u4").tolist()
            for ids in encoder.encode(pa.array(texts))
        ]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]


@settings(deadline=None, max_examples=25)
@given(st.dictionaries(st.integers(1, 300), st.integers(1, 10**12), max_size=8))
def test_plan_uses_each_piece_exactly_once(histogram):
    build_and_validate_plan(histogram, 300)


def test_linear_program_finds_optimum_missed_by_best_fit():
    histogram = Counter({2080: 6000, 1088: 6000, 1056: 6000, 960: 12000})
    assert best_fit_decreasing(histogram, 4096) == 11_000
    assert build_and_validate_plan(histogram, 4096).total() == 9000


def test_plan_outperforms_best_fit_on_medium_lengths():
    histogram = Counter(np.random.default_rng(0).integers(900, 2100, 20_000).tolist())
    assert build_and_validate_plan(
        histogram, 4096
    ).total() < 0.97 * best_fit_decreasing(histogram, 4096)


def test_fractional_solution_covers_demand_near_lower_bound():
    demand = np.append(0, np.random.default_rng(0).poisson(5000 / np.arange(1, 33)))
    solution = solve_configuration_program(demand)
    covered = sum(
        amount * np.bincount(sizes, minlength=33) for sizes, amount in solution.items()
    )
    assert covered == pytest.approx(demand)
    assert solution.total() < 1.01 * demand @ np.arange(33) / 32


def test_query_packs_all_tokens_without_gaps(spark, sample_dir):
    rows = to_tuples(packed_documents(spark, sample_dir))
    pieces = compute_expected_pieces(read_documents(sample_dir))
    assert_rows(
        [row[:5] for row in rows], [(*row[:4], zlib.crc32(row[4])) for row in pieces]
    )
    token_counts = Counter()
    for *_, length, _, sequence_id, offset in sorted(rows, key=lambda row: row[-1]):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert max(token_counts.values()) <= 4096 and len(token_counts) == math.ceil(
        token_counts.total() / 4096
    )


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [(1, None), (2, ""), (None, "no id"), (4, "a " * 63), (5, "a " * 64)]
    rows += [(6, "again")] * 40 + [(7, " ".join(generate_words(Random(0), 20_000)))]
    pieces = with_conflicting_columns(
        tokens.tokenize_into_pieces(documents(spark, rows), capacity=64)
    )
    packed = pack_pieces(pieces, ["doc_id", "piece"], capacity=64)
    sequences = dict(to_tuples(assemble_sequences(packed).drop("offsets")))
    placements = to_tuples(
        packed.select("doc_id", "piece", "start", "length", "sequence_id", "offset")
    )
    actual = [
        (*row, sequences[seq_id][4 * offset : 4 * (offset + row[-1])])
        for *row, seq_id, offset in placements
    ]
    assert_rows(actual, compute_expected_pieces(rows, 64))
    assert len({row[-2:] for row in placements}) == len(placements)


def test_empty_input_and_invalid_lengths(spark):
    assert_rows(
        pack_pieces(tokens.tokenize_into_pieces(documents(spark, [])), "doc_id"), []
    )
    with pytest.raises(ValueError, match="from 1 to 4096"):
        pack_pieces(frame(spark, "doc_id BIGINT, length BIGINT", [(1, None)]), "doc_id")
