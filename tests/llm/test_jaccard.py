"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    mutate_words,
    compute_expected_components,
    generate_words,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows, to_tuples
from tickloom.llm.jaccard.join import MIN_LOAD, jaccard_join
from tickloom.llm.jaccard.shingles import compute_shingle_sets
from tickloom.llm.jaccard.voronoi import JaccardSpace, RegionMember
from tickloom.llm.queries import near_duplicate_documents
from tickloom.llm.queries_sql import SHINGLE_COMPONENTS
from tickloom.llm.tiles import map_tiles


def shingles(text, width=5):
    words = [word.encode().lower() for word in split_words(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def compute_expected_groups(sets, threshold=Fraction(4, 5)):
    pairs = combinations([doc_id for doc_id in sets if sets[doc_id]], 2)
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return compute_expected_components(
        sets, [pair for pair, score in similarities.items() if score >= threshold]
    )


def make_skewed_corpus():
    """Build a corpus with a dense cluster, a chain of overlapping texts, and small clusters.

    One document concatenates the small clusters' base texts, which puts them all in one region.
    """
    rng = Random(3)
    passages = [generate_words(rng, 80) for _ in range(6)]
    texts = [[word for passage in passages for word in passage]]
    texts += [
        mutate_words(rng, passage, rng.randint(0, 2))
        for passage in passages
        for _ in range(9)
    ]
    base_words = generate_words(rng, 120)
    chain_words = generate_words(rng, 400)
    texts += [mutate_words(rng, base_words, rng.randint(0, 3)) for _ in range(90)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [generate_words(rng, 40) + base_words[:60] for _ in range(20)]
    return [(2**60 + index, " ".join(words)) for index, words in enumerate(texts)]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAb É\n\x0b\x1c\xa0", max_size=30), min_size=1))
def test_hashed_shingles_match_reference(texts):
    hashed = [
        set(values) for values in compute_shingle_sets(pa.array(texts, pa.string()), 3)
    ]
    reference = [shingles(text, 3) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, reference)
    )
    assert actual == expected


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(19, 20)]
)
def test_windows_find_each_cross_region_link_once(threshold):
    rng = Random(1)
    starts = [rng.randrange(1500) for _ in range(400)]
    sets = {
        n: set(range(start, start + rng.randint(50, 60)))
        for n, start in enumerate(starts)
    }
    members = [
        RegionMember(n, 1, np.array(sorted(values)), []) for n, values in sets.items()
    ]
    batches = list(JaccardSpace(threshold).join(0, members))
    actual = pa.Table.from_batches(batches).group_by("id").aggregate([("links", "sum")])
    expected = {
        n: degree
        for n, (_, degree) in compute_expected_groups(sets, threshold).items()
        if degree
    }
    assert dict(to_tuples(actual)) == expected
    assert len(batches) > 10


@pytest.mark.parametrize("count_links", [True, False])
def test_oversized_regions_are_split_and_tiled(spark, count_links):
    rows = make_skewed_corpus()
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    result = jaccard_join(
        documents(spark, rows), count_links=count_links, block_shingles=12 * MIN_LOAD
    )
    expected = compute_expected_groups(sets)
    assert_rows(
        result, [(n, len(sets[n]), *expected[n][: 1 + count_links]) for n in sets]
    )


def test_edge_case_rows(spark):
    words = [f"w{n}" for n in range(14)]
    long_doc = generate_words(Random(2), 150_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "Two Words",
        "two\twords",
        "TWO WÖRDS",
        "two wörds",
        "a " * 9,
    ]
    texts += map(" ".join, [words, words[:12], words[:8], long_doc, long_doc[1000:]])
    rows = list(enumerate(texts))
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    result = jaccard_join(
        documents(spark, [*rows, *rows[:10], (None, "two words"), (9, "less")])
    )
    expected = compute_expected_groups(sets)
    assert expected[10] == (9, 1), "a similarity of exactly 0.8 links"
    assert_rows(
        result, [(doc_id, len(sets[doc_id]), *expected[doc_id]) for doc_id in sets]
    )


def test_empty_input(spark):
    assert_rows(jaccard_join(documents(spark, [])), [])


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        near_duplicate_documents(spark, medium_dir), medium_dir, SHINGLE_COMPONENTS
    )


def test_tiles_scale_linearly_with_clique_size(spark):
    members = spark.range(20_000).selectExpr(
        "id", "0L AS cell", "if(id < 5, null, 7) AS clique", "1 AS load"
    )
    sizes = map_tiles(
        members, 100, lambda tile: [pa.record_batch({"n": [len(tile)]})], "n BIGINT"
    )
    sizes = [size for (size,) in to_tuples(sizes)]
    assert len(sizes) == 201 and max(sizes) < 200 and sum(sizes) == 19_995 + 5 * 201
