"""Test SimHash fingerprints against a Python reference, and the search against brute force."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.corpus import (
    documents,
    mutate_words,
    compute_expected_components,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_rows, frame, get_physical_plan, to_tuples
from tickloom.llm.simhash import (
    compute_fingerprints,
    find_near_fingerprints,
    build_table_masks,
)

FINGERPRINTS_SCHEMA = "doc_id BIGINT, fingerprint BIGINT"


def signed(bits):
    return bits - (bits >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def extract_terms(text):
    return set(re.findall("[0-9a-z\x80-\U0010ffff]+", (text or "").lower()))


def test_fingerprints_match_weighted_bit_votes(spark):
    long_text = " ".join(f"word{n}" for n in range(100_000))
    texts = [None, "", "?!", "ab cd", "Ab, cd. AB!", "Äpfel 株 " + "x" * 40, long_text]
    rows = [*enumerate(texts), (None, "ab"), (3, "another text")]
    terms = frame(
        spark,
        "term STRING",
        {(term,) for _, text in rows for term in extract_terms(text)},
    )
    hashes = dict(to_tuples(terms.select("term", xxhash64("term"))))

    def expected_fingerprint(text):
        doc_terms = list(extract_terms(text))
        bits = (
            np.array([hashes[term] for term in doc_terms], np.int64)[:, None]
            >> np.arange(64)
            & 1
        )
        votes = np.array([min(len(term), 12) for term in doc_terms]) @ (2 * bits - 1)
        return signed(sum(1 << bit for bit in range(64) if votes[bit] > 0))

    result = compute_fingerprints(documents(spark, rows + rows[:5]))
    assert not any(
        keyword in get_physical_plan(result) for keyword in ("Python", "InArrow")
    )
    assert_rows(result, [(doc_id, expected_fingerprint(text)) for doc_id, text in rows])


def test_near_duplicates_are_closer_than_unrelated_texts(spark):
    random = Random(0)
    originals = [generate_words(random, 500) for _ in range(20)]
    texts = originals + [mutate_words(random, words, 2) for words in originals]
    fingerprints = dict(
        to_tuples(
            compute_fingerprints(documents(spark, enumerate(map(" ".join, texts))))
        )
    )
    assert max(distance(fingerprints[n], fingerprints[n + 20]) for n in range(20)) <= 6
    assert min(distance(fingerprints[n], fingerprints[n + 1]) for n in range(20)) > 12


@pytest.mark.parametrize("radius, block_size", [(0, 512), (3, 8), (9, 512)])
def test_radius_search_matches_brute_force(spark, radius, block_size):
    random = Random(radius)
    centres = [0, 2**64 - 1, *(random.getrandbits(64) for _ in range(20))]
    flip_masks = (
        sum(1 << bit for bit in random.sample(range(64), n % 6)) for n in range(500)
    )
    values = [
        random.choice(centres[: 1 + n % 22]) ^ mask for n, mask in enumerate(flip_masks)
    ]
    rows = list(enumerate(map(signed, values)))
    edges = [
        (a, b) for (a, x), (b, y) in combinations(rows, 2) if distance(x, y) <= radius
    ]
    components = compute_expected_components(range(len(rows)), edges)
    rows += rows[:3]
    expected = [(900, None, 0, 900, 900)]
    for doc_id, fingerprint in rows:
        neighbours = [
            other_id
            for other_id, other in rows
            if distance(fingerprint, other) <= radius
        ]
        expected.append(
            (
                doc_id,
                fingerprint,
                len(neighbours) - 1,
                min(neighbours),
                components[doc_id][0],
            )
        )
    fingerprints = with_conflicting_columns(
        frame(spark, FINGERPRINTS_SCHEMA, [*rows, (900, None)])
    )
    assert_rows(
        find_near_fingerprints(fingerprints, radius=radius, block_size=block_size),
        expected,
    )


def test_chain_forms_one_component_without_python_udfs(spark, monkeypatch):
    ids = [7, 5, None, None, None, 9, 8, 3]
    chain = [(doc_id, (1 << 3 * index) - 1) for index, doc_id in enumerate(ids)]
    fingerprints = frame(
        spark, FINGERPRINTS_SCHEMA, [*chain, (5, -1), (None, 0xFFFF << 32)]
    )
    monkeypatch.setattr(type(fingerprints), "mapInArrow", None)
    result = find_near_fingerprints(fingerprints).select("doc_id", "component_id")
    assert_rows(result, [*[(doc_id, 3) for doc_id in ids], (5, 5), (None, None)])


def test_table_mask_count_grows_with_corpus_size():
    assert [
        len(build_table_masks(3, count)) for count in (100, 10**6, 10**8, 10**11)
    ] == [4, 10, 20, 56]


def test_handles_empty_input(spark):
    assert_rows(find_near_fingerprints(compute_fingerprints(documents(spark, []))), [])
