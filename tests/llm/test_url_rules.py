"""Test URL rules against brute-force matching of every rule and URL. All URLs are synthetic."""

from itertools import product

import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, append_rows, frame
from tickloom.llm import url_rules
from tickloom.llm.queries import url_verdicts
from tickloom.llm.queries_sql import URL_VERDICTS
from tickloom.llm.tables import PAGES

RULES_SCHEMA = "verdict STRING, host STRING, path STRING"


def apply_url_rules(spark, pages, rules, **options):
    pages = with_conflicting_columns(frame(spark, PAGES.schema, pages))
    return url_rules.judge_urls(
        pages, with_conflicting_columns(frame(spark, RULES_SCHEMA, rules)), **options
    )


def test_query_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(url_verdicts(spark, medium_dir), medium_dir, URL_VERDICTS)


def test_edge_case_urls_match_reference_sql(spark, tmp_path):
    hosts = ["net", "A.Example.NET", "myexample.net", "example.com:80"]
    hosts += ["É.org", "a..org", "", "net."]
    paths = ["", "/", "/en", "/en/x?q=/de/", "/EN/", "/de/#x", "?/fr/"]
    paths += ["/fr/\n", "/r/http://x.net/"]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [
        None,
        "",
        "example.net/en/",
        "://net/",
        f"x://{'a.' * 50_000}org/fr/{'b/' * 50_000}",
    ]
    append_rows(tmp_path, PAGES, enumerate(urls))
    assert_matches_sql(url_verdicts(spark, tmp_path), tmp_path, URL_VERDICTS)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 30])
def test_hash_prefix_collisions_are_resolved_by_full_digest(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(url_rules, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rules = [("block", f"site{n}.test", "/ad") for n in range(0, 2000, 2)]
    pages = [(n, f"http://www.site{n}.test/advert") for n in range(500)]
    result = apply_url_rules(spark, pages, rules, prefix_bytes=1).select(
        "page_id", "verdict"
    )
    assert_rows(result, [(n, "allow" if n % 2 else "block") for n in range(500)])


def test_handles_ties_duplicates_and_nulls(spark):
    rules = [("block", "test", "/abc"), ("allow", "ab.test", "/"), ("block", None, "/")]
    rules += [("allow", "oth", "er")]
    rules += [("allow", "Same.test", None), ("block", "same.test", "")] * 2
    pages = [(1, "x://ab.test/abc"), (None, "x://same.test"), (3, "x://other")] * 2
    result = apply_url_rules(spark, pages, rules, default="block").drop("host", "path")
    expected = [
        (1, "ab.test/", "allow"),
        (None, "same.test", "block"),
        (3, None, "block"),
    ]
    assert_rows(result, expected)


def test_handles_empty_tables_and_rejects_unknown_verdicts(spark):
    assert_rows(apply_url_rules(spark, [], [("block", "test", "/")]), [])
    assert_rows(
        apply_url_rules(spark, [(1, "x://test/")], []),
        [(1, "test", "/", None, "allow")],
    )
    with pytest.raises(ValueError, match="2 rules have a verdict"):
        apply_url_rules(spark, [], [("deny", "test", "/"), (None, "test", "/")])
