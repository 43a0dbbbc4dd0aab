"""Allow or block URLs by host and path rules, using an equi-join on hash prefixes.

A rule's expression is its host concatenated with its path. Each URL is expanded into candidate
lookup expressions: every host suffix combined with every path prefix. Candidates are joined to the
rules on a prefix of their SHA-256 digest, and the full digest then confirms the match. Rules are
never pattern-matched against URLs, so millions of rules cost little more than a few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count_if,
    explode_outer,
    flatten,
    left,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from tickloom.storage.scratch import MAX_BROADCAST_BYTES, materialize

VERDICTS = ("allow", "block")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_RULE_OVERHEAD_BYTES = 128


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    *,
    default: str = "allow",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Return each page's `host`, `path`, best matching `rule` and `verdict`.

    `rules` has `verdict`, `host` and `path` columns. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest rule wins, with ties broken by longer
    host and then by block over allow. If none matches, `rule` is null and the verdict is `default`.

    The host runs from the first `://` up to `/`, `?` or `#`, with A-Z lower-cased, and the path
    from there up to `?` or `#`. Both are empty for a null URL or one without `://`. A rule with a
    null path matches all paths. Rules with no host, or with a path that does not start with `/`,
    are ignored. An unknown verdict raises ValueError.
    Pages and rules are deduplicated, and a null id is treated as a regular value. Other columns are
    ignored, and empty input gives empty output.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"the default must be in {VERDICTS}, and a prefix 1 to 7 bytes long"
        )
    rules = _hash_rules(rules)
    rule_stats = rules.agg(
        collect_set("labels").alias("labels"),
        collect_set("path_length").alias("path_lengths"),
        F.sum(octet_length("match.rule") + _RULE_OVERHEAD_BYTES).alias("bytes"),
        count_if(~coalesce(col("match.verdict").isin(*VERDICTS), lit(False))).alias(
            "bad"
        ),
    ).first()
    if rule_stats.bad:
        raise ValueError(
            f"{rule_stats.bad} rules have a verdict that is not in {VERDICTS}"
        )
    rules = rules.select(
        _hash_prefix("rule_digest", prefix_bytes).alias("prefix"),
        "rule_digest",
        "match",
    ).distinct()
    if (rule_stats.bytes or 0) <= MAX_BROADCAST_BYTES:
        rules = broadcast(rules)
    else:
        # Materialize the rules so that AQE can split join partitions skewed by a hot host.
        rules = materialize(rules)

    url = coalesce(col(url_column), lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed_df = pages.select(id_column, _ascii_lower(host), path).toDF(
        "id", "host", "path"
    )
    expressions = _url_lookup_expressions(
        sorted(rule_stats.labels), sorted(rule_stats.path_lengths)
    )
    confirmed_match = when(col("digest") == col("rule_digest"), col("match"))
    return (
        parsed_df.withColumn("expression", explode_outer(expressions))
        .withColumn("digest", sha2("expression", 256))
        .withColumn("prefix", _hash_prefix("digest", prefix_bytes))
        .join(rules, "prefix", "left")
        .groupBy("id", "host", "path")
        .agg(F.max(confirmed_match).alias("match"))
        .select(
            col("id").alias(id_column),
            "host",
            "path",
            "match.rule",
            coalesce("match.verdict", lit(default)).alias("verdict"),
        )
    )


def _hash_rules(rules: DataFrame) -> DataFrame:
    """Return each rule's digest, label count, path length and precedence-ordered `match` struct."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    match = struct(F.length(rule), F.length(host), "verdict", rule.alias("rule"))
    return rules.filter(host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")).select(
        sha2(rule, 256).alias("rule_digest"),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        match.alias("match"),
    )


def _url_lookup_expressions(
    label_counts: Sequence[int], path_lengths: Sequence[int]
) -> Column:
    """Build lookup expressions only for sizes the rules use, bounding fan-out for long URLs."""
    counts, lengths = (
        lit(sizes).cast("array<int>") for sizes in (label_counts, path_lengths)
    )
    suffixes = transform(
        counts,
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )

    def append_path_prefixes(suffix: Column) -> Column:
        return transform(lengths, lambda length: concat(suffix, left("path", length)))

    return array_distinct(flatten(transform(suffixes, append_path_prefixes)))


def _hash_prefix(digest: str, prefix_bytes: int) -> Column:
    return conv(substring(digest, 1, 2 * prefix_bytes), 16, 10).cast("long")


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())
