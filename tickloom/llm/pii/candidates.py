"""Regex-based PII candidate generators and the features used to classify their matches.

The generators favor recall, so their matches may overlap. Patterns use possessive quantifiers and
never start mid-token, so very long words or numbers match in linear time without stack overflow.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    flatten,
    forall,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from tickloom.llm.pii.arrays import let, scan

STANDARD_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STANDARD_KINDS, "ssn", "secret")
CONTEXT_CHARS = 32


class CandidateGenerator(NamedTuple):
    """A candidate regex. `pattern` only runs on texts that match the cheaper `hint` prefilter."""

    name: str
    kind: str
    hint: str
    pattern: str


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_TOKEN = "[A-Za-z0-9_-]"
_AT_PATTERN = r"(?: ?[\[(](?:at|AT)[\])] ?| AT )"
_DOT_PATTERN = r"(?: ?[\[(](?:dot|DOT)[\])] ?| DOT |\.)"
_ASSIGNMENT_LOOKBEHIND = (
    r"""(?:(?<=[=:]["'])|(?<=[=:] ["'])|(?<=\w=)|(?<=\w: )|(?<=\w = ))"""
)

# The first four are the standard formats, whose valid matches are accepted regardless of model score.
# If several of the other generators match the same span, the last one determines its kind.
GENERATORS = (
    CandidateGenerator(
        "email",
        "email",
        "@",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++",
    ),
    CandidateGenerator(
        "ip", "ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
    ),
    CandidateGenerator("card", "card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++"),
    CandidateGenerator("phone", "phone", "[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
    CandidateGenerator(
        "spelled_email",
        "email",
        r"[\[(A][aAT][tT ]",
        rf"(?<!{_LOCAL}){_LOCAL}++{_AT_PATTERN}{_LABEL}(?:{_DOT_PATTERN}{_LABEL})++",
    ),
    CandidateGenerator(
        "ipv6",
        "ip",
        "[=:]",
        r"(?<![\w:])\p{XDigit}{1,4}(?::\p{XDigit}{0,4}){2,7}(?![\w:])",
    ),
    CandidateGenerator(
        "local_phone",
        "phone",
        "[0-9]",
        r"(?<![\w(])\(?[0-9](?:\)?[ .-]?[0-9]){6,}+(?!\w)",
    ),
    CandidateGenerator(
        "ssn", "ssn", "[0-9]", r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])"
    ),
    CandidateGenerator(
        "token", "secret", "[0-9A-Z][0-9A-Z]", rf"(?<!{_TOKEN}){_TOKEN}{{20,}}+"
    ),
    CandidateGenerator(
        "assigned",
        "secret",
        "[=:]",
        rf"""{_ASSIGNMENT_LOOKBEHIND}[^\s"',;&=:]{{6,}}+""",
    ),
)

# Keywords that typically precede each kind of PII, plus those that precede non-PII values.
_CONTEXT_KEYWORDS = {
    "phone": "phone|tel|telephone|mobile|cell|call|fax|dial|telefon|teléfono|téléphone",
    "card": "card|visa|amex|mastercard|karte|tarjeta|carte",
    "ssn": "ssn|social security|taxpayer",
    "secret": "password|passwd|pwd|passphrase|secret|token|key|apikey|bearer|passwort",
    "network": "ip|ipv6|host|address|client|server",
    "impersonal": "order|invoice|isbn|version|build|part|serial|commit|checksum|sha|total|date",
}


def extract_candidates(text: Column) -> Column:
    """Return all candidates with their `generator`, `start`, `value` and `before`/`after` context.

    Each generator yields its leftmost non-overlapping matches. Offsets are 0-based, in code points.
    """
    hints = list(dict.fromkeys(generator.hint for generator in GENERATORS))

    def run_generators(hint_matches: Column) -> Column:
        return array(
            *[
                when(
                    hint_matches[hints.index(generator.hint)],
                    _extract_matches(text, index),
                )
                for index, generator in enumerate(GENERATORS)
            ]
        )

    matches = let(array(*[text.rlike(hint) for hint in hints]), run_generators)
    return flatten(
        transform(F.filter(matches, lambda x: x.isNotNull()), _add_match_offsets)
    )


def is_standard_format(candidate: Column) -> Column:
    """Check whether a candidate is a well-formed email address, IP address, card or phone number."""
    value = candidate["value"]
    name = _get_generator_field(candidate, "name")
    num_digits = length(_extract_digits(value))
    return (
        when(name == "ip", forall(split(value, r"\."), _is_valid_octet))
        .when(name == "card", (num_digits >= 16) & _is_card_number(value))
        .when(name == "phone", num_digits.between(8, 15))
        .otherwise(name == "email")
    )


def get_candidate_kind(candidate: Column) -> Column:
    return _get_generator_field(candidate, "kind")


def features(candidate: Column) -> Column:
    """Build a candidate's feature vector: one-hot generator, format and context features."""
    value, before, after = (candidate[field] for field in ("value", "before", "after"))

    def count_matches(pattern: str) -> Column:
        return regexp_count(value, lit(pattern))

    generator_one_hot = [
        candidate["generator"] == index for index in range(len(GENERATORS))
    ]
    format_features = [
        length(value),
        *map(count_matches, ("[0-9]", "[0-9]+", r"\.", "-", ":", " ")),
        count_matches("[A-Z]") / length(value),
        count_matches("[a-z]") / length(value),
        count_matches("[0-9][A-Za-z]|[a-z][A-Z]") / length(value),
        _is_card_number(value),
        value.contains("::"),
        value.rlike(r"^(1[ .-])?(\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}$"),
        value.rlike(r"^\d{3}-\d{2}-\d{4}$"),
        value.rlike(r"^(\d{4}[.-]\d\d[.-]\d\d|\d\d?[.-]\d\d?[.-]\d{4})\b"),
        value.rlike(r"^(AKIA|ASIA|AIza|gh[pousr]_|xox[bap]-|[sr]k[_-])"),
    ]
    context_features = [
        *[
            before.rlike(rf"(?iu)(?<!\p{{L}})({keywords})(?!\p{{L}})")
            for keywords in _CONTEXT_KEYWORDS.values()
        ],
        before.rlike(r"""[=:] ?["']?\z"""),
        before.rlike(r"[\p{L}/#$€_]\z"),
        after.rlike(r"^[\p{L}/%_]"),
    ]
    return array(
        *[
            feature.cast("double")
            for feature in generator_one_hot + format_features + context_features
        ]
    )


def _get_generator_field(candidate: Column, field: str) -> Column:
    return lit([getattr(generator, field) for generator in GENERATORS])[
        candidate["generator"]
    ]


def _extract_matches(text: Column, generator_index: int) -> Column:
    """Return a generator's matches and the unmatched text around them, or null if none match."""
    pattern = GENERATORS[generator_index].pattern

    def with_gaps(values: Column) -> Column:
        gaps = split(text, pattern).alias("gaps")
        matches = struct(
            lit(generator_index).alias("generator"), values.alias("values"), gaps
        )
        return when(size(values) > 0, matches)

    return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)


def _add_match_offsets(found: Column) -> Column:
    """Derive match offsets from the match and gap lengths, since Spark does not report them."""
    values, gaps = found["values"], found["gaps"]
    segment_lengths = transform(
        values, lambda value, i: length(gaps[i]) + length(value)
    )

    def build_candidates(gap_offsets: Column) -> Column:
        return transform(
            values,
            lambda value, i: struct(
                found["generator"].alias("generator"),
                (gap_offsets[i] + length(gaps[i])).alias("start"),
                value.alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    return let(scan(segment_lengths, lambda acc, x: acc + x), build_candidates)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_octet(number: Column) -> Column:
    return number.cast("double") <= 255


def _is_card_number(value: Column) -> Column:
    """Check whether the value has 13 to 19 digits and passes the Luhn check."""

    def compute_luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(_extract_digits(value)), ""), compute_luhn_term)
    passes_luhn = aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    return when(length(_extract_digits(value)).between(13, 19), passes_luhn).otherwise(
        False
    )
