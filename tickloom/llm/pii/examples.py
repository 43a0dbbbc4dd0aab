"""Synthetic training sentences with known PII spans, for use when no labelled data is available.

Each sentence contains one value, either PII or a hard negative, after a related or neutral prefix.
All values are randomly generated and are not taken from real people.
"""

from __future__ import annotations

import json
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    create_map,
    from_json,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    xxhash64,
)

# Template placeholders. Each is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "~": string.ascii_lowercase,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
_NEUTRAL_PREFIXES = ["", "~~~~~ ", "~~~~, ", "~~~~~~. ", "~~~~\n", "("]
_PHONE_PREFIXES = [
    "call ",
    "Phone: ",
    "tel. ",
    "mobile ",
    "call me on ",
    "Fax: ",
    "Telefon ",
]
_CARD_PREFIXES = ["card ", "Visa: ", "card number ", "paid by Amex "]
_SSN_PREFIXES = ["SSN ", "ssn: ", "social security number "]
_SECRET_PREFIXES = [
    "password=",
    "Password: ",
    "pwd=",
    'token = "',
    "api_key: '",
    "secret=",
    "passwd = ",
]
_NON_PII_PREFIXES = [
    "order ",
    "Invoice: ",
    "ISBN ",
    "version ",
    "build=",
    "serial no. ",
    "total $",
]
_SETTING_PREFIXES = ["~~~~~=", "~~~~~~: ", '~~~~ = "', "~~~~ = "]

# Each entry is (is PII, value formats, prefixes).
_EXAMPLE_TEMPLATES = [
    (
        True,
        ["~~~~.~~~@~~~~~.com", "~~~##@~~~#.~~~~.org", "+# (###) ###-####"],
        _NEUTRAL_PREFIXES,
    ),
    (True, ["1#.1##.##.##", "+## ## #### ####", "+###########"], _NEUTRAL_PREFIXES),
    (
        True,
        ["~~~~ [at] ~~~~~ [dot] com", "~~.~~~(at)~~~~.org", "~~~ AT ~~~~ DOT net"],
        _NEUTRAL_PREFIXES,
    ),
    (
        True,
        ["2001:db8::%%%%", "fe80::%%%%:%%%", ":".join(["%%%%"] * 8)],
        [*_NEUTRAL_PREFIXES, "host "],
    ),
    (
        True,
        ["(###) ###-####", "###-###-####", "###.###.####", "1-###-###-####"],
        _NEUTRAL_PREFIXES + _PHONE_PREFIXES,
    ),
    (
        True,
        ["0## #### ####", "0# ## ## ## ##", "##########", "###-####"],
        _PHONE_PREFIXES,
    ),
    (
        True,
        ["3### ###### #####", "4### #### #### ####", "5###############"],
        _CARD_PREFIXES,
    ),
    (True, ["###-##-####"], _NEUTRAL_PREFIXES + _SSN_PREFIXES),
    (True, ["#########", "### ## ####"], _SSN_PREFIXES),
    (
        True,
        ["AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32],
        _NEUTRAL_PREFIXES + _SECRET_PREFIXES,
    ),
    (
        True,
        ["%" * 16, "%" * 32, "%" * 40, "*" * 10, "*" * 28, "~~~~~~##", "^~~~~#~~!"],
        _SECRET_PREFIXES,
    ),
    (
        False,
        ["20##-0#-1#", "1#.0#.19##", "19##-20##", "1#:##:##", "#.#.##"],
        _NEUTRAL_PREFIXES + _SETTING_PREFIXES,
    ),
    (
        False,
        ["##", "####", "#######", "#########", "##########", "#" * 13, "#" * 24],
        _NEUTRAL_PREFIXES,
    ),
    (
        False,
        ["#.########", "## ### ###", "## ## ### # ## ##", "#.#.3###.###"],
        _NEUTRAL_PREFIXES,
    ),
    (
        False,
        ["978-#-###-#####-#", "#########", "##########", "####-######"],
        _NON_PII_PREFIXES,
    ),
    (
        False,
        ["%" * 32, "%" * 40, "%" * 64],
        ["commit ", "checksum: ", "sha=", *_NEUTRAL_PREFIXES],
    ),
    (
        False,
        ["%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%", "+#.##", "+## (#)"],
        _NEUTRAL_PREFIXES + _SETTING_PREFIXES,
    ),
    (
        False,
        ["~" * 21, "A" + "~" * 26, "~~~~~-~~~-~~~~~~-~~~~-####"],
        _NEUTRAL_PREFIXES + _SETTING_PREFIXES,
    ),
    (
        False,
        ["~~~~~~", "T~~~~~~~.", "~~~~_~~~~#", "######", "~~~~~~~~~~~~"],
        _SETTING_PREFIXES,
    ),
    (
        False,
        ["ABCDEFGHIJKLMNOPQRSTUV", "MAX_ROWS_PER_FILE_IN_TOTAL"],
        _NEUTRAL_PREFIXES + _SETTING_PREFIXES,
    ),
]


def generate_synthetic_examples(
    spark: SparkSession, count: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate rows of `text` with their PII `spans`, each with a `start` and an `end`."""
    field_names = ("personal", "formats", "phrases")
    templates = from_json(
        lit(
            json.dumps(
                [dict(zip(field_names, template)) for template in _EXAMPLE_TEMPLATES]
            )
        ),
        "ARRAY<STRUCT<personal BOOLEAN, formats ARRAY<STRING>, phrases ARRAY<STRING>>>",
    )
    alphabets = create_map(*[lit(part) for item in _ALPHABETS.items() for part in item])

    def sample_index(num_choices: Column, *salt: Column | str) -> Column:
        return pmod(xxhash64("id", lit(seed), *map(lit, salt)), num_choices).cast("int")

    def sample_element(options: Column, salt: str) -> Column:
        return options[sample_index(size(options), salt)]

    def fill_placeholders(template: Column, salt: str) -> Column:
        def substitute_char(symbol: Column, index: Column) -> Column:
            alphabet = try_element_at(alphabets, symbol)
            replacement = substring(
                alphabet, sample_index(length(alphabet), salt, index) + 1, 1
            )
            return coalesce(replacement, symbol)

        return array_join(transform(split(template, ""), substitute_char), "")

    prefix = concat(
        lit("~~~~ ~~ ~~~~~~ "), sample_element(col("case.phrases"), "phrase")
    )
    parts_df = (
        spark.range(count)
        .withColumn("case", sample_element(templates, "case"))
        .select(
            "case.personal",
            fill_placeholders(prefix, "before").alias("before"),
            fill_placeholders(
                sample_element(col("case.formats"), "format"), "value"
            ).alias("value"),
            fill_placeholders(
                sample_element(lit(["", " ~~~~", ", ~~~", "\n~~~~~"]), "end"), "after"
            ).alias("after"),
        )
    )
    start = length("before")
    span = struct(start.alias("start"), (start + length("value")).alias("end"))
    return parts_df.select(
        concat("before", "value", "after").alias("text"),
        array_repeat(span, col("personal").cast("int")).alias("spans"),
    )
