"""Labelled snippets for training the PII model when users have no labelled data of their own.

All snippets are synthetic: a format is filled with arbitrary characters and appended to a prefix.
In a format, # stands for a digit, ? for a lowercase letter, ^ for an uppercase letter and % for a
hex digit.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    split,
    struct,
    transform,
    try_element_at,
)

from fragmill.llm.corpus import nested_literal, choose_by_hash, with_struct_fields

PLACEHOLDERS = {
    "#": string.digits,
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "%": string.digits + "abcdef",
}

# Formats labelled as PII unless the prefix indicates otherwise.
DISTINCTIVE_FORMATS = {
    "email": (
        *(
            "?????@?????.com",
            "????.??????@????.co.uk",
            "???##@???#.??????.org",
            "?é??ü@?????.de",
        ),
        *(
            "????? [at] ????? [dot] com",
            "????.????(at)?????.org",
            "?????? at ????? dot net",
        ),
    ),
    "ip": (
        *("1##.1##.##.1##", "##.#.1##.##", "#.##.2#.#", "2#.24#.1##.20#"),
        *("2001:%%%:%%%%:%%%%:%%%%:%%%%:%%%:%%%%", "fe80::%%%%:%%%%"),
    ),
    "card": (
        *(
            "#### #### #### ####",
            "####-####-####-####",
            "################",
            "3### ###### #####",
        ),
        *("4###############", "5### #### #### ####"),
    ),
    "phone": (
        *("+1 (###) ###-####", "+## ## #### ####", "+###########", "(###) ###-####"),
        *(
            "###-###-####",
            "###.###.####",
            "0# ## ## ## ##",
            "0## #### ####",
            "0### #######",
        ),
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE## #### #### #### #### ##",
        "GB##^^^^##############",
        "ES######################",
    ),
}

# Formats labelled as PII only when the prefix indicates it.
AMBIGUOUS_FORMATS = {
    "card": ("3##############",),
    "phone": ("##########", "###-####", "### ### ###", "###########"),
    "ssn": ("#########", "### ## ####"),
}

# Dates, times, amounts, ISBNs, ranges, MAC addresses, package versions and image filenames.
HARD_NEGATIVE_FORMATS = (
    *(
        "20##-0#-1#",
        "1#.0#.20##",
        "0#-1#-19##",
        "20##-0#-1# 1#:3#:0#",
        "1#:2#:4#",
        "19##-20##",
    ),
    *(
        "# ### ###",
        "###.###.###",
        "#####.##",
        "#.########",
        "978-#-###-#####-#",
        "1############",
    ),
    *(
        "## ## ## ##",
        "# # # # # # # #",
        "19## 19## 20## 20##",
        "9##.#.####.#",
        "##.#.#####.####",
    ),
    *(
        "%%:%%:%%:%%:%%:%%",
        "??????@#.#.#",
        "????@2x.png",
        "######################",
        "########",
    ),
)

PII_PREFIXES = {
    "email": (
        "Email: ",
        "write to ",
        "contact ",
        "E-Mail an ",
        "courriel : ",
        "correo: ",
    ),
    "ip": ("IP ", "logged in from ", "client address: ", "host "),
    "card": ("card number: ", "Visa ", "credit card ", "Karte ", "carte ", "tarjeta "),
    "phone": ("call ", "Phone: ", "tel. ", "mobile ", "Fax: ", "Telefon ", "teléfono "),
    "ssn": ("SSN: ", "social security number ", "taxpayer id "),
    "iban": ("IBAN: ", "bank account ", "Konto ", "compte ", "cuenta "),
}
NON_PII_PREFIXES = (
    *(
        "order no. ",
        "Invoice ",
        "tracking number: ",
        "serial ",
        "version ",
        "build ",
        "ISBN ",
    ),
    *("SKU: ", "ticket #", "total $", "part number ", "timestamp "),
)
NEUTRAL_PREFIXES = (
    "",
    "and then ",
    "it was ",
    "see: ",
    "of the (",
    "here.\n",
    "und die ",
    "de la ",
)
SUFFIXES = ("", ".", ", and so on", " for now", ")", "\nNext", " et la")


def generate_labelled_snippets(spark: SparkSession, count: int = 6000) -> DataFrame:
    """Generate `count` texts, each labelled with its PII `spans` (kind, start, end), if any."""
    templates = nested_literal(
        _build_snippet_templates(),
        "array<struct<kind: string, format: string, leads: array<string>>>",
    )
    alphabets = {
        placeholder: list(chars) for placeholder, chars in PLACEHOLDERS.items()
    }
    alphabet_map = nested_literal(alphabets, "map<string, array<string>>")

    def fill_placeholder(char: Column, index: Column) -> Column:
        return choose_by_hash(
            coalesce(try_element_at(alphabet_map, char), array(char)), "id", index
        )

    snippet_parts = with_struct_fields(
        spark.range(count), choose_by_hash(templates, "id")
    ).select(
        "kind",
        choose_by_hash(col("leads"), "id", lit("lead")).alias("lead"),
        array_join(transform(split("format", ""), fill_placeholder), "").alias("value"),
        choose_by_hash(lit(list(SUFFIXES)), "id", lit("ending")).alias("ending"),
    )
    start = length("lead")
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    return snippet_parts.select(
        concat("lead", "value", "ending").alias("text"),
        F.filter(array(span), lambda s: s["kind"].isNotNull()).alias("spans"),
    )


def _build_snippet_templates() -> list[dict]:
    """Pair each format with its possible prefixes and the resulting PII kind (None if not PII)."""
    templates = [
        (None, fmt, NEUTRAL_PREFIXES * 2 + NON_PII_PREFIXES)
        for fmt in HARD_NEGATIVE_FORMATS
    ]
    for kind, prefixes in PII_PREFIXES.items():
        for fmt in DISTINCTIVE_FORMATS[kind]:
            templates += [(kind, fmt, prefixes), (kind, fmt, NEUTRAL_PREFIXES)]
            templates += [
                (kind if kind in ("email", "iban") else None, fmt, NON_PII_PREFIXES)
            ]
        for fmt in AMBIGUOUS_FORMATS.get(kind, ()):
            templates += [
                (kind, fmt, prefixes),
                (None, fmt, NEUTRAL_PREFIXES * 2 + NON_PII_PREFIXES),
            ]
    return [
        {"kind": kind, "format": fmt, "leads": prefixes}
        for kind, fmt, prefixes in templates
    ]
