"""Candidate span generation and feature extraction for the PII model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    concat,
    exists,
    flatten,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from fragmill.llm.corpus import evaluate_once
from fragmill.llm.spans import find_matches

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")

_LOCAL_PART_CHAR = r"[\p{L}\p{N}._%+-]"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]++"
_AT = r"(?:@| ?[\[(]at[\])] ?)"
_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"

# High-recall patterns as (candidate kinds, regex, trigger substrings). As a cheap prefilter, a text
# must contain one of the triggers, or a digit if they are None. All patterns run in linear time,
# and none recurses on a long match.
CANDIDATE_PATTERNS = (
    (
        ("email",),
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++{_AT}{_DOMAIN_LABEL}(?:{_DOT}{_DOMAIN_LABEL})++",
        ("@", "[at]", "(at)"),
    ),
    (
        ("email",),
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}++ at {_DOMAIN_LABEL}(?: dot {_DOMAIN_LABEL})++",
        (" dot ",),
    ),
    (("ip",), r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", None),
    (("ip",), r"(?<![\w:])(?:\p{XDigit}{1,4}+::?){2,7}\p{XDigit}{1,4}+(?![\w:])", None),
    (
        ("card", "phone", "ssn"),
        r"(?<![0-9])[+(]?[0-9](?:(?:[.-]|\) ?)?[0-9]){6,}+",
        None,
    ),
    (
        ("card", "phone", "ssn"),
        r"(?<![0-9])[+(]?[0-9](?:(?: ?\(|\) ?|[ .-])?[0-9]){6,}+",
        None,
    ),
    (
        ("iban",),
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        None,
    ),
)

# Features of the span's own format.
FORMAT_PATTERNS = (
    *(
        r"^\+",
        r"^0",
        r"^[3-6]",
        r"^(19|20)\d\d\D",
        r"\D(19|20)\d\d$",
        r"^97[89]",
        r"^\d+$",
    ),
    *(
        r" ",
        r"-",
        r"\.",
        r":",
        r"::",
        r"@",
        r"\(\d+\)",
        r"^\d+\.\d+$",
        r"\D\d{4}$",
        r"\D\d\d?$",
    ),
    *(
        r"^\d{3}\D\d\d\D\d{4}$",
        r"\d{3}\D+\d{3}\D\d{4}$",
        r"^(\d{4}\D){3}\d{4}$",
        r"\p{XDigit}{4}",
    ),
    *(
        r"^((25[0-5]|2[0-4]\d|1?\d?\d)(\.|$)){4}$",
        r"\p{L}\p{L}$",
        r"\.(png|jpe?g|gif|svg|js|css)$",
    ),
)

# Features of the lowercased text before the span.
CONTEXT_PATTERNS = (
    r"\b(e-?mail|write|contact|courriel|correo)\b",
    r"\b(ip|address|host|client|logged)\b",
    r"\b(card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta)\b",
    r"\b(call|phone|tel|mobile|cell|fax|telefon|téléphone|teléfono)\b",
    r"\b(ssn|social security|taxpayer)\b",
    r"\b(iban|bank|account|konto|compte|cuenta)\b",
    r"\b(order|invoice|tracking|serial|version|build|isbn|sku|ticket|total|part|timestamp)\b",
    r"(^|\s)[$€£#]$",
    r"\w$",
)

# Features of the text after the span: a continuation of the token, or a unit.
SUFFIX_PATTERNS = (r"^:?\w", r"^ ?(%|€|usd|eur|kg|km|ms)(\W|$)")

DIGIT_COUNTS = (7, 8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 20)


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string passes the Luhn checksum used by payment cards."""

    def luhn_term(digit: Column, index: Column) -> Column:
        scaled = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda total, term: (total + term) % 10) == 0


def extract_digits(value: Column) -> Column:
    """Remove all non-digit characters from a string."""
    return regexp_replace(value, "[^0-9]", "")


def candidates(text: Column) -> Column:
    """Return all candidate spans, each with `kind`, `start`, `end` and the model's `features`."""

    def find_tagged_matches(
        has_digit: Column, kinds: tuple, pattern: str, triggers: tuple | None
    ) -> Column:
        has_trigger = triggers and exists(
            lit(list(triggers)), lambda trigger: text.contains(trigger)
        )
        matches = find_matches(
            text, pattern, has_digit if triggers is None else has_trigger
        )
        return transform(
            matches,
            lambda match: struct(lit(list(kinds)).alias("kinds"), match.alias("match")),
        )

    def expand_by_kind(tagged_match: Column) -> Column:
        kinds = tagged_match["kinds"]
        match = tagged_match["match"]
        return evaluate_once(
            _extract_features(match),
            lambda match_features: transform(
                kinds, lambda kind: build_candidate(kind, match, match_features)
            ),
        )

    def build_candidate(kind: Column, match: Column, match_features: Column) -> Column:
        kind_one_hot = transform(
            lit(list(KINDS)), lambda name: (name == kind).cast("int")
        )
        return struct(
            kind.alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            concat(kind_one_hot, match_features).alias("features"),
        )

    tagged_matches = evaluate_once(
        text.rlike("[0-9]"),
        lambda has_digit: concat(
            *(find_tagged_matches(has_digit, *spec) for spec in CANDIDATE_PATTERNS)
        ),
    )
    return flatten(transform(tagged_matches, expand_by_kind))


def _extract_features(match: Column) -> Column:
    def regex_features(value: Column, patterns: tuple[str, ...]) -> Column:
        return evaluate_once(
            value, lambda text: array(*(text.rlike(pattern) for pattern in patterns))
        )

    def digit_features(digits: Column) -> Column:
        length_flags = transform(
            lit(list(DIGIT_COUNTS)), lambda count: length(digits) >= count
        )
        return array_append(length_flags, passes_luhn(digits))

    features = concat(
        regex_features(match["value"], FORMAT_PATTERNS),
        evaluate_once(extract_digits(match["value"]), digit_features),
        regex_features(lower(match["before"]), CONTEXT_PATTERNS),
        regex_features(lower(match["after"]), SUFFIX_PATTERNS),
    )
    return features.cast("array<int>")
