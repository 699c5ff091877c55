"""Secret detection using regex rules and a character-level randomness model.

Two first-order Markov models, one for random strings and one for ordinary identifiers, are fitted
on labelled samples. A long token is flagged as a secret if it is much more likely under the first.
Counting and scanning use only built-in Spark functions, and the scan requires no shuffle.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    col,
    concat,
    explode,
    least,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from fragmill.llm import spans
from fragmill.llm.corpus import (
    evaluate_once,
    nested_literal,
    read_corpus_table,
    sanitized_text,
    with_struct_fields,
)
from fragmill.llm.secret_samples import generate_labelled_strings

RULE_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 6
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_STRING_PATTERN = r"[0-9a-f]{24,}"

# Candidate tokens to score, and the alphabet that the models cover.
TOKEN_PATTERN = r"[A-Za-z0-9+/_-]{16,}+={0,2}"
ALPHABET = string.ascii_letters + string.digits + "+/_-"

# Interpolation weight of the uniform distribution, so that no transition has zero probability.
SMOOTHING = 0.03

ASCII_SIZE = 128


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) for each ASCII character bigram."""

    log_ratios: list[float]

    def score(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in nats; positive values indicate randomness."""
        lookup_table = nested_literal(self.log_ratios, "array<double>")
        return aggregate(
            _encode_char_bigrams(token),
            lit(0.0),
            lambda acc, bigram: acc + lookup_table[bigram],
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on all samples with a non-null `value` and `is_random` label.

    Only bigram counts are collected to the driver, at most two rows per ASCII character pair.
    """
    bigrams_df = samples.dropna(subset=["value", "is_random"]).select(
        "is_random", explode(_encode_char_bigrams(col("value"))).alias("step")
    )
    counts, totals = Counter(), Counter()
    for is_random, bigram, count in (
        bigrams_df.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random, bigram] = count
        totals[is_random, bigram // ASCII_SIZE] += count

    def transition_prob(is_random: bool, bigram: int) -> float:
        uniform_prob = 1 / len(ALPHABET)
        estimated_prob = (counts[is_random, bigram] + uniform_prob) / (
            totals[is_random, bigram // ASCII_SIZE] + 1
        )
        return (1 - SMOOTHING) * estimated_prob + SMOOTHING * uniform_prob

    log_ratios = [0.0] * ASCII_SIZE**2
    for bigram in (ord(a) * ASCII_SIZE + ord(b) for a in ALPHABET for b in ALPHABET):
        log_ratios[bigram] = round(
            math.log(transition_prob(True, bigram) / transition_prob(False, bigram)), 4
        )
    return RandomnessModel(log_ratios)


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_log_ratio: float = 8.0
) -> DataFrame:
    """Add a `secrets` column with the spans detected in the full text, sorted by start and kind.

    The rules detect `assign` (a password, secret, token or key assigned six or more characters; the
    span includes its name), `access` (an access key id) and `hex` (24 or more hex digits). Rules
    run independently, so their spans may overlap. The model adds `random` tokens that are not
    contained in any rule span.

    Each row is processed independently and returned once, regardless of its id or other columns.
    Null and empty texts have no spans. An existing `secrets` column is overwritten.
    """

    def has_min_value_length(assignment: Column) -> Column:
        return (
            length(regexp_extract(assignment, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_CHARS
        )

    def find_secret_spans(text: Column) -> Column:
        assignments = spans.find_matches(
            text, ASSIGNMENT_PATTERN, text.contains("=") | text.contains(":")
        )
        rule_spans = concat(
            spans.matches_to_spans("assign", assignments, has_min_value_length),
            spans.matches_to_spans(
                "access", spans.find_matches(text, ACCESS_KEY_PATTERN), None
            ),
            spans.matches_to_spans(
                "hex", spans.find_matches(text, HEX_STRING_PATTERN), None
            ),
        )
        scored_spans = transform(
            spans.find_matches(text, TOKEN_PATTERN),
            lambda token: spans.span(
                lit(MODEL_KIND), token, model.score(token["value"])
            ),
        )
        model_spans = F.filter(scored_spans, lambda s: s["score"] >= min_log_ratio)
        return spans.merge_rule_and_model_spans(rule_spans, model_spans)

    kinds = lit([*RULE_KINDS, MODEL_KIND])
    sorted_spans = spans.sort_spans(
        evaluate_once(sanitized_text(), find_secret_spans),
        lambda s: (s["start"], array_position(kinds, s["kind"])),
    )
    return with_struct_fields(docs, struct(sorted_spans.alias("secrets")))


def redact_secrets(scanned_df: DataFrame, marker: str = "[SECRET]") -> DataFrame:
    """Replace the `secrets` spans in `text` with `marker`, preserving nulls and texts without secrets."""
    redacted = spans.redact(sanitized_text(), col("secrets"), lambda _: lit(marker))
    return scanned_df.withColumn("text", when(col("text").isNotNull(), redacted))


def query_secret_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's rule match counts, a digest of those matches and all secret spans."""
    docs = read_corpus_table(spark, input_dir)
    scanned_df = scan_secrets(
        docs, fit_randomness_model(generate_labelled_strings(docs))
    )
    return scanned_df.select(
        "doc_id", *spans.span_summary_columns(col("secrets"), RULE_KINDS)
    )


def _encode_char_bigrams(token: Column) -> Column:
    """Encode each character bigram as an integer. Non-ASCII characters are mapped to DEL."""

    def encode_pairs(codes: Column) -> Column:
        next_codes = F.slice(codes, 2, size(codes))
        return transform(next_codes, lambda code, i: codes[i] * ASCII_SIZE + code)

    max_code = lit(ASCII_SIZE - 1)
    return evaluate_once(
        transform(split(token, ""), lambda c: least(F.ascii(c), max_code)), encode_pairs
    )
