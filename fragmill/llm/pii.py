"""PII detection using fixed rules and boosted trees that score high-recall candidate spans.

The scan uses only built-in functions and does not shuffle. For training, Spark counts the distinct
feature combinations in labelled texts, and the trees are fitted on those counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    desc,
    exists,
    inline_outer,
    length,
    lit,
    pmod,
    struct,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from fragmill.llm import spans
from fragmill.llm.boosting import BoostedTrees, fit_boosted_trees
from fragmill.llm.calibration import calibrate_thresholds
from fragmill.llm.corpus import (
    evaluate_once,
    nested_literal,
    read_corpus_table,
    sanitized_text,
    with_struct_fields,
)
from fragmill.llm.pii_candidates import KINDS, candidates, extract_digits, passes_luhn
from fragmill.llm.pii_samples import generate_labelled_snippets
from fragmill.runtime import materialize

RULE_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds and possessive quantifiers do not change what matches. They prevent a long run of
# letters or digits from being retried at every character or overflowing the stack.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
IPV4_OCTETS_PATTERN = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:\.|$)){4}$"

DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees that score candidates, with a redaction threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    def select(self, candidate_spans: Column) -> Column:
        """Return the spans of candidates whose score meets the threshold for their kind."""
        threshold_map = nested_literal(self.thresholds, "map<string, double>")
        scored = transform(
            candidate_spans,
            lambda span: spans.span(
                span["kind"], span, self.trees.chance(span["features"])
            ),
        )
        return F.filter(
            scored,
            lambda span: span["score"] >= try_element_at(threshold_map, span["kind"]),
        )


def fit_pii_model(
    samples: DataFrame, miss_cost: float = 3.0, max_examples: int = 50_000
) -> PiiModel:
    """Train a model on texts labelled with their PII `spans` (kind, start, end).

    Three quarters of the texts are used to fit the trees, on their `max_examples` most frequent
    combinations of features and label. The rest calibrate the thresholds, with a false negative
    costing `miss_cost` false positives. A kind absent from the calibration set is detected only by
    the rules.
    """

    def matches_candidate(true_span: Column) -> Column:
        same_offsets = (true_span["start"] == col("start")) & (
            true_span["end"] == col("end")
        )
        return same_offsets & (true_span["kind"] == col("kind"))

    is_calibration = (pmod(xxhash64("text"), lit(4)) == 0).alias("calibrates")
    candidate_rows = samples.select(
        is_calibration,
        "spans",
        inline_outer(evaluate_once(sanitized_text(), candidates)),
    )
    label = coalesce(exists("spans", matches_candidate), lit(False)).alias("label")
    examples = candidate_rows.select("calibrates", "kind", "features", label)
    examples = materialize(examples, "pii-examples").where(col("kind").isNotNull())

    train_counts = (
        examples.where(~col("calibrates")).groupBy("features", "label").count()
    )
    rows = (
        train_counts.orderBy(desc("count"), "features", "label")
        .limit(max_examples)
        .collect()
    )
    trees = fit_boosted_trees(*(np.array([row[i] for row in rows]) for i in range(3)))

    scored = examples.where("calibrates").withColumn(
        "score", trees.chance(col("features"))
    )
    thresholds = calibrate_thresholds(scored, "kind", DEFAULT_THRESHOLD, miss_cost)
    return PiiModel(trees, dict(thresholds.collect()))


def scan_personal_data(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add `personal_data`, the PII spans in each full text, sorted by kind and then start.

    The rules detect email addresses, IPv4 addresses, card numbers with a valid check digit and
    international phone numbers. Each rule runs independently, so their spans may overlap. The model
    adds spans not contained in any other, covering more formats of those kinds, `ssn` and `iban`.

    Every row is scanned independently and returned once, regardless of its id or other columns.
    Null and empty texts have no spans. An existing `personal_data` column is replaced.
    """

    def find_spans(text: Column) -> Column:
        return spans.merge_rule_and_model_spans(
            _find_rule_spans(text), model.select(candidates(text))
        )

    kinds = lit(list(KINDS))
    sorted_spans = spans.sort_spans(
        evaluate_once(sanitized_text(), find_spans),
        lambda span: (array_position(kinds, span["kind"]), span["start"]),
    )
    return with_struct_fields(docs, struct(sorted_spans.alias("personal_data")))


def redact_personal_data(scanned: DataFrame) -> DataFrame:
    """Replace the `personal_data` spans in `text` with markers such as [EMAIL]. Nulls stay null."""
    redacted = spans.redact(
        sanitized_text(),
        col("personal_data"),
        lambda span: concat(lit("["), upper(span["kind"]), lit("]")),
    )
    return scanned.withColumn("text", when(col("text").isNotNull(), redacted))


def query_personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each document's PII: counts and digests of the rule matches, plus all spans."""
    model = fit_pii_model(generate_labelled_snippets(spark))
    scanned = scan_personal_data(read_corpus_table(spark, input_dir), model)
    return scanned.select(
        "doc_id", *spans.span_summary_columns(col("personal_data"), RULE_KINDS)
    )


def _find_rule_spans(text: Column) -> Column:
    def is_card(value: Column) -> Column:
        return evaluate_once(
            extract_digits(value), lambda d: length(d).between(16, 19) & passes_luhn(d)
        )

    def is_phone(value: Column) -> Column:
        return length(extract_digits(value)).between(8, 15)

    def apply_rules(has_digit: Column) -> Column:
        rules = (
            ("email", EMAIL_PATTERN, text.contains("@"), None),
            ("ip", IP, has_digit, lambda value: value.rlike(IPV4_OCTETS_PATTERN)),
            ("card", CARD_PATTERN, has_digit, is_card),
            ("phone", PHONE_PATTERN, text.contains("+"), is_phone),
        )
        return concat(
            *(
                spans.matches_to_spans(
                    kind, spans.find_matches(text, pattern, prefilter), validator
                )
                for kind, pattern, prefilter, validator in rules
            )
        )

    return evaluate_once(text.rlike("[0-9]"), apply_rules)
