"""Tests for PII detection and redaction. All names, addresses and numbers are fictional."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from fragmill.llm import pii
from fragmill.llm.boosting import fit_boosted_trees
from fragmill.llm.pii_samples import generate_labelled_snippets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_numbered_documents,
    read_sample_texts,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


PII_RULES = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
)


def find_pii_reference(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, pattern, is_valid in PII_RULES
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_pii_model(generate_labelled_snippets(spark))


def test_rules_match_reference_regexes(spark, tiny_dir, tmp_path):
    rng = random.Random(8)
    fragments = [
        "a@b.c",
        "_d",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "+4",
        "(",
        ")",
        "😀",
        "x",
        "0",
        "00255",
    ]
    fragments += [
        "256",
        "1.2.",
        "3.4",
        "4111 ",
        "1111",
        "4111111111111111",
        "555-0100",
        "\n",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(1500)]
    texts += [*EDGE_CASE_TEXTS[:8], *read_sample_texts(tiny_dir).values()]
    texts += ["a@b.c_d@e.f", "1 " * 30_000, "a@b" + ".c" * 30_000, "é a@b.cd " * 5_000]
    make_numbered_documents(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    result_df = pii.query_personal_data(spark, str(tmp_path))
    actual = collect_by_id(
        result_df, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )
    for doc_id, text in enumerate(texts):
        expected = find_pii_reference(text)
        counts = [
            sum(span.startswith(kind) for span in expected) for kind, _, _ in PII_RULES
        ]
        assert actual[doc_id][:5] == (
            *counts,
            hashlib.sha256(",".join(expected).encode()).hexdigest(),
        )
        assert set(expected) <= set(actual[doc_id][5].split(","))


def test_model_detects_pii_from_format_and_context(spark, model):
    cases = {
        "Please call 020 7946 0123 today": "Please call [PHONE] today",
        "Her SSN is 078-05-1120.": "Her SSN is [SSN].",
        "ask jo.bloggs [at] example [dot] org first": "ask [EMAIL] first",
        "😀 rené@example.org and a@example.org": "😀 [EMAIL] and [EMAIL]",
        "pay to DE89 3704 0044 0532 0130 00, thanks": "pay to [IBAN], thanks",
        "seen at 2001:db8:85a3::8a2e:370:7334 twice": "seen at [IP] twice",
        "my phone 2025550143": "my phone [PHONE]",
        "your order 2025550143": "your order 2025550143",
        "on 2024-03-15 at 12:30:45, for 1 250 000": "on 2024-03-15 at 12:30:45, for 1 250 000",
        None: None,
    }
    redacted_df = pii.redact_personal_data(
        pii.scan_personal_data(make_numbered_documents(spark, cases), model)
    )
    assert collect_by_id(redacted_df, "text") == dict(enumerate(cases.values()))


def test_recall_and_false_positive_rate_on_held_out_snippets(spark, model):
    held_out_df = generate_labelled_snippets(spark, 8000).subtract(
        generate_labelled_snippets(spark)
    )
    rows = pii.scan_personal_data(held_out_df, model).collect()
    detected = [
        any(
            finding.start <= true_span.start and true_span.end <= finding.end
            for finding in row.personal_data
        )
        for row in rows
        for true_span in row.spans
    ]
    false_positives = [
        any(finding.score for finding in row.personal_data)
        for row in rows
        if not row.spans
    ]
    assert np.mean(detected) > 0.97
    assert np.mean(false_positives) < 0.04


def test_boosted_trees_learn_interaction_and_spark_scores_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 2, (300, 6))
    labels = features[:, 0] & features[:, 3] | features[:, 5] & ~features[:, 0]
    trees = fit_boosted_trees(
        features, labels, np.ones(len(labels)), n_trees=20, depth=3
    )
    assert ((trees.chances(features) > 0.5) == labels).all()
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "features array<int>"
    )
    spark_scores = [
        row[0] for row in features_df.select(trees.chance(col("features"))).collect()
    ]
    np.testing.assert_allclose(spark_scores, trees.chances(features))


def test_untrained_model_falls_back_to_rules(spark):
    untrained_model = pii.fit_pii_model(generate_labelled_snippets(spark, 0))
    scanned_df = pii.scan_personal_data(
        make_numbered_documents(spark, ["call 202-555-0143, a@b.cd"]), untrained_model
    )
    assert [finding.kind for finding in scanned_df.first().personal_data] == ["email"]
