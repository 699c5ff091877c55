"""Tests for secret detection and redaction. All credentials are fake."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, size

from fragmill.llm.corpus import read_corpus_table
from fragmill.llm.secret_samples import generate_labelled_strings
from fragmill.llm.secret_scan import (
    fit_randomness_model,
    query_secret_scan,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_numbered_documents,
    read_sample_texts,
)

SECRET_RULES = (
    (
        "assign",
        r"(?ai)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    ("access", r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    ("hex", r"[0-9a-f]+", lambda match: len(match[0]) >= 24),
)


def find_secrets_reference(text: str | None) -> list[str]:
    matches = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, is_valid) in enumerate(SECRET_RULES)
        for match in filter(is_valid, re.finditer(pattern, text or ""))
    )
    return [span for _, _, span in matches]


@pytest.fixture(scope="module")
def model(spark, tiny_dir):
    return fit_randomness_model(
        generate_labelled_strings(read_corpus_table(spark, tiny_dir))
    )


def test_rules_match_reference_regexes(spark, tiny_dir, tmp_path):
    rng = random.Random(2)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "toKen",
        "=",
        ": ",
        ' = "',
        "'",
        " ",
        "😀",
    ]
    fragments += [
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "cafe",
        "abcde",
        "\n",
        "é",
        "token=",
        "secret:",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        *read_sample_texts(tiny_dir).values(),
        "é token=abcdef " * 20_000,
    ]
    make_numbered_documents(spark, texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    result_df = query_secret_scan(spark, str(tmp_path))
    actual = collect_by_id(
        result_df, "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    )
    for doc_id, text in enumerate(texts):
        expected = find_secrets_reference(text)
        counts = [
            sum(span.startswith(kind) for span in expected)
            for kind, _, _ in SECRET_RULES
        ]
        assert actual[doc_id][:4] == (
            *counts,
            hashlib.sha256(",".join(expected).encode()).hexdigest(),
        )
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", actual[doc_id][4]) == expected
        )


def test_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = random.Random(3)
    encoders = (
        base64.b64encode,
        base64.urlsafe_b64encode,
        base64.b32encode,
        base64.b16encode,
    )
    keys = [
        encode(rng.randbytes(18)).decode() for encode in encoders for _ in range(100)
    ]
    identifiers = {
        name for obj in (F, spark, spark.range(1), pytest, re) for name in dir(obj)
    }
    identifiers = [name for name in identifiers if len(name) >= 16]
    assert len(identifiers) > 100

    def compute_flag_rate(values: list[str]) -> float:
        scanned_df = scan_secrets(
            make_numbered_documents(spark, [f"set {value} here" for value in values]),
            model,
        )
        return scanned_df.where(size("secrets") > 0).count() / len(values)

    assert compute_flag_rate(keys) > 0.97
    assert compute_flag_rate(identifiers) < 0.02


def test_model_does_not_flag_unseen_prose(spark, small_dir, model):
    scanned_df = scan_secrets(read_corpus_table(spark, small_dir), model)
    for row in (
        scanned_df.select("text", inline("secrets")).where("kind = 'random'").collect()
    ):
        assert re.search(r"\d", row.text[row.start : row.end])


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    texts = [
        f'😀 token = "{"0123456789abcdef" * 2}"﻿ and x9Kq2ZvB7mWp4RtY8jLc. End',
        "nothing here",
        None,
    ]
    redacted = collect_by_id(
        redact_secrets(scan_secrets(make_numbered_documents(spark, texts), model)),
        "text",
    )
    assert redacted == {
        0: '😀 [SECRET]"﻿ and [SECRET]. End',
        1: "nothing here",
        2: None,
    }


def test_untrained_model_adds_no_findings(spark):
    samples_df = spark.createDataFrame(
        [(None, True), ("a", None)], "value string, is_random boolean"
    )
    scanned_df = scan_secrets(
        make_numbered_documents(spark, ["x9Kq2ZvB7mWp4RtY8jLc"]),
        fit_randomness_model(samples_df),
    )
    assert scanned_df.first().secrets == []
