"""Contract tests for all operators: nulls, duplicates, long texts, column name collisions and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, pmod

from fragmill.llm import pii, toxicity
from fragmill.llm.decontamination import drop_contaminated
from fragmill.llm.license_scan import scan_licenses
from fragmill.llm.near_dedup import find_near_duplicates
from fragmill.llm.piece_coding import encode_texts
from fragmill.llm.pii_samples import generate_labelled_snippets
from fragmill.llm.quality import clean_lines
from fragmill.llm.secret_samples import generate_labelled_strings
from fragmill.llm.secret_scan import fit_randomness_model, scan_secrets
from fragmill.llm.substring_dedup import remove_repeated_passages
from fragmill.llm.token_counts import count_tokens
from tests.llm.support import (
    collect_row_counts,
    make_numbered_documents,
    make_edge_case_documents,
)


def judge_toxicity(docs_df):
    labels_df = docs_df.select("doc_id", pmod("doc_id", lit(2)).alias("toxic"))
    scored_df = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity_model(docs_df, labels_df, max_bytes=999)
    )
    return toxicity.apply_toxicity_thresholds(
        scored_df, toxicity.calibrate_language_thresholds(scored_df, labels_df)
    )


def decontaminate(docs_df):
    benchmark_df = make_numbered_documents(
        docs_df.sparkSession, [None, "", "an item that none of these documents quotes"]
    )
    return drop_contaminated(
        docs_df, benchmark_df.withColumnRenamed("doc_id", "item_id")
    )


def find_secrets(docs_df):
    return scan_secrets(
        docs_df, fit_randomness_model(generate_labelled_strings(docs_df, n_made=100))
    )


def find_personal_data(docs_df):
    return pii.scan_personal_data(
        docs_df, pii.fit_pii_model(generate_labelled_snippets(docs_df.sparkSession, 99))
    )


PASSTHROUGH_OPERATORS = [
    scan_licenses,
    find_secrets,
    count_tokens,
    clean_lines,
    decontaminate,
    encode_texts,
    find_personal_data,
    judge_toxicity,
]
OPERATORS = [*PASSTHROUGH_OPERATORS, remove_repeated_passages, find_near_duplicates]


@pytest.mark.parametrize("operator", OPERATORS)
def test_returns_each_edge_case_row_exactly_once(spark, operator):
    docs_df = make_edge_case_documents(spark)
    result_df = spark.createDataFrame(operator(docs_df).toArrow())
    assert collect_row_counts(result_df, "doc_id") == collect_row_counts(
        docs_df, "doc_id"
    )
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    if operator in PASSTHROUGH_OPERATORS:
        passthrough_columns = (
            "doc_id",
            "text",
            "lang",
            "row",
            "columns",
            "label",
            "`a.b`",
            "_route",
        )
        assert collect_row_counts(
            result_df, *passthrough_columns
        ) == collect_row_counts(docs_df, *passthrough_columns)


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_empty_result(spark, operator):
    assert operator(make_numbered_documents(spark, [])).collect() == []


@pytest.mark.parametrize("operator", [scan_licenses, find_secrets, find_personal_data])
def test_scan_plans_have_no_python_udfs_or_shuffles(spark, tiny_dir, operator):
    scanned_df = operator(spark.read.parquet(f"{tiny_dir}/documents.parquet"))
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("Python", "Arrow", "Exchange", "Join", "from_json")
    )


def test_invalid_utf8_is_treated_as_replacement_character(spark):
    # The 0xFF byte is intentionally invalid UTF-8.
    docs_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert clean_lines(docs_df).first().word_chars == 3
    assert encode_texts(docs_df).first().round_trip
