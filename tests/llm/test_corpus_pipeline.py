from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from fragmill.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from tests.llm.support import (
    collect_row_counts,
    collect_by_id,
    make_numbered_documents,
    make_edge_case_documents,
    read_sample_texts,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, small_dir):
    result = corpus_pipeline.run(spark, small_dir)
    output_texts = collect_by_id(result, "text")
    input_texts = read_sample_texts(small_dir)
    labels = collect_by_id(read_corpus_table(spark, small_dir, "labels"), "toxic")
    benchmark_items = [
        row.text for row in read_corpus_table(spark, small_dir, "benchmark").collect()
    ]

    assert 0.7 * len(input_texts) < len(output_texts) == len(set(output_texts.values()))
    assert sum(labels.get(doc_id, 0) for doc_id in output_texts) < 0.25 * sum(
        labels.values()
    )
    assert not any(
        item in text for item in benchmark_items for text in output_texts.values()
    )
    assert not any(re.search("[0-9a-f]{24}", text) for text in output_texts.values())
    modified_texts = [
        text for doc_id, text in output_texts.items() if text != input_texts[doc_id]
    ]
    assert modified_texts and all("[SECRET]" in text for text in modified_texts)
    is_valid = col("round_trip") & (col("n_chars") == length("text"))
    assert result.where(is_valid).count() == len(output_texts)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, small_dir, name):
    docs = make_edge_case_documents(spark)
    result = STAGES[name](spark, docs, small_dir)
    assert tuple(result.columns[:5]) == DOCUMENT_COLUMNS
    assert len(result.columns) == (8 if name == "sentencepiece" else 5)
    dropped_counts = collect_row_counts(docs, "doc_id") - collect_row_counts(
        spark.createDataFrame(result.toArrow()), "doc_id"
    )
    assert dropped_counts == ({(4,): 2, (5,): 1} if name == "near_dedup" else {})
    assert (
        STAGES[name](spark, make_numbered_documents(spark, []), small_dir).collect()
        == []
    )
