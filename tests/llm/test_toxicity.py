from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when

from fragmill.llm import text_cnn, toxicity
from fragmill.llm.corpus import read_corpus_table
from tests.llm.support import collect_by_id, make_numbered_documents, make_random_words

# A nonsense word used as a placeholder for a toxic term.
TOXIC_WORD = "blorgwit"


def make_labelled_dataset(spark, texts: list[str], labels: list[int | None]):
    return make_numbered_documents(spark, texts), spark.createDataFrame(
        enumerate(labels), "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(spark):
    word_lists = (
        [
            *make_random_words(n % 7, 20),
            *[TOXIC_WORD] * (n % 5 == 0),
            *make_random_words(n, 9),
        ]
        for n in range(300)
    )
    texts = list(map(" ".join, word_lists))
    return toxicity.fit_toxicity_model(
        *make_labelled_dataset(spark, texts, [int(TOXIC_WORD in t) for t in texts])
    )


def test_recall_and_false_positive_rate_on_held_out_documents(spark, medium_dir):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    predictions_df = (
        toxicity.query_toxicity(spark, medium_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    for flag_column in ("predicted", "rejected"):
        flag_rates = dict(
            predictions_df.groupBy("toxic")
            .agg(avg(col(flag_column).cast("int")))
            .collect()
        )
        assert flag_rates[1] > 0.9
        assert flag_rates[0] < 0.01


def test_scores_are_independent_of_held_out_labels_and_metadata(
    spark, small_dir, tmp_path
):
    flipped_label = when(toxicity.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df = read_corpus_table(spark, small_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = read_corpus_table(spark, small_dir).selectExpr(
        "doc_id", "text", "'x' AS lang"
    )
    docs_df.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    scores = collect_by_id(toxicity.query_toxicity(spark, str(tmp_path)), "score")
    expected = collect_by_id(toxicity.query_toxicity(spark, small_dir), "score")
    assert scores == expected


def test_detects_toxic_word_at_end_of_long_text(spark, model):
    filler = " ".join(make_random_words("filler", 150_000))
    texts = [f"{filler} “{TOXIC_WORD.upper()}”!", filler, "", None]
    scores = collect_by_id(
        toxicity.score_toxicity(make_numbered_documents(spark, texts), model), "score"
    )
    assert scores[0] > 0.7 > 0.1 > scores[1]
    assert 0 <= scores[2] == scores[3] < 0.1


def test_learns_word_without_dedicated_embedding(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_EMBEDDINGS", 5)
    # A second, rarer placeholder term. The five hashes of TOXIC_WORD fill all dedicated embedding rows.
    rare_word = "zandrifex"
    toxic_words = {0: TOXIC_WORD, 1: TOXIC_WORD, 2: rare_word}
    texts = [
        f"{make_random_words(n, 1)[0]} {toxic_words.get(n % 8, make_random_words(-n, 1)[0])}"
        for n in range(800)
    ]
    labels = [int(n % 8 in toxic_words) for n in range(800)]
    model = toxicity.fit_toxicity_model(*make_labelled_dataset(spark, texts, labels))
    unseen_df = make_numbered_documents(spark, [f"quaint {rare_word}", "quaint yellow"])
    scores = collect_by_id(toxicity.score_toxicity(unseen_df, model), "score")
    assert scores[0] > 0.7 > 0.1 > scores[1]


def test_wider_conv_filters_learn_word_order():
    rng = np.random.default_rng(0)
    labels = np.arange(2400) % 2
    word_ids = rng.integers(3, 20, (len(labels), 8))
    word_ids[:, 3], word_ids[:, 4] = 1 + labels, 2 - labels
    embedding_ids = np.repeat(
        word_ids.reshape(-1, 1), len(text_cnn.STEM_LENGTHS), axis=1
    )
    offsets = np.arange(len(labels) + 1) * 8
    network = text_cnn.train_network(
        np.split(embedding_ids, 2400)[:2000], labels[:2000], np.zeros(20)
    )
    probabilities = network.chances(embedding_ids, offsets)
    assert ((probabilities > 0.5) == labels)[2000:].mean() > 0.98
    np.testing.assert_array_equal(
        network.chances(embedding_ids, offsets, at_once=7), probabilities
    )


def test_single_class_labels_yield_constant_low_score(spark):
    docs_df, labels_df = make_labelled_dataset(
        spark, ["one text", "another text", "a third"], [0, 0, None]
    )
    scored_df = toxicity.score_toxicity(
        docs_df, toxicity.fit_toxicity_model(docs_df, labels_df)
    )
    assert list(collect_by_id(scored_df, "score").values()) == pytest.approx([0.25] * 3)


def test_per_language_thresholds_separate_classes(spark):
    cases = [("de", 0.205, 0), ("de", 0.405, 1), ("fr", 0.805, 0), ("fr", 0.9, 1)] * 10
    cases += [("es", 0.5, None), (None, 0.7, None)]
    rows = [(doc_id, *case) for doc_id, case in enumerate(cases)]
    scored_df = spark.createDataFrame(
        rows, "doc_id long, lang string, score double, toxic int"
    )
    predictions = toxicity.apply_toxicity_thresholds(
        scored_df, toxicity.calibrate_language_thresholds(scored_df, scored_df)
    ).collect()
    thresholds = {row.lang: row.threshold for row in predictions}
    assert thresholds == {"de": 0.4, "fr": 0.81, "es": 0.7, None: 0.7}
    assert all(
        row.rejected == (row.toxic == 1 or row.lang is None) for row in predictions
    )
