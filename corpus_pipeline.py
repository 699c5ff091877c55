"""Pipeline stages that prepare a training corpus, from raw documents to token ids.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory containing the
`documents`, `labels` and `benchmark` tables. Every stage except the last returns only the columns
of `documents`. All columns are nullable; null or empty text passes every filter and produces no
tokens, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from fragmill.llm import toxicity
from fragmill.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from fragmill.llm.decontamination import drop_contaminated
from fragmill.llm.near_dedup import drop_near_duplicates
from fragmill.llm.piece_coding import encode_texts
from fragmill.llm.secret_samples import generate_labelled_strings
from fragmill.llm.secret_scan import fit_randomness_model, redact_secrets, scan_secrets
from fragmill.runtime import materialize, supersede


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose toxicity score is at or above their language's threshold, evaluated per row.

    The model is trained on the labelled documents in the corpus directory. The thresholds are
    calibrated on the rows of `docs` that have a label there.
    """
    labels = toxicity.read_training_labels(spark, sf_dir)
    model = toxicity.fit_toxicity_model(read_corpus_table(spark, sf_dir), labels)
    scored = materialize(
        toxicity.score_toxicity(docs.select(*DOCUMENT_COLUMNS), model), "scored"
    )
    flagged = toxicity.apply_toxicity_thresholds(
        scored, toxicity.calibrate_language_thresholds(scored, labels)
    )
    return flagged.where(~col("rejected")).select(*DOCUMENT_COLUMNS)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one row per duplicated id.

    Documents match at a similarity threshold of 0.8 on five-word shingles. Rows with a null id
    are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain text from the corpus's benchmark table, evaluated per row."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` for the affected rows. No rows are dropped."""
    scanned = scan_secrets(docs, fit_randomness_model(generate_labelled_strings(docs)))
    n_chars = when(size("secrets") > 0, length("text")).otherwise(col("n_chars"))
    return (
        redact_secrets(scanned).withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and a flag for whether the ids decode to the original text."""
    return encode_texts(docs.select(*DOCUMENT_COLUMNS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for index, (name, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        docs = supersede(docs, result, name) if index else materialize(result, name)
    return docs
