"""CNN-based toxicity scoring and filtering with per-language thresholds.

Spark draws a bounded sample of the labelled documents and finds the word hashes associated with
the label; the network (`text_cnn`) is trained on that sample. Scoring is a single pass with no
shuffle. Thresholds are calibrated on all labelled documents.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    desc,
    exp,
    explode_outer,
    lit,
    log,
    octet_length,
    struct,
    when,
    xxhash64,
)

from fragmill.llm.arrays import lengths_to_offsets
from fragmill.llm.blocks import lists, apply_text_udf
from fragmill.llm.calibration import calibrate_thresholds
from fragmill.llm.corpus import (
    hash_sample,
    read_corpus_table,
    sanitized_text,
    with_struct_fields,
)
from fragmill.llm.text_cnn import (
    N_EMBEDDINGS,
    STEM_LENGTHS,
    TextCNN,
    WordHasher,
    lookup_embedding_indices,
    train_network,
)
from fragmill.operators.joins import lookup
from fragmill.runtime import materialize, delete_materialized

DEFAULT_THRESHOLD = 0.7

# Limits on which hashes get a dedicated embedding. All others share the remaining embedding rows.
MAX_EMBEDDINGS = 32_000
MIN_DOCUMENTS_PER_HASH = 2


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and the word hashes that have a dedicated embedding."""

    known_hashes: pa.Array
    network: TextCNN


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_bytes: int = 32 << 20,
) -> ToxicityModel:
    """Train a classifier to predict `labels` (doc_id, toxic) from the document text only.

    Samples the first `max_examples` labelled ids in hash order, keeping as many whole texts as fit
    in `max_bytes`. Null ids and labels are dropped. Texts are deduplicated and count as toxic if
    any of their labels is toxic. Unless both classes are present, every text gets the same score.
    """
    raw_sample = materialize(
        _sample_labelled_texts(docs, labels, max_examples), "toxicity-sample"
    )
    sample = _limit_sample_size(raw_sample, max_examples, max_bytes)
    hasher = WordHasher()
    known_hashes, evidence = _select_informative_hashes(sample, hasher)

    def encode_texts(texts: pa.Array) -> list:
        hashes, bounds = hasher(texts)
        indices = lookup_embedding_indices(hashes, known_hashes).astype("<u2")
        return [
            [indices[start:end].tobytes() for start, end in zip(bounds, bounds[1:])]
        ]

    encoded = with_struct_fields(sample, apply_text_udf(encode_texts, "rows binary"))
    examples = sorted(encoded.select("place", "label", "rows").collect())
    delete_materialized(raw_sample)
    sequences = [
        np.frombuffer(row.rows, "<u2").reshape(-1, len(STEM_LENGTHS))
        for row in examples
    ]
    is_toxic = np.array([row.label for row in examples], bool)
    evidence = np.pad(evidence, (0, N_EMBEDDINGS - len(known_hashes)))
    return ToxicityModel(known_hashes, train_network(sequences, is_toxic, evidence))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column with the probability that the full text is toxic.

    Each row is scored independently, from its text only, and returned exactly once. Null and empty
    texts score the same as a text with no words. An existing `score` column is replaced.
    """
    hasher = WordHasher()

    def score_batch(texts: pa.Array) -> list:
        hashes, bounds = hasher(texts)
        return [
            model.network.chances(
                lookup_embedding_indices(hashes, model.known_hashes), bounds
            )
        ]

    return with_struct_fields(docs, apply_text_udf(score_batch, "score double"))


def calibrate_language_thresholds(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the `threshold` per `lang` that minimises errors on its labelled documents."""
    labelled = lookup(
        scored.select(_doc_id_column(), "lang", "score"),
        _deduplicate_labels(labels),
        ["doc_id"],
    )
    return materialize(
        calibrate_thresholds(labelled, "lang", DEFAULT_THRESHOLD), "thresholds"
    )


def apply_toxicity_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add or replace the `threshold` column and the `rejected` flag (score >= threshold).

    Null languages and languages with no labelled documents fall back to the default threshold.
    """
    packed = scored.drop("threshold", "rejected").select(
        "lang", struct("*").alias("columns")
    )
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return lookup(packed, thresholds, ["lang"], "left").select(
        "columns.*",
        threshold.alias("threshold"),
        (col("columns.score") >= threshold).alias("rejected"),
    )


def is_held_out() -> Column:
    """Return whether a document is in the one-third holdout set used for evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def read_training_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the labels from a corpus directory, excluding the holdout set."""
    return read_corpus_table(spark, input_dir, "labels").where(~is_held_out())


def query_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document's toxicity and apply both the default and per-language thresholds."""
    docs = read_corpus_table(spark, input_dir)
    labels = read_training_labels(spark, input_dir)
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels))
    scored = materialize(scored.select("doc_id", "lang", "score"), "toxicity-scores")
    return apply_toxicity_thresholds(
        scored, calibrate_language_thresholds(scored, labels)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def _doc_id_column() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.select(
        _doc_id_column(), (col("toxic").cast("int") == 1).alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample distinct texts with their `label` and a pseudo-random sort key, `place`."""
    candidates = hash_sample(
        _deduplicate_labels(labels), col("doc_id"), 2 * max_examples
    )
    sampled_labels = candidates.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select(_doc_id_column(), sanitized_text().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    examples = texts.groupBy("text").agg(F.max("label").alias("label"))
    return examples.withColumn("place", xxhash64("text"))


def _limit_sample_size(
    sample: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Keep the first texts that fit in `max_bytes` in total, skipping any that exceed it alone."""
    eligible = sample.where(octet_length("text") <= max_bytes)
    sizes = (
        eligible.select("place", octet_length("text"))
        .orderBy("place")
        .head(max_examples)
    )
    n_within_limit = bisect_right(
        list(accumulate(size for _, size in sizes)), max_bytes
    )
    return (
        eligible.where(col("place") <= sizes[n_within_limit - 1].place)
        if sizes
        else eligible
    )


def _select_informative_hashes(
    sample: DataFrame, hasher: WordHasher
) -> tuple[pa.Array, np.ndarray]:
    """Return the hashes that get a dedicated embedding and their toxicity evidence in [0, 1].

    Evidence is the squared fraction of a hash's texts that are toxic, weighted by the
    likelihood-ratio confidence that this fraction exceeds the sample's base rate. Any remaining
    embedding rows go to the most frequent hashes.
    """

    def get_distinct_hashes(texts: pa.Array) -> list:
        hashes, bounds = hasher(texts)
        per_text = [
            pc.unique(hashes[start:end].ravel())
            for start, end in zip(bounds, bounds[1:])
        ]
        return [
            lists(
                lengths_to_offsets([len(arr) for arr in per_text]),
                pa.concat_arrays(per_text),
            )
        ]

    n_texts, n_toxic = sample.agg(count("*"), count_if("label")).first()
    base_rate = (n_toxic + 1) / (n_texts + 2)
    hashes = explode_outer(
        apply_text_udf(get_distinct_hashes, "hashes array<long>")["hashes"]
    )
    counts = (
        sample.select("label", hashes.alias("hash"))
        .groupBy("hash")
        .agg(count("hash").alias("n"), count_if("label").alias("toxic"))
        .where(col("n") >= MIN_DOCUMENTS_PER_HASH)
    )
    toxic_count = col("toxic")
    clean_count = col("n") - col("toxic")
    toxic_rate = (toxic_count + base_rate / 4) / (col("n") + 1 / 4)
    log_ratio = toxic_count * log(toxic_rate / base_rate) + clean_count * log(
        (1 - toxic_rate) / (1 - base_rate)
    )
    confidence = when(
        toxic_rate > base_rate, 1 / (1 + n_texts * exp(-log_ratio))
    ).otherwise(0)
    evidence = F.round(confidence * F.pow(toxic_rate, 2), 2).alias("evidence")
    ranked = counts.select("hash", "n", evidence).orderBy(
        desc("evidence"), desc("n"), "hash"
    )
    top_hashes = ranked.limit(MAX_EMBEDDINGS).toArrow()
    return top_hashes["hash"].combine_chunks(), top_hashes["evidence"].to_numpy()
