"""Near-duplicate detection by a multi-index Hamming join on b-bit MinHash signatures.

A signature holds 12 bits from each of 80 MinHash values, packed into 16 chunks of five. Two sets
with Jaccard similarity J differ at each position with probability 1 - J. If they differ in at most
31 positions, some chunk differs in at most one (pigeonhole principle). Each chunk is therefore
indexed five times, masking one position at a time, which guarantees that all such pairs share a
bucket. The miss rate is about 1 in 30,000 at similarity 0.8 and 1 in 10^11 at 0.9.

Documents with identical shingle sets are indexed once. Signatures within the maximum distance form
candidate groups, and matches are then verified within each group on the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from fragmill.llm.arrays import (
    lengths_to_offsets,
    chain_hashes,
    mix64,
    offsets_to_segment_ids,
    ranges,
    find_run_starts,
    sums,
)
from fragmill.llm.blocks import lists, apply_text_udf
from fragmill.llm.corpus import read_corpus_table, sanitized_text, with_struct_fields
from fragmill.llm.linking import find_spanning_edges_with_sizes, find_spanning_edges
from fragmill.llm.words import split_words, to_utf8_buffer
from fragmill.operators.components import find_connected_components
from fragmill.operators.joins import lookup
from fragmill.runtime import materialize, delete_materialized

# A chunk of five 12-bit positions fits into one long.
POSITION_BITS = 12
POSITION_MASK = (1 << POSITION_BITS) - 1
POSITION_SHIFTS = np.arange(5) * POSITION_BITS

# During set comparison, a document's weight is 1, plus 1 for every this many shingles.
SHINGLES_PER_WEIGHT = 256

# Buckets in which one value accounts for this fraction of members yield fewer pairs when merged.
HUB_FRACTION = 0.75


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and index size for near-duplicate detection.

    A shingle is `shingle_words` consecutive words, split on ASCII whitespace and with A-Z
    lowercased; a shorter document has one shingle with all its words. Two documents match if the
    Jaccard similarity of their shingle sets is at least `min_percent`. Signatures may differ in two
    fifths of their positions, which suits thresholds of 80 percent and above; more chunks reduce
    the miss rate further.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_chunks: int = 16

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance that guarantees a chunk with at most one mismatch."""
        return 2 * self.n_chunks - 1

    def sketch(self, texts: pa.Array) -> list:
        """Compute each text's shingle count, checksum (sum of shingle hashes) and signature."""
        shingles, offsets = self._shingle_hashes(texts)
        has_shingles = np.diff(offsets) > 0
        n_positions = self.n_chunks * len(POSITION_SHIFTS)
        multipliers = (
            mix64(np.arange(1, n_positions + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        hashes32 = shingles.astype(np.uint32)
        starts = offsets[:-1][has_shingles]
        min_hashes = np.zeros((len(texts), n_positions), np.uint64)
        for position, multiplier in enumerate(multipliers):
            min_hashes[has_shingles, position] = np.minimum.reduceat(
                hashes32 * multiplier, starts
            )
        low_bits = (
            (mix64(min_hashes) & POSITION_MASK)
            .view(np.int64)
            .reshape(-1, len(POSITION_SHIFTS))
        )
        chunks = (low_bits << POSITION_SHIFTS).sum(axis=1)
        signatures = lists(np.arange(len(texts) + 1) * self.n_chunks, chunks)
        return [np.diff(offsets), sums(shingles.view(np.int64), offsets), signatures]

    def signature_matcher(self, batch: pa.RecordBatch):
        """Return a predicate that filters row pairs by Hamming distance and set size ratio."""
        chunks = batch["signature"].flatten().to_numpy()
        hashes = (chunks[:, None] >> POSITION_SHIFTS & POSITION_MASK).astype(np.uint16)
        hashes, sizes = hashes.reshape(len(batch), -1), batch["n_shingles"].to_numpy()

        def signatures_match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            smaller = np.minimum(sizes[a], sizes[b])
            larger = np.maximum(sizes[a], sizes[b])
            distance = np.count_nonzero(hashes[a] != hashes[b], axis=1)
            return (distance <= self.max_distance) & (
                100 * smaller >= self.min_percent * larger
            )

        return signatures_match

    def set_matcher(self, batch: pa.RecordBatch):
        """Return a predicate that verifies `signature_matcher` pairs on their unhashed shingles."""
        signatures_match = self.signature_matcher(batch)

        @cache
        def shingles(row: int) -> set[bytes]:
            words = batch["text"][row].as_py().encode().lower().split()
            shifted = (
                words[shift:] for shift in range(min(self.shingle_words, len(words)))
            )
            return set(map(b" ".join, zip(*shifted)))

        def meets_threshold(a: int, b: int) -> bool:
            overlap = len(shingles(a) & shingles(b))
            return 100 * overlap >= self.min_percent * (
                len(shingles(a)) + len(shingles(b)) - overlap
            )

        def sets_match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            is_match = signatures_match(a, b)
            candidates = np.flatnonzero(is_match)
            is_match[candidates] = list(
                map(meets_threshold, a[candidates].tolist(), b[candidates].tolist())
            )
            return is_match

        return sets_match

    def _shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(*to_utf8_buffer(pc.ascii_lower(texts)))
        hashes = words.hashes()
        n_words = np.diff(words.bounds)
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        starts = ranges(words.bounds[:-1], counts)
        offsets = lengths_to_offsets(counts)
        lengths = np.repeat(n_words, counts)
        shingles = np.zeros(len(starts), np.uint64)
        for shift in range(self.shingle_words):
            word_hashes = hashes.take(starts + shift, mode="clip") * (shift < lengths)
            shingles = chain_hashes(shingles, word_hashes)
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        distinct_idx = find_run_starts(offsets_to_segment_ids(offsets), shingles)
        return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = 256,
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept`.

    `component_id` is the smallest id in the connected component, and that document is the one kept.
    Every input row is returned once. Rows that share an id are treated as one document with the
    matches of all its texts. Null and empty texts never match. Neither do rows with a null id,
    which are kept and have no component. Other input columns are not read. `block_weight` limits
    how much work a task processes at a time and does not affect the result.
    """
    texts = docs.select(col("doc_id").cast("long").alias("node"), "text")
    sketches = materialize(_with_sketches(texts, similarity).drop("text"), "sketches")

    valid_sketches = sketches.where(col("node").isNotNull() & (col("n_shingles") > 0))
    distinct_sets = valid_sketches.groupBy("checksum", "n_shingles", "signature").agg(
        F.min("node").alias("node"), (F.min("node") < F.max("node")).alias("has_copies")
    )
    distinct_sets = materialize(distinct_sets, "distinct-sets")

    signatures = distinct_sets.select("node", "n_shingles", "signature")
    weights = {"weight": lit(1), "group_weight": col("group_size")}
    bucket_members = (
        find_candidate_buckets(signatures).join(signatures, "node").withColumns(weights)
    )
    candidate_edges = find_spanning_edges_with_sizes(
        bucket_members, similarity.signature_matcher, block_weight
    )
    candidate_groups = _sketch_candidate_groups(
        find_connected_components(candidate_edges, "node", "label"),
        texts,
        similarity,
        block_weight,
    )
    verified_edges = find_spanning_edges(
        candidate_groups, similarity.set_matcher, block_weight
    )

    components = find_connected_components(
        verified_edges.union(_link_exact_duplicates(valid_sketches, distinct_sets)),
        "node",
        "label",
    )
    delete_materialized(distinct_sets)
    return lookup(
        sketches.select("node", "n_shingles"), components, ["node"], "left"
    ).select(
        col("node").alias("doc_id"),
        "n_shingles",
        coalesce("root", "node").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, with the input's columns.

    Among rows that share an id, the one whose text sorts first is kept. All rows with a null id
    are kept.
    """
    duplicate_ids = (
        find_near_duplicates(docs, similarity).where(~col("kept")).select("doc_id")
    )
    keyed_rows = docs.where(col("doc_id").isNotNull()).select(
        "doc_id", struct("*").alias("row")
    )
    id_window = Window.partitionBy("doc_id").orderBy(
        asc_nulls_last("row.text"), "tie_break"
    )
    first_per_id = (
        keyed_rows.withColumn(
            "tie_break", xxhash64(to_json(col("row").dropFields("text")))
        )
        .withColumn("place", row_number().over(id_window))
        .where(col("place") == 1)
    )
    deduplicated = first_per_id.join(duplicate_ids, "doc_id", "left_anti").select(
        "row.*"
    )
    return deduplicated.union(docs.where(col("doc_id").isNull()))


def query_near_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, input_dir), SimilarityConfig(shingle_words=4)
    )


def _with_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    schema = "n_shingles long, checksum long, signature array<long>"
    return with_struct_fields(texts, apply_text_udf(similarity.sketch, schema))


def find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return the `node`s and `group_size` of each bucket (`group`) with more than one member.

    Buckets with identical members are deduplicated, and buckets dominated by the same chunk value
    are merged. A large cluster of near duplicates therefore produces one group per chunk rather
    than one per masked position.
    """
    # The index entries are about ten times the size of the signatures, so they need more partitions.
    n_partitions = int(signatures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = signatures.repartition(n_partitions, "node").select(
        "node", posexplode("signature").alias("number", "chunk")
    )
    node_values = chunks.select("node", xxhash64("number", "chunk").alias("value"))
    return lookup(node_values, _index_groups_by_value(chunks), ["value"]).select(
        inline("groups"), "node"
    )


def _index_groups_by_value(chunks: DataFrame) -> DataFrame:
    """Map each chunk `value` to the `groups` that nodes with that value belong to.

    Each value is indexed once, however many nodes share it. Values in a bucket differ at a single
    position, so there are at most 4096 of them, which bounds the window partition size.
    """
    masks = [~(POSITION_MASK << shift) for shift in POSITION_SHIFTS.tolist()]
    value_stats = chunks.groupBy("number", "chunk").agg(
        count("*").alias("size"),
        F.min("node").alias("least"),
        F.max("node").alias("greatest"),
        F.sum(F.hash("node")).alias("checksum"),
    )
    membership_aggs = {
        "size": F.sum,
        "least": F.min,
        "greatest": F.max,
        "checksum": F.sum,
    }
    entries = value_stats.withColumn("mask", explode(lit(masks))).select(
        xxhash64("number", "mask", col("chunk").bitwiseAND(col("mask"))).alias(
            "bucket"
        ),
        xxhash64("number", "chunk").alias("value"),
        *membership_aggs,
    )
    bucket_window = Window.partitionBy("bucket")
    shared_buckets = entries.select(
        "bucket",
        "value",
        col("size").alias("n_holders"),
        *(
            agg(name).over(bucket_window).alias(name)
            for name, agg in membership_aggs.items()
        ),
    ).where(col("least") < col("greatest"))
    dominant_value = F.max(
        when(col("n_holders") >= HUB_FRACTION * col("size"), col("value"))
    )
    return (
        shared_buckets.withColumn(
            "group", coalesce(dominant_value.over(bucket_window), "bucket")
        )
        .withColumn(
            "listed", F.min("bucket").over(Window.partitionBy(*membership_aggs))
        )
        .where(col("bucket") == col("listed"))
        .select("group", "value", "n_holders")
        .repartition("group")
        .distinct()
        .withColumn("group_size", F.sum("n_holders").over(Window.partitionBy("group")))
        .groupBy("value")
        .agg(collect_list(struct("group", "group_size")).alias("groups"))
    )


def _sketch_candidate_groups(
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Fetch each candidate `group`'s texts and re-sketch them, since an id may have several."""
    members = components.select(
        col("root").alias("group"), explode(array("node", "root")).alias("node")
    ).distinct()
    member_texts = (
        lookup(texts, members, ["node"]).withColumn("text", sanitized_text()).distinct()
    )
    weight = least(
        1 + floor(col("n_shingles") / SHINGLES_PER_WEIGHT), lit(block_weight)
    )
    sketches = _with_sketches(member_texts, similarity).where(col("n_shingles") > 0)
    return sketches.drop("checksum").withColumn("weight", weight)


def _link_exact_duplicates(sketches: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Link each document to the smallest id with an identical shingle set."""
    join_keys = ["checksum", xxhash64("n_shingles", "signature").alias("digest")]
    representatives = distinct_sets.where("has_copies").select(
        *join_keys, col("node").alias("label")
    )
    duplicates = lookup(
        sketches.select(*join_keys, "node"), representatives, ["checksum", "digest"]
    )
    return duplicates.select("node", "label")
