from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import collect_list, lit, sort_array

from fragmill.llm import near_dedup
from fragmill.llm.linking import find_spanning_edges
from fragmill.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    collect_by_id,
    documents,
    make_numbered_documents,
    make_random_words,
    read_sample_texts,
)


def find_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(
    texts: dict[int, str | None], shingle_words: int
) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[doc_id] = {b" ".join(words[i : i + shingle_words]) for i in starts}

    def is_similar(a: set, b: set) -> bool:
        return 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b)) > 0

    roots = find_components(
        shingles,
        (
            p
            for p in combinations(shingles, 2)
            if is_similar(shingles[p[0]], shingles[p[1]])
        ),
    )
    return {
        doc_id: (len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    }


@pytest.mark.parametrize("block_weight", [10, 256])
def test_clusters_and_chains_near_threshold_match_brute_force(
    spark, no_broadcasts, block_weight
):
    rng = random.Random(9)

    def make_variant(n: int) -> str:
        words = make_random_words("crowd", 100)
        for index in rng.sample(range(100), rng.randint(1, 3)):
            words[index] = f"edit{n}"
        return " ".join(words)

    chain = make_random_words("chain", 600)
    texts = [make_variant(n) for n in range(150)]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 400, 8)]
    texts += [
        *EDGE_CASE_TEXTS,
        "la la la la la",
        "A b",
        "a\tB",
        "b a",
        "É",
        "é",
        *texts[:9],
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        make_numbered_documents(spark, texts), block_weight=block_weight
    )
    expected = brute_force_near_dedup(dict(enumerate(texts)), 5)
    assert collect_by_id(result_df, "n_shingles", "component_id", "kept") == expected


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(make_random_words(seed, n))
        for seed, n in [(1, 100), (1, 80), (2, 100), (2, 79)]
    ]
    result_df = find_near_duplicates(
        make_numbered_documents(spark, texts), SimilarityConfig(shingle_words=1)
    )
    assert collect_by_id(result_df, "component_id") == {0: 0, 1: 0, 2: 2, 3: 3}


def test_signatures_at_max_distance_share_a_bucket(spark):
    config, rng = SimilarityConfig(), random.Random(0)
    rows = []
    for pair in range(200):
        signature = [rng.getrandbits(60) for _ in range(config.n_chunks)]
        chunk_distances = [2] * config.n_chunks
        chunk_distances[rng.randrange(config.n_chunks)] = 1
        assert sum(chunk_distances) == config.max_distance
        flip_masks = [
            sum(1 << 12 * position for position in rng.sample(range(5), n))
            for n in chunk_distances
        ]
        rows += [
            (2 * pair, signature),
            (2 * pair + 1, list(map(int.__xor__, signature, flip_masks))),
        ]
    buckets_df = near_dedup.find_candidate_buckets(
        spark.createDataFrame(rows, ["node", "signature"])
    )
    buckets = (
        buckets_df.groupBy("group").agg(sort_array(collect_list("node"))).collect()
    )
    assert sorted(row[1] for row in buckets) == [
        [2 * pair, 2 * pair + 1] for pair in range(200)
    ]
    assert collect_row_counts(buckets_df, "group_size") == {(2,): 400}


def test_near_duplicate_cluster_forms_one_large_bucket_per_chunk(spark):
    n_chunks = SimilarityConfig().n_chunks
    rng = random.Random(3)
    base_signature = [rng.getrandbits(60) for _ in range(n_chunks)]

    def perturb_chunk(chunk: int) -> int:
        positions = [position for position in range(5) if rng.random() < 0.05]
        return chunk ^ sum(rng.randint(1, 3) << 12 * position for position in positions)

    def must_share_bucket(a: int, b: int) -> bool:
        return sum((a ^ b) >> 12 * position & 0xFFF > 0 for position in range(5)) <= 1

    signatures = [list(map(perturb_chunk, base_signature)) for _ in range(200)]
    signatures_df = spark.createDataFrame(
        list(enumerate(signatures)), ["node", "signature"]
    )
    grouped = near_dedup.find_candidate_buckets(signatures_df).groupBy(
        "group", "group_size"
    )
    buckets = grouped.agg(sort_array(collect_list("node"))).collect()
    assert all(size == len(nodes) for _, size, nodes in buckets)
    assert sum(size > len(signatures) / 10 for _, size, _ in buckets) == n_chunks
    candidate_pairs = {
        pair for _, _, nodes in buckets for pair in combinations(nodes, 2)
    }
    all_pairs = combinations(enumerate(signatures), 2)
    assert candidate_pairs >= {
        (i, j) for (i, a), (j, b) in all_pairs if any(map(must_share_bucket, a, b))
    }


def test_splitting_large_group_preserves_connected_components(spark):
    values = [0] * 600 + random.Random(1).sample(range(2, 400), 200) + [1]

    def make_matcher(block):
        assert len(block) < 250
        block_values = block["value"].to_numpy()
        return lambda a, b: np.abs(block_values[a] - block_values[b]) <= 1

    rows = [(7, node, 1, value) for node, value in enumerate(values)]
    members_df = spark.createDataFrame(rows, ["group", "node", "weight", "value"])
    edges_df = find_spanning_edges(members_df, make_matcher, 40)
    nodes = range(len(values))
    expected_edges = (
        (a, b) for a, b in combinations(nodes, 2) if abs(values[a] - values[b]) <= 1
    )
    assert find_components(nodes, edges_df.collect()) == find_components(
        nodes, expected_edges
    )


def test_overlapping_groups_produce_few_distinct_edges(spark):
    rng, nodes = random.Random(2), range(400)
    rows = [
        (group, node, 1)
        for group in range(30)
        for node in rng.sample(nodes, 310 + 3 * group)
    ]
    members_df = spark.createDataFrame(rows, ["group", "node", "weight"])
    edges_df = find_spanning_edges(
        members_df, lambda _: lambda a, b: np.ones(len(a), bool), 40
    )
    distinct_edges = edges_df.distinct().collect()
    assert find_components(nodes, distinct_edges) == dict.fromkeys(nodes, 0)
    assert len(distinct_edges) < 4 * len(nodes)


def test_drop_near_duplicates_keeps_one_row_per_component_and_id(spark):
    text = " ".join(make_random_words(1, 200))
    other_text = " ".join(make_random_words(2, 200))
    rows = [
        (5, text),
        (5, text),
        (9, text + " more"),
        (None, text),
        (7, "b"),
        (7, "a"),
        (8, other_text),
    ]
    docs_df = documents(spark, [*rows, (1, None), (2, None)]).withColumn(
        "place", lit("theirs")
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (5, text),
        (None, text),
        (7, "a"),
        (8, other_text),
        (1, None),
        (2, None),
    ]
    assert collect_row_counts(deduplicated_df, "doc_id", "text") == dict.fromkeys(
        expected, 1
    )


def test_query_matches_brute_force_on_sample_corpus(spark, small_dir):
    result_df = near_dedup.query_near_dedup(spark, small_dir)
    actual = collect_by_id(result_df, "n_shingles", "component_id", "kept")
    assert actual == brute_force_near_dedup(read_sample_texts(small_dir), 4)


def test_empty_texts_with_duplicate_ids_do_not_merge_components(spark):
    rows = [
        (1, " ".join(make_random_words(1, 100))),
        (2, " ".join(make_random_words(1, 114)[14:])),
        (1, ""),
        (2, ""),
    ]
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(shingle_words=1)
    )
    assert collect_row_counts(result_df, "doc_id", "component_id") == {
        (1, 1): 2,
        (2, 2): 2,
    }
