from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from fragmill.llm import substring_dedup
from fragmill.llm.substring_dedup import query_substring_dedup, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_numbered_documents,
    make_random_words,
    read_sample_texts,
    tokenize,
)


def deduplicate_brute_force(rows: list[tuple], window: int) -> list[list[str]]:
    """Return the words retained in each row, computed by enumerating every n-gram of every text."""

    def extract_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in extract_ngrams(tokenize(text)) if doc_id is not None else []:
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    result = []
    for doc_id, text in rows:
        words = tokenize(text)
        indexed_ngrams = enumerate(extract_ngrams(words)) if doc_id is not None else []
        removed_positions = {
            i + k
            for i, ngram in indexed_ngrams
            if min_doc_ids[ngram] < doc_id
            for k in range(window)
        }
        result.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return result


def assert_matches_brute_force(spark, rows: list[tuple], window: int) -> None:
    result = remove_repeated_passages(documents(spark, rows), window).collect()
    actual = Counter(
        (r.doc_id, r.n_words, r.n_removed, *tokenize(r.kept_text)) for r in result
    )
    expected = Counter(
        (
            doc_id,
            len(tokenize(text)),
            len(tokenize(text)) - len(kept_words),
            *kept_words,
        )
        for (doc_id, text), kept_words in zip(
            rows, deduplicate_brute_force(rows, window)
        )
    )
    assert actual == expected


@pytest.mark.parametrize("window", [1, 7, 12])
def test_small_vocabulary_with_null_and_duplicate_ids(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(150)]
    rows = [(rng.choice([None, *range(100)]), text) for text in texts]
    assert_matches_brute_force(spark, rows + rows[:20], window)


def test_overlapping_excerpts_across_many_small_automata(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "AUTOMATON_BYTES", 5000)
    rng = random.Random(5)
    sources = [make_random_words(0, 400), make_random_words(1, 120), ["la", "di"] * 100]

    def sample_excerpt() -> list[str]:
        source = rng.choice(sources)
        start = rng.randrange(len(source) - 50)
        return source[start : start + rng.choice([49, 50, 51, 99, 100, 101, 170])]

    texts = [
        rng.choice([" ", "\n", " \t"]).join(
            [
                *sample_excerpt(),
                *make_random_words(f"own {n}", n % 3),
                *sample_excerpt(),
            ]
        )
        for n in range(120)
    ]
    assert_matches_brute_force(
        spark, list(enumerate([*texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])), 50
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = make_numbered_documents(
        spark, ["a b c", "x\n\na  b\tc y\nz a b c", "xa b c", "A b c"]
    )
    actual = collect_by_id(remove_repeated_passages(docs_df, 3), "removed", "kept_text")
    assert actual[1] == ([(1, 4), (6, 9)], "x\n\ny\nz ")
    assert [actual[doc_id][0] for doc_id in (0, 2, 3)] == [[], [], []]


def test_query_matches_brute_force_on_sample_corpus(spark, small_dir):
    rows = list(read_sample_texts(small_dir).items())
    actual = collect_by_id(
        query_substring_dedup(spark, small_dir), "n_removed", "kept_sha256"
    )
    for (doc_id, text), kept_words in zip(rows, deduplicate_brute_force(rows, 50)):
        digest = hashlib.sha256(" ".join(kept_words).encode()).hexdigest()
        assert actual[doc_id] == (len(tokenize(text)) - len(kept_words), digest)


def test_texts_are_shuffled_only_once(spark, tiny_dir, no_broadcasts):
    result_df = query_substring_dedup(spark, tiny_dir)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert len(re.findall(r"FileScan parquet \[doc_id#\w+,text#", plan)) == 1
    assert not re.search("Cartesian|Broadcast|SinglePartition", plan)
