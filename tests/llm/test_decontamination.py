from __future__ import annotations

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from fragmill.llm import qgram_index
from fragmill.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_leaks,
    query_decontamination,
)
from fragmill.llm.qgram_index import QGramIndex
from tests.llm.support import (
    collect_row_counts,
    collect_by_id,
    documents,
    make_numbered_documents,
    make_random_words,
    read_sample_texts,
)


def normalised(text: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance to any substring of `text`, using the full DP table."""
    text_codes = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        row = np.append(
            row[0] + 1,
            np.minimum(row[1:] + 1, row[:-1] + (text_codes != ord(character))),
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def make_benchmark(spark, texts):
    return make_numbered_documents(spark, texts).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("rate", [0, 0.08, 0.2])
@pytest.mark.parametrize("max_hits", [50, 1 << 21])
def test_qgram_filter_finds_all_matches_within_edit_budget(rate, max_hits, monkeypatch):
    monkeypatch.setattr(qgram_index, "MAX_HITS", max_hits)
    rng = random.Random(6)
    items = ["".join(rng.choices("abcé", k=rng.randint(32, 100))) for _ in range(8)]
    items += ["ab" * 30, "a" * 50]

    def apply_random_edits(item: str) -> str:
        chars = list(item)
        for _ in range(max(0, int(len(item) * rate) + rng.randint(-1, 2))):
            position = rng.choice(
                [0, len(chars) - 1, *rng.choices(range(len(chars)), k=8)]
            )
            chars[position : position + 1] = rng.choice(
                [[], ["z"], ["z", chars[position]]]
            )
        return "c" * rng.choice([0, 1, 37]) + "".join(chars) + "b" * rng.choice([0, 20])

    texts = [apply_random_edits(rng.choice(items)) for _ in range(150)] + [
        "",
        items[0][:20],
        items[0][20:],
    ]
    expected = [
        (text_index, item_index, edits)
        for text_index, text in enumerate(texts)
        for item_index, item in enumerate(items)
        if (edits := substring_edit_distance(item, text)) <= len(item) * rate + 1e-9
    ]
    assert 40 < len(expected) < 170
    assert list(zip(*QGramIndex(items, rate, 128, 32).search(texts)[:3])) == expected


def brute_force_closest_excerpt(
    item: str, text: str, rate: float, min_chars: int
) -> tuple | None:
    """Return the closest (edits, excerpt), using full DP tables for every start and length."""
    item_codes, text_codes = (np.array(list(map(ord, s))) for s in (item, text))
    offsets, candidates = np.arange(len(text) + 1), []
    rows = np.zeros((len(item) + 1, len(text) + 1), int)
    for length in range(1, len(item) + 1):
        rows = rows[:-1]
        costs = np.minimum(
            rows[:, 1:] + 1,
            rows[:, :-1] + (text_codes != item_codes[length - 1 :, None]),
        )
        rows = (
            np.minimum.accumulate(np.hstack([rows[:, :1] + 1, costs]) - offsets, axis=1)
            + offsets
        )
        if length >= min(min_chars, len(item)) and rows.min() <= length * rate + 1e-9:
            start = rows.min(axis=1).argmin()
            candidates.append((rows.min(), start, item[start : start + length]))
    return min(candidates)[::2] if candidates else None


def test_finds_excerpt_at_every_offset_of_long_item(spark):
    item = " ".join(make_random_words("long", 60))
    excerpts = [item[start : start + 62] for start in range(len(item) - 61)]
    docs = make_numbered_documents(
        spark, [f"12345 {excerpt} 67890" for excerpt in excerpts]
    )
    edits_by_id = collect_by_id(
        find_leaks(docs, make_benchmark(spark, [item])), "edits"
    )
    assert edits_by_id == dict.fromkeys(range(len(excerpts)), 0)


@pytest.mark.parametrize("rate", [0, 0.08, 0.2])
def test_excerpt_search_matches_brute_force_across_offsets_and_lengths(
    rate, monkeypatch
):
    rng = random.Random(7)
    items = ["".join(rng.choices("abcé", k=size)) for size in (140, 75, 40)] + [
        "abc" * 25
    ]

    # Perturb the synthetic excerpts so that some fall within the edit budget and some exceed it.
    def apply_random_edits(excerpt: str) -> str:
        chars = list(excerpt)
        for _ in range(
            rng.choice([0, 1, 1, 1]) * (int(len(excerpt) * rate) + rng.randint(0, 3))
        ):
            position = rng.randrange(len(chars))
            chars[position : position + 1] = rng.choice(
                [[], ["z"], ["z", chars[position]]]
            )
        return "c" * rng.choice([0, 1, 9]) + "".join(chars) + "b" * rng.choice([0, 5])

    texts = [
        apply_random_edits(item[start : start + rng.randint(55, 100)])
        for item in items
        for start in range(max(len(item) - 57, 3))
    ]
    # This text is within the edit budget of the full item, but not of any shorter excerpt.
    texts.append(items[1][:35] + "z" * int(75 * rate) + items[1][35 + int(75 * rate) :])
    expected = [
        (text_index, item_index, *closest)
        for text_index, text in enumerate(texts)
        for item_index, item in enumerate(items)
        if (closest := brute_force_closest_excerpt(item, text, rate, 60))
    ]
    assert 20 < len({row[0] for row in expected}) < len(texts)
    index = QGramIndex(items, rate, 60, 32)
    assert list(zip(*index.search(texts))) == expected
    monkeypatch.setattr(qgram_index, "MAX_HITS", 50)
    assert list(zip(*index.search(texts))) == expected


@pytest.mark.parametrize("shard_chars", [400, 1_000_000])
def test_finds_reformatted_partial_and_end_of_document_leaks(spark, shard_chars):
    short = " ".join(make_random_words("short", 12))
    long = " ".join(make_random_words("long", 150))
    filler = " ".join(make_random_words("filler", 200_000))
    rows = [
        (0, f"Quiz: {short.upper().replace(' ', ',\n')}!!"),
        (1, f"{filler} {long[300:500]}"),
        (2, f"{short[:40]} tiny"),
        (2, f"{long} {short}"),
        (None, short),
        (3, None),
    ]
    docs = documents(spark, rows)
    benchmark = make_benchmark(spark, [short, long, "tiny", None])
    rule = ContaminationRule(shard_chars=shard_chars)
    leaks = collect_row_counts(
        find_leaks(docs, benchmark, rule), "doc_id", "item_id", "edits"
    )
    assert set(leaks) == {(0, 0, 0), (1, 1, 0), (2, 0, 0), (2, 1, 0), (None, 0, 0)}
    clean_docs = drop_contaminated(docs, benchmark, rule)
    assert set(collect_row_counts(clean_docs, "doc_id", "text")) == {rows[2], rows[5]}


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            make_numbered_documents(spark, ["some text"]), make_benchmark(spark, [])
        ).count()
        == 1
    )


def test_query_flags_documents_containing_benchmark_items(spark, small_dir):
    items = pq.read_table(f"{small_dir}/benchmark.parquet")["text"].to_pylist()
    items = list(map(normalised, items))
    texts = {
        doc_id: normalised(text)
        for doc_id, text in read_sample_texts(small_dir).items()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert (
        collect_by_id(query_decontamination(spark, small_dir), "contaminated")
        == expected
    )
