"""Exact substring deduplication across documents, using Aho-Corasick automata.

The number of duplicate passages grows with the corpus, so a single automaton would not fit in one
task's memory. Instead, fingerprints identify each document's candidate duplicates, the phrases are
fetched from the documents where they first occur, and each shard of documents is streamed through
an automaton of its own candidate phrases. Only exact word-for-word matches are removed.

To reduce the number of fingerprints, each window is keyed by its anchor (a minimizer): the minimum
hash of its short word n-grams. Identical windows have the same anchor, and consecutive windows
usually share one, forming a run. Runs are compared as a unit, falling back to per-window comparison
only where different runs share an anchor, such as at passage boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    inline_outer,
    lag,
    lead,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    struct,
    trim,
    xxhash64,
)

from fragmill.llm.arrays import (
    lengths_to_offsets,
    chain_hashes,
    rolling_reduce,
    offsets_to_segment_ids,
    ranges,
    find_run_offsets,
    sums,
)
from fragmill.llm.blocks import apply_text_udf, build_struct_lists
from fragmill.llm.corpus import (
    read_corpus_table,
    row_key,
    sanitized_text,
    with_struct_fields,
)
from fragmill.llm.words import split_words, to_utf8_buffer, hash_windows
from fragmill.operators.joins import lookup
from fragmill.runtime import materialize, supersede

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An automaton uses about 60 bytes of memory per byte of phrase text.
AUTOMATON_BYTES = 1 << 19

RUN_KEY = ["anchor", "fingerprint"]
RUNS_SCHEMA = (
    "runs array<struct<start: int, n_windows: int, anchor: long, fingerprint: long>>"
)
RESULT_SCHEMA = """
    n_words long, n_removed long, removed array<struct<start: int, end: int>>, kept_text string
"""


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Returns each row's `doc_id`, `n_words`, `n_removed`, the `removed` word ranges (zero-based, end
    exclusive) and the `kept_text`, which preserves the spacing of the remaining words. Words are
    split on ASCII whitespace and compared exactly. Windows are matched against the original input.

    Each row is returned once. Rows with the same id are not deduplicated against each other, and
    rows with a null id are neither deduplicated nor used as a source. Null and empty texts have no
    words. Other input columns are not read.
    """
    texts_df = docs.select(row_key().alias("row"), col("doc_id").cast("long"), "text")
    candidates_df = _select_covering_windows(
        _find_repeated_runs(texts_df, window), window
    )
    phrases_df = lookup(
        candidates_df,
        _fetch_phrases(texts_df, candidates_df, window),
        ["source", "start"],
    )
    phrases_by_row_df = phrases_df.groupBy("row").agg(
        collect_set(struct("phrase", "first_id")).alias("phrases")
    )
    dedup_result = apply_text_udf(_remove_phrases, RESULT_SCHEMA, "doc_id", "phrases")
    return with_struct_fields(
        _join_texts(texts_df, phrases_by_row_df, "left"), dedup_result
    ).drop("row", "text", "phrases")


def query_substring_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's total and removed word counts, and a digest of the remaining text."""
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    normalized_text = trim(regexp_replace("kept_text", whitespace_pattern, " "))
    return remove_repeated_passages(read_corpus_table(spark, input_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _find_repeated_runs(texts_df: DataFrame, window: int) -> DataFrame:
    """Find window runs whose fingerprint occurs in an earlier document, with the `first` occurrence."""
    runs_col = apply_text_udf(partial(_compute_runs, window), RUNS_SCHEMA)["runs"]
    non_null_id_df = texts_df.where(col("doc_id").isNotNull())
    materialized_df = materialize(
        non_null_id_df.select("row", "doc_id", inline_outer(runs_col)), "window-runs"
    )

    def has_multiple_values(column: str) -> Column:
        return F.min(column) < F.max(column)

    runs_df = materialized_df.where(col("anchor").isNotNull())
    anchors_df = runs_df.groupBy("anchor").agg(
        has_multiple_values("doc_id").alias("recurs"),
        has_multiple_values("fingerprint").alias("is_contested"),
    )
    recurring_df = supersede(
        materialized_df,
        lookup(runs_df, anchors_df.where("recurs"), ["anchor"]),
        "recurring",
    )
    flagged_df = supersede(
        recurring_df, _with_first_occurrence(recurring_df), "judged-runs"
    )

    unresolved_df = flagged_df.where(col("is_contested") & ~col("is_repeat"))
    runs_by_row_df = unresolved_df.groupBy("row").agg(
        collect_set(struct("start", "n_windows", "anchor")).alias("runs")
    )
    starts = sequence("start", col("start") + col("n_windows") - 1)
    windows_df = (
        _join_words(texts_df, runs_by_row_df)
        .select("row", "doc_id", "words", inline("runs"))
        .withColumn("start", explode(starts))
        .withColumns(
            {"n_windows": lit(1), "fingerprint": xxhash64(_extract_phrase(window))}
        )
        .drop("words")
    )
    duplicate_dfs = [
        df.where("is_repeat").select("row", "start", "n_windows", "first")
        for df in (flagged_df, _with_first_occurrence(windows_df))
    ]
    return duplicate_dfs[0].union(duplicate_dfs[1]).distinct()


def _with_first_occurrence(runs_df: DataFrame) -> DataFrame:
    first_occurrences_df = runs_df.groupBy(*RUN_KEY).agg(
        F.min(struct("doc_id", "row", "start")).alias("first"),
        F.max("doc_id").alias("last_id"),
    )
    shared_runs_df = first_occurrences_df.where(
        col("first.doc_id") < col("last_id")
    ).drop("last_id")
    is_repeat = coalesce(col("first.doc_id") < col("doc_id"), lit(False))
    return lookup(runs_df, shared_runs_df, RUN_KEY, "left").withColumn(
        "is_repeat", is_repeat
    )


def _select_covering_windows(duplicates_df: DataFrame, window: int) -> DataFrame:
    """Select the source windows (`source`, `start`) that cover all duplicate text in each `row`.

    Runs that are contiguous in both rows form a passage. A passage is covered by its first and last
    windows plus every `window`-th source window, so all rows that duplicate it share the latter.
    """
    source_ranges_df = duplicates_df.select(
        "row",
        col("first.row").alias("source"),
        (col("first.start") - col("start")).alias("shift"),
        col("first.start").alias("low"),
        (col("first.start") + col("n_windows") - 1).alias("high"),
    )
    window_spec = Window.partitionBy("row", "source", "shift").orderBy("low")
    boundary_flags = {
        "opens": ~lag("high").over(window_spec).eqNullSafe(col("low") - 1),
        "closes": ~lead("low").over(window_spec).eqNullSafe(col("high") + 1),
    }

    def is_covering_window(start: Column) -> Column:
        is_first = start == col("low")
        is_last = start == col("high")
        return (start % window == 0) | col("opens") & is_first | col("closes") & is_last

    starts = F.filter(sequence("low", "high"), is_covering_window)
    return source_ranges_df.withColumns(boundary_flags).select(
        "row", "source", explode(starts).alias("start")
    )


def _fetch_phrases(
    texts_df: DataFrame, candidates_df: DataFrame, window: int
) -> DataFrame:
    """Extract each candidate window's phrase from its source once, however many rows duplicate it."""
    starts_df = candidates_df.groupBy(col("source").alias("row")).agg(
        collect_set("start").alias("start")
    )
    return (
        _join_words(texts_df, starts_df)
        .withColumn("start", explode("start"))
        .select(
            col("row").alias("source"),
            "start",
            col("doc_id").alias("first_id"),
            _extract_phrase(window).alias("phrase"),
        )
        .distinct()
    )


def _join_texts(texts_df: DataFrame, per_row_df: DataFrame, how: str) -> DataFrame:
    """Join the texts on `row`. All text joins use this form so that Spark reuses a single shuffle."""
    return lookup(texts_df, per_row_df, ["row"], how)


def _join_words(texts_df: DataFrame, per_row_df: DataFrame) -> DataFrame:
    words = regexp_extract_all(sanitized_text(), lit(WORD_PATTERN), 0)
    return _join_texts(texts_df, per_row_df, "inner").withColumn("words", words)


def _extract_phrase(window: int) -> Column:
    return array_join(F.slice("words", col("start") + 1, window), " ")


def _compute_runs(window: int, texts: pa.Array) -> list:
    words = split_words(*to_utf8_buffer(texts))
    word_hashes = words.hashes()
    ngram_size = max(window // 3, 1)
    window_starts, window_offsets = words.windows(window)
    ngram_hashes = hash_windows(word_hashes, ngram_size)
    anchors = rolling_reduce(ngram_hashes, window - ngram_size + 1, np.minimum)[
        window_starts
    ]

    text_ids = offsets_to_segment_ids(window_offsets)
    run_offsets = find_run_offsets(text_ids, anchors)
    run_starts = run_offsets[:-1]
    run_lengths = np.diff(run_offsets)
    positions = ranges(0, run_lengths).view(np.uint64)
    positional_hashes = chain_hashes(
        positions, hash_windows(word_hashes, window)[window_starts]
    )
    runs = build_struct_lists(
        np.searchsorted(run_starts, window_offsets),
        start=run_starts - window_offsets[text_ids[run_starts]],
        n_windows=run_lengths,
        anchor=anchors[run_starts].view(np.int64),
        fingerprint=sums(positional_hashes.view(np.int64), run_offsets),
    )
    return [runs]


def _normalize_whitespace(text: str) -> str:
    """Separate and surround words with single spaces, using one character per UTF-8 byte."""
    return b" ".join([b"", *text.encode().split(), b""]).decode("latin-1")


def _build_automata(phrases: pa.StructArray) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded automata that map each phrase to its length and earliest document id."""
    grouped = pa.Table.from_struct_array(phrases).group_by("phrase", use_threads=False)
    grouped = grouped.aggregate([("first_id", "min")]).to_pydict()
    normalized_phrases = [_normalize_whitespace(phrase) for phrase in grouped["phrase"]]
    shard_offsets = find_run_offsets(
        lengths_to_offsets([len(phrase) for phrase in normalized_phrases])[:-1]
        // AUTOMATON_BYTES
    )
    for start, end in zip(shard_offsets, shard_offsets[1:]):
        automaton = ahocorasick.Automaton()
        for phrase, first_id in zip(
            normalized_phrases[start:end], grouped["first_id_min"][start:end]
        ):
            automaton.add_word(phrase, (len(phrase), first_id))
        automaton.make_automaton()
        yield automaton


def _remove_phrases(texts: pa.Array, doc_ids: pa.Array, phrases: pa.ListArray) -> list:
    original_texts = texts.to_pylist()
    normalized_texts = [_normalize_whitespace(text) for text in original_texts]
    hits_by_text = [[] for _ in normalized_texts]
    for automaton in _build_automata(phrases.flatten()):
        for text, doc_id, hits in zip(
            normalized_texts, doc_ids.to_pylist(), hits_by_text
        ):
            hits.extend(
                (end_index + 1 - length, end_index)
                for end_index, (length, first_id) in automaton.iter(text)
                if doc_id is not None and first_id < doc_id
            )

    removed = [
        _merge_hits_to_word_ranges(text, hits)
        for text, hits in zip(normalized_texts, hits_by_text)
    ]
    return [
        [text.count(" ") - 1 for text in normalized_texts],
        [sum(end - start for start, end in word_ranges) for word_ranges in removed],
        pa.array(
            removed, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        ),
        pa.array(map(_remove_word_ranges, original_texts, removed), pa.string()),
    ]


def _merge_hits_to_word_ranges(
    normalized_text: str, hits: list[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Merge hits, given as the offsets of their leading and trailing spaces, into word ranges."""
    merged, position, word_index = [], 0, 0
    for start, end in sorted(hits):
        if start > position or not merged:
            word_index += normalized_text.count(" ", position, start)
            merged.append((word_index, word_index))
            position = start
        if end > position:
            word_index += normalized_text.count(" ", position, end)
            merged[-1], position = (merged[-1][0], word_index), end
    return merged


def _remove_word_ranges(text: str, removed: list[tuple[int, int]]) -> str:
    """Remove the given word ranges from `text`, along with their trailing whitespace."""
    if not removed:
        return text
    data = text.encode()
    word_starts = np.append(
        split_words(*to_utf8_buffer(pa.array([data]))).starts, len(data)
    )
    boundaries = [0, *word_starts[np.ravel(removed)], len(data)]
    return b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    ).decode()
