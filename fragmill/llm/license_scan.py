"""Detect licences by the Dice coefficient of word bigrams, using only built-in Spark functions.

Dice is 2|A ∩ B| / (|A| + |B|). To reach a threshold t, each set must share at least t / (2 - t)
of its bigrams with the other, which gives two lossless filters. A passage is compared only with
templates whose size is within that ratio of its own. It must also contain one of a few cue words,
chosen so that no template can reach the required overlap without them.

A notice may also be embedded in a longer sentence, so each template is compared with every sliding
window that has the same word count and contains one of its cue words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_position,
    arrays_overlap,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    flatten,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from fragmill.llm.corpus import (
    evaluate_once,
    nested_literal,
    read_corpus_table,
    sanitized_text,
    with_struct_fields,
)
from fragmill.llm.license_templates import TEMPLATES

# Delimiters for paragraphs (a line without letters or digits), lines and sentences.
PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?]\s|\n")

# Capped because the templates are serialised to every task as part of the query plan.
MAX_TEMPLATE_BIGRAMS = 1_000_000

# Prevents floating-point error from pruning a template that lies exactly on a bound.
EPSILON = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add a `licenses` array of each detected `license` with its best `dice` and `passage`.

    The array is sorted best match first. `templates` are (licence name, template text) pairs.
    Candidate passages are a text's sentences, lines and paragraphs, plus the full text. Case,
    punctuation, whitespace and the spelling of "licence" are ignored. Each passage is assigned to
    its most similar template, with ties broken by name.

    Each template is also matched against sliding windows of the same word count, reported as a
    normalised `passage`. A window is dropped if a better match covers all the bigrams it shares
    with its template, so that a version 3 notice is not also reported as version 2.

    Every row is processed independently and returned once, regardless of its id or other columns.
    Null, empty and one-word texts have no licences. An existing `licenses` column is replaced.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    min_overlap = min_dice / (2 - min_dice) - EPSILON
    prepared = [
        _prepare_template(name, template_text, min_overlap)
        for name, template_text in templates
    ]
    if sum(len(template["bigrams"]) for template in prepared) > MAX_TEMPLATE_BIGRAMS:
        raise ValueError(f"The templates have more than {MAX_TEMPLATE_BIGRAMS} bigrams")
    cues = sorted({cue for template in prepared for cue in template["cues"]})
    all_bigrams = sorted(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )
    templates_col = nested_literal(
        prepared,
        "array<struct<license: string, bigrams: array<string>, cues: array<string>, n_words: int>>",
    )

    def has_cue(text: Column) -> Column:
        return arrays_overlap(_tokenize(text), nested_literal(cues, "array<string>"))

    def find_best_match(passage: Column, bigrams: Column) -> Column:
        def has_similar_size(template: Column) -> Column:
            sizes = size(bigrams), size(template["bigrams"])
            return least(*sizes) > min_overlap * greatest(*sizes)

        candidates = F.filter(templates_col, has_similar_size)
        return array_min(
            transform(
                candidates,
                lambda template: _match_template(template, passage, bigrams, False),
            )
        )

    def meets_threshold(match: Column) -> Column:
        return -match["rank"] >= min_dice

    def find_window_matches(words: Column) -> Column:
        def filter_templates(text_bigrams: Column) -> Column:
            def has_min_overlap(template: Column) -> Column:
                shared = array_intersect(template["bigrams"], text_bigrams)
                return size(shared) > min_overlap * size(template["bigrams"])

            return F.filter(templates_col, has_min_overlap)

        text_bigrams = array_intersect(
            _distinct_bigrams(words), nested_literal(all_bigrams, "array<string>")
        )
        candidates = evaluate_once(text_bigrams, filter_templates)
        return flatten(
            transform(
                candidates,
                lambda template: F.filter(
                    _match_template_windows(template, words), meets_threshold
                ),
            )
        )

    def detect_licenses(text: Column) -> Column:
        passages = concat(
            array(text), *(split(text, delimiter) for delimiter in PASSAGE_DELIMITERS)
        )
        passage_matches = transform(
            array_distinct(F.filter(passages, has_cue)),
            lambda passage: evaluate_once(
                evaluate_once(_tokenize(passage), _distinct_bigrams),
                lambda bigrams: find_best_match(passage, bigrams),
            ),
        )
        matches = concat(
            F.filter(passage_matches, meets_threshold),
            evaluate_once(_tokenize(text), find_window_matches),
        )
        ranked = sort_array(evaluate_once(matches, _drop_subsumed_windows))
        return when(
            has_cue(text), evaluate_once(ranked, _best_match_per_license)
        ).otherwise(array())

    return with_struct_fields(
        docs, struct(evaluate_once(sanitized_text(), detect_licenses).alias("licenses"))
    )


def query_license_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all licences detected in it."""
    best_match = get("licenses", 0)
    return scan_licenses(read_corpus_table(spark, input_dir)).select(
        "doc_id",
        best_match["license"].alias("license"),
        best_match["dice"].alias("dice"),
        best_match["passage"].alias("passage"),
        size("licenses").cast("long").alias("n_licenses"),
        array_join(col("licenses")["license"], ",").alias("licenses"),
    )


def _tokenize(text: Column) -> Column:
    normalised = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalised, lit(r"[\p{L}\p{N}]+"), 0)


def _distinct_bigrams(words: Column) -> Column:
    next_words = F.slice(words, 2, size(words))
    return array_distinct(
        transform(next_words, lambda word, i: concat_ws(" ", words[i], word))
    )


def _prepare_template(name: str, template_text: str, min_overlap: float) -> dict:
    """Extract a template's bigrams, cue words and word count, normalised as in `_tokenize`."""
    words = re.findall(r"[^\W_]+", template_text.lower().replace("licenc", "licens"))
    bigrams = set(pairwise(words))
    return {
        "license": name,
        "bigrams": sorted(map(" ".join, bigrams)),
        "cues": _select_cue_words(bigrams, min_overlap),
        "n_words": len(words),
    }


def _select_cue_words(bigrams: set[tuple[str, str]], min_overlap: float) -> list[str]:
    """Select words until the fraction of bigrams containing none of them is below `min_overlap`.

    Longer words are selected first because they tend to be rarer.
    """
    cues, uncovered = [], bigrams
    while uncovered and len(uncovered) >= min_overlap * len(bigrams):
        cues.append(
            max(
                (word for bigram in uncovered for word in bigram),
                key=lambda w: (len(w), w),
            )
        )
        uncovered = {bigram for bigram in uncovered if cues[-1] not in bigram}
    return cues


def _match_template(
    template: Column, passage: Column, bigrams: Column, is_window: bool
) -> Column:
    """Build a match struct that sorts by descending Dice, with passages before windows on ties."""

    def build_match(shared: Column) -> Column:
        dice = 2 * size(shared) / (size(bigrams) + size(template["bigrams"]))
        return struct(
            (-dice).alias("rank"),
            lit(is_window).alias("is_window"),
            template["license"].alias("license"),
            passage.alias("passage"),
            shared.alias("shared"),
        )

    return evaluate_once(array_intersect(template["bigrams"], bigrams), build_match)


def _match_template_windows(template: Column, words: Column) -> Column:
    """Match the template against each equal-length window that contains one of its cue words."""
    window_size = template["n_words"]

    def get_window_starts(word: Column, pos: Column) -> Column:
        first = greatest(pos - window_size + 1, lit(0))
        last = least(pos, size(words) - window_size)
        is_cue = array_contains(template["cues"], word)
        return when(is_cue & (first <= last), sequence(first, last))

    def match_window(start: Column) -> Column:
        return evaluate_once(
            transform(sequence(start, start + window_size - 1), lambda pos: words[pos]),
            lambda window: _match_template(
                template, array_join(window, " "), _distinct_bigrams(window), True
            ),
        )

    starts_per_cue = F.filter(
        transform(words, get_window_starts), lambda starts: starts.isNotNull()
    )
    return transform(array_distinct(flatten(starts_per_cue)), match_window)


def _drop_subsumed_windows(matches: Column) -> Column:
    """Drop each window whose shared bigrams are a subset of those of a better match."""

    def sort_key(match: Column) -> Column:
        return struct(
            *(match[name].alias(name) for name in ("rank", "is_window", "license"))
        )

    def should_keep(match: Column, others: Column) -> Column:
        def is_subsumed_by(other: Column) -> Column:
            uncovered = array_except(match["shared"], other["shared"])
            return (sort_key(other) < sort_key(match)) & (size(uncovered) == 0)

        return ~(match["is_window"] & exists(others, is_subsumed_by))

    distinct_matches = array_distinct(
        transform(matches, lambda match: match.dropFields("passage"))
    )
    return evaluate_once(
        distinct_matches,
        lambda others: F.filter(matches, lambda match: should_keep(match, others)),
    )


def _best_match_per_license(ranked: Column) -> Column:
    def get_first_match(name: Column) -> Column:
        return element_at(ranked, array_position(ranked["license"], name).cast("int"))

    return transform(
        transform(array_distinct(ranked["license"]), get_first_match),
        lambda match: struct(
            match["license"].alias("license"),
            (-match["rank"]).alias("dice"),
            match["passage"].alias("passage"),
        ),
    )
