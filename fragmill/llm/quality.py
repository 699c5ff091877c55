"""Line-level quality filtering: remove non-prose lines, then filter documents by how much was removed.

All metrics are computed per document, so the job runs in a single pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fragmill.llm.arrays import (
    lengths_to_offsets,
    chain_hashes,
    offsets_to_segment_ids,
    find_run_offsets,
    sums,
)
from fragmill.llm.blocks import lists, apply_text_udf
from fragmill.llm.corpus import read_corpus_table, with_struct_fields
from fragmill.llm.words import WordSpans, split_words, to_utf8_buffer, hash_windows

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
REPEAT_WINDOW = 5

# Terminal punctuation plus any closing quotes or brackets. Some scripts need no trailing space.
SENTENCE_END_PATTERN = r"""[.!?…:;]["'’”»)\]]*(\s|$)|[。！？؟।]"""

# Menu and breadcrumb separators, and standalone navigation links.
MENU_SEPARATOR_PATTERN = r"\s[|>»›·•/]\s"
NAV_LINK_PATTERN = (
    r"(?i)^\PL*(home|menu|next|previous|back to top|skip to (main )?content|read more"
    r"|log ?in|sign (in|up)|share this|contact us|about us)\PL*$"
)

# Common phrases in site-wide boilerplate notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_lines long, n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long,
    removed_chars long, clean_text string
"""


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. Shares are fractions of non-whitespace characters."""

    max_symbol_share: float = 0.2
    min_menu_separators: int = 2
    max_words_per_menu_item: int = 4
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_words: int = 30
    min_words: int = 10
    max_repeat_percent: int = 20
    max_removed_share: float = 0.5


def clean_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add `clean_text` (failing lines removed), the `METRICS_SCHEMA` metrics and the `kept` flag.

    A non-blank line fails the punctuation rule if it has no terminal punctuation, too many symbols
    or "!!" after most words; the navigation rule if it is a menu or a standalone link; and the
    boilerplate rule if it is a short boilerplate notice or duplicates an earlier line of the text.
    A document is `base_failed` if it has too few words, or too many words in repeated 5-grams. It
    is `kept` if it is not `base_failed` and cleaning removes at most `max_removed_share` of it.

    Each row is processed independently and returned once, regardless of its id or other columns.
    Null and empty texts have zero metrics and are not kept. Existing columns with the same names
    as the outputs are overwritten.
    """
    metrics_df = with_struct_fields(
        docs, apply_text_udf(partial(_compute_metrics, rules), METRICS_SCHEMA)
    )
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    within_removal_limit = col("removed_chars") <= rules.max_removed_share * col(
        "word_chars"
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_removal_limit}
    )


def query_quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics, filter result and line removal statistics."""
    return clean_lines(read_corpus_table(spark, input_dir)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "n_lines", "removed_chars"),
        *("n_punctuation_lines", "n_navigation_lines", "n_boilerplate_lines"),
    )


def _compute_metrics(rules: QualityRules, texts: pa.Array) -> list:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_offsets = lengths_to_offsets(pc.list_value_length(line_lists).to_numpy())
    data, line_offsets = to_utf8_buffer(lines)
    words = split_words(data, line_offsets)

    def count_bytes(byte_values: bytes) -> np.ndarray:
        mask = data.tobytes().translate(
            bytes(byte in byte_values for byte in range(256))
        )
        return sums(np.frombuffer(mask, np.uint8), line_offsets)

    def matches(pattern: str) -> np.ndarray:
        return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)

    n_words = np.diff(words.bounds)
    n_symbols = count_bytes(SYMBOLS)
    n_chars = np.diff(line_offsets) - count_bytes(WHITE_SPACE + UTF8_CONTINUATION_BYTES)
    n_separators = pc.count_substring_regex(lines, MENU_SEPARATOR_PATTERN).to_numpy()
    has_words = n_words > 0
    is_duplicate = has_words & _flag_duplicate_lines(lines, text_offsets)

    has_excess_exclamations = 2 * pc.count_substring(lines, "!!").to_numpy() > n_words
    has_excess_symbols = n_symbols > rules.max_symbol_share * n_chars
    fails_punctuation = has_words & (
        ~matches(SENTENCE_END_PATTERN) | has_excess_symbols | has_excess_exclamations
    )
    has_short_items = n_words - n_separators <= rules.max_words_per_menu_item * (
        n_separators + 1
    )
    is_navigation = (
        matches(NAV_LINK_PATTERN)
        | (n_separators >= rules.min_menu_separators) & has_short_items
    )
    phrase_pattern = "|".join(rf"\Q{phrase}\E" for phrase in rules.boilerplate_phrases)
    is_notice = matches(f"(?i){phrase_pattern}") & (
        n_words <= rules.max_boilerplate_words
    )
    is_boilerplate = is_duplicate | is_notice & bool(phrase_pattern)

    is_removed = fails_punctuation | is_navigation | is_boilerplate
    kept_lines = lists(
        lengths_to_offsets(sums(~is_removed, text_offsets)), lines.filter(~is_removed)
    )
    words_by_text = WordSpans(
        data, words.starts, words.ends, words.bounds[text_offsets]
    )
    sum_per_text = partial(sums, bounds=text_offsets)
    return [
        *map(sum_per_text, (n_words, n_chars, n_symbols, is_duplicate)),
        _count_repeat_words(words_by_text),
        *map(
            sum_per_text,
            (
                has_words,
                fails_punctuation,
                is_navigation,
                is_boilerplate,
                n_chars * is_removed,
            ),
        ),
        pc.binary_join(kept_lines, pa.scalar("\n", lines.type)),
    ]


def _flag_duplicate_lines(lines: pa.Array, text_offsets: np.ndarray) -> np.ndarray:
    line_keys = (
        offsets_to_segment_ids(text_offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeat_words(words: WordSpans) -> np.ndarray:
    """Count the words covered by n-grams that repeat within each text, compared by 64-bit hash."""
    window_starts, window_offsets = words.windows(REPEAT_WINDOW)
    window_hashes = hash_windows(words.hashes(), REPEAT_WINDOW)[window_starts]
    window_keys = chain_hashes(
        offsets_to_segment_ids(window_offsets).view(np.uint64), window_hashes
    )
    order = np.argsort(window_keys)
    counts = np.diff(find_run_offsets(window_keys[order]))
    repeated_starts = window_starts[order[np.repeat(counts > 1, counts)]]
    is_covered = np.zeros(len(words.starts), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return sums(is_covered, words.bounds)
