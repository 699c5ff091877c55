from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import avg, col

from fragmill.llm.corpus import read_corpus_table
from fragmill.llm.quality import QualityRules, clean_lines, query_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_numbered_documents,
    read_sample_texts,
    tokenize,
)

SAMPLE_PROSE = (
    "The ferry left at dawn, and by noon the coast had sunk from sight entirely."
)


def measures(text: str | None) -> tuple:
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference_implementation(spark, tiny_dir):
    rng = random.Random(4)
    fragments = [
        "a ",
        "b ",
        "a b c d e ",
        "é#",
        "😀\t",
        "\n",
        "\n",
        "\r",
        "<|>",
        " ",
        "longer-word ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(2000)]
    texts += [*EDGE_CASE_TEXTS, *read_sample_texts(tiny_dir).values()]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    actual = collect_by_id(clean_lines(make_numbered_documents(spark, texts)), *columns)
    assert actual == dict(enumerate(map(measures, texts)))


def test_each_rule_removes_matching_lines(spark):
    low_quality_lines = [
        "Home | News | Shop.",
        "Skip to content.",
        "no end",
        "BUY!! NOW!!",
        "a### b$$$.",
    ]
    text = "\n".join(
        [
            *low_quality_lines,
            SAMPLE_PROSE,
            "",
            "We use cookies.",
            SAMPLE_PROSE,
            "これは文です。",
        ]
    )
    row = clean_lines(make_numbered_documents(spark, [text])).first()
    assert row.clean_text == f"{SAMPLE_PROSE}\n\nこれは文です。"
    assert (
        row.n_punctuation_lines,
        row.n_navigation_lines,
        row.n_boilerplate_lines,
    ) == (3, 2, 2)


def test_rejects_documents_exceeding_max_removed_share(spark):
    n_chars = len(SAMPLE_PROSE.replace(" ", ""))
    texts = [
        f"{SAMPLE_PROSE}\n{'x' * n_chars}",
        f"{SAMPLE_PROSE}\n{'x' * (n_chars + 1)}",
        "Too short.",
        None,
    ]
    docs_df = make_numbered_documents(spark, texts)
    assert collect_by_id(clean_lines(docs_df), "kept") == {
        0: True,
        1: False,
        2: False,
        3: False,
    }
    lenient_rules = QualityRules(max_removed_share=0.9, boilerplate_phrases=())
    assert collect_by_id(clean_lines(docs_df, lenient_rules), "kept") == {
        0: True,
        1: True,
        2: False,
        3: False,
    }


def test_kept_flag_agrees_with_quality_labels(spark, medium_dir):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    result_df = query_quality_rules(spark, medium_dir).join(labels_df, "doc_id")
    keep_rates = dict(
        result_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.95
    assert keep_rates[0] < 0.1
