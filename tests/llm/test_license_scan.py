from __future__ import annotations

import random
import re
import textwrap
from itertools import pairwise

import pytest

from fragmill.llm.license_scan import query_license_scan, scan_licenses
from fragmill.llm.license_templates import GPL_HEADER, MIT_GRANT, MIT_TERMS, TEMPLATES
from tests.llm.support import (
    collect_by_id,
    make_numbered_documents,
    make_random_words,
    read_sample_texts,
)


def words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))


def brute_force_dice_scores(text: str, min_dice: float) -> dict[str, float]:
    """Return the best Dice coefficient per license, without pruning any template or window."""

    def score_match(
        passage: list[str], name: str, template_words: list[str], is_window: bool
    ) -> tuple:
        passage_bigrams = set(pairwise(passage))
        template_bigrams = set(pairwise(template_words))
        shared = passage_bigrams & template_bigrams
        return (
            -2 * len(shared) / (len(passage_bigrams) + len(template_bigrams)),
            is_window,
            name,
            sorted(shared),
        )

    templates = [(name, words(template_text)) for name, template_text in TEMPLATES]
    text_words = words(text)
    passages = [
        text,
        *text.split("\n\n"),
        *text.split("\n"),
        *re.split(r"[.!?]\s|\n", text),
    ]
    matches = [
        min(score_match(p, *template, False) for template in templates)
        for p in map(words, passages)
    ]
    matches += [
        score_match(
            text_words[start : start + len(template_words)], name, template_words, True
        )
        for name, template_words in templates
        for start in range(len(text_words) - len(template_words) + 1)
    ]
    candidates = [match for match in matches if -match[0] >= min_dice]
    best_scores = {}
    for neg_dice, is_window, name, shared in candidates:
        higher_ranked_bigrams = (
            match[3] for match in candidates if match[:3] < (neg_dice, is_window, name)
        )
        if not (is_window and any(map(set(shared).issubset, higher_ranked_bigrams))):
            best_scores[name] = max(-neg_dice, best_scores.get(name, 0))
    return best_scores


@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_pruned_scan_matches_brute_force(spark, min_dice):
    rng = random.Random(1)

    def make_noisy_notice() -> str:
        template_words = rng.choice(TEMPLATES + TEMPLATES[-13:] * 8)[1].split()
        edit_rate = rng.choice([0, 0.03, 0.1, 0.2])
        edited = (
            w if rng.random() > edit_rate else rng.choice(["", "x", f"{w} y"])
            for w in template_words
        )
        return " ".join(edited)

    texts = [
        rng.choice(["\n", "\n\n", ". "]).join(
            [make_noisy_notice(), make_noisy_notice()]
        )
        for _ in range(100)
    ]
    actual = collect_by_id(
        scan_licenses(make_numbered_documents(spark, texts), min_dice=min_dice),
        "licenses",
    )
    assert sum(map(len, actual.values())) > 80
    for doc_id, text in enumerate(texts):
        assert {
            match.license: match.dice for match in actual[doc_id]
        } == brute_force_dice_scores(text, min_dice)


def test_detects_wrapped_uppercase_and_trailing_notices(spark):
    header = textwrap.fill(
        " ".join(GPL_HEADER.format(variant="", version=2).split()), 40
    )
    texts = [
        f"Copyright 2024 Somebody\n\n{MIT_GRANT}\n{MIT_TERMS}",
        f"import os\n#\n{textwrap.indent(header, '# ')}\n#\nprint(1)",
        " ".join(make_random_words(1, 30_000))
        + ". RELEASED UNDER THE MIT LICENCE!! And more.",
        "The license plate was under the seat of an Apache helicopter, version unknown.",
        None,
    ]
    actual = collect_by_id(
        scan_licenses(make_numbered_documents(spark, texts)), "licenses.license"
    )
    assert actual == {0: ["MIT"], 1: ["GPL-2.0"], 2: ["MIT"], 3: [], 4: []}


def test_detects_notices_inside_longer_sentences(spark):
    # The notices and the copyright holder are fictional.
    gpl = "released under the GNU General Public License, version"
    expected = {
        "Copyright 2024 Acme Inc, released under the MIT License.": ["MIT"],
        "This project is licensed under the MIT License.": ["MIT"],
        f"Both the tool and its manual were {gpl} 3, by Acme Inc last year": [
            "GPL-3.0"
        ],
        f"Once it was {gpl} 2 but now it is {gpl} 3 for good": ["GPL-2.0", "GPL-3.0"],
    }
    actual = collect_by_id(
        scan_licenses(make_numbered_documents(spark, expected)), "licenses"
    )
    assert [[match.license for match in actual[n]] for n in range(4)] == list(
        expected.values()
    )
    assert tuple(actual[0][0]) == ("MIT", 1.0, "released under the mit license")


def test_breaks_template_ties_by_name(spark):
    templates = [("B", "free for all"), ("A", "free for all"), ("Empty", "")]
    actual = (
        scan_licenses(make_numbered_documents(spark, ["Free for all"]), templates)
        .first()
        .licenses
    )
    assert list(map(tuple, actual)) == [("A", 1.0, "Free for all")]


def test_query_detects_exactly_the_licenses_named_in_sample_corpus(spark, small_dir):
    license_keywords = {
        "MIT": "mit license",
        "Apache-2.0": "apache license",
        "GPL-3.0": "general public license",
        "CC-BY-NC-4.0": "cc by-nc",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
    }
    actual = collect_by_id(query_license_scan(spark, small_dir), "licenses")
    for doc_id, text in read_sample_texts(small_dir).items():
        expected = {
            name
            for name, keyword in license_keywords.items()
            if keyword in text.lower()
        }
        assert set(actual[doc_id].split(",")) - {""} == expected
