"""Finding, combining and redacting spans of a text with built-in functions only.

A span is a struct of `kind`, `start`, `end` and `score`. Positions count code points from 0, and
the end is exclusive. Spans that a fixed rule found have no score. Nothing here shuffles, and the
work on a text grows as n log n with its number of spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from fragmill.llm.corpus import evaluate_once

CONTEXT_CHARS = 32

# In front of a piece, this keeps the decoder from taking a U+FEFF of the text for its own.
UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array, by doubling the reach of every total (Hillis and Steele)."""

    def widen(totals: Column, level: Column) -> Column:
        reach = call_function("shiftleft", lit(1), level)
        return transform(
            totals,
            lambda total, i: when(i < reach, total).otherwise(
                combine(totals[i - reach], total)
            ),
        )

    def scan(array: Column) -> Column:
        top_level = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), top_level), array, widen)

    return evaluate_once(values, scan)


def find_matches(text: Column, pattern: str, only_if: Column | None = None) -> Column:
    """The leftmost non-overlapping matches of a pattern that never matches the empty string.

    Each has its `start`, `end` and `value`, and the text just `before` and `after` it, up to the
    neighbouring match. `only_if` is a cheaper test that every text with a match passes.
    """

    def place(values: Column, gaps: Column) -> Column:
        steps = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(steps, operator.add),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    def locate(values: Column) -> Column:
        located = evaluate_once(split(text, pattern), lambda gaps: place(values, gaps))
        return when(size(values) > 0, located).otherwise(F.array())

    found = regexp_extract_all(text, lit(pattern), 0)
    return evaluate_once(found if only_if is None else when(only_if, found), locate)


def span(kind: Column, match: Column, score: Column) -> Column:
    """The span of a match."""
    return struct(
        kind.alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        score.cast("double").alias("score"),
    )


def matches_to_spans(
    kind: str, matches: Column, accepts: Callable[[Column], Column] | None
) -> Column:
    """The spans of the matches whose value a rule `accepts`, or of all."""
    accepted = (
        F.filter(matches, lambda match: accepts(match["value"])) if accepts else matches
    )
    return transform(accepted, lambda match: span(lit(kind), match, lit(None)))


def sort_spans(spans: Column, keys: Callable[[Column], Sequence[Column]]) -> Column:
    """`spans` in the order of their `keys`."""
    keyed = transform(spans, lambda one: struct(struct(*keys(one)), one.alias("span")))
    return sort_array(keyed)["span"]


def drop_nested_spans(spans: Column) -> Column:
    """The spans within no other, by start. Of equal ones a rule's stays, or the best scored."""

    def uncovered(ordered: Column) -> Column:
        return evaluate_once(
            prefix_scan(ordered["end"], greatest),
            lambda reach: F.filter(
                ordered, lambda one, i: (i == 0) | (one["end"] > get(reach, i - 1))
            ),
        )

    widest_first = sort_spans(
        spans, lambda one: (one["start"], -one["end"], -one["score"])
    )
    return evaluate_once(widest_first, uncovered)


def merge_rule_and_model_spans(ruled: Column, scored: Column) -> Column:
    """All of the rules' spans, and those of a model that lie within no other."""

    def extend(certain: Column) -> Column:
        widest = drop_nested_spans(concat(certain, scored))
        return concat(certain, F.filter(widest, lambda one: one["score"].isNotNull()))

    return evaluate_once(ruled, extend)


def redact(text: Column, spans: Column, marker: Callable[[Column], Column]) -> Column:
    """Replace each group of overlapping spans by the `marker` of its first."""

    def rewrite(ordered: Column, utf32: Column) -> Column:
        def up_to(one: Column, i: Column) -> Column:
            reached = coalesce(get(ordered, i - 1)["end"], lit(0))
            # At four bytes a character, a piece is cut without counting from the text's start.
            piece = substring(utf32, 4 * reached + 1, 4 * (one["start"] - reached))
            gap = decode(concat(lit(UTF32_BYTE_ORDER_MARK), piece), "UTF-32")
            return when(one["start"] >= reached, concat(gap, marker(one)))

        tail = substr(text, element_at(ordered, -1)["end"] + 1)
        return concat(array_join(transform(ordered, up_to), ""), tail)

    redacted = evaluate_once(
        drop_nested_spans(spans),
        lambda ordered: evaluate_once(
            encode(text, "UTF-32"), lambda utf32: rewrite(ordered, utf32)
        ),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def span_summary_columns(spans: Column, counted_kinds: Sequence[str]) -> list[Column]:
    """The rules' spans counted by kind and digested, and all spans as `kind:start:end,...`."""

    def listed(some: Column) -> Column:
        labels = transform(
            some, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    def count(kind: str) -> Column:
        return size(F.filter(ruled, lambda one: one["kind"] == kind)).cast("long")

    ruled = F.filter(spans, lambda one: one["score"].isNull())
    return [
        *(count(kind).alias(f"n_{kind}") for kind in counted_kinds),
        sha2(listed(ruled), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    ]
