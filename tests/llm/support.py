"""Helpers for building small test corpora. All words, names and credentials are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "word",
    "word",
    "\x00 nul\x00byte \x1c\x85   no-break",
    "﻿Éé ß İ 😀 日本語 é ▁ <s> </s> <unk> <0x41>",
    "x" * 30_000,
    "la " * 30_000,
    "\n" * 2_000,
    "7" * 30_000,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "columns",
        "node",
        "group",
        "label",
        "words",
        "phrases",
        "start",
        "end",
        "place",
    ),
    *(
        "SCORE",
        "threshold",
        "rejected",
        "kept",
        "secrets",
        "licenses",
        "personal_data",
        "spans",
    ),
    *(
        "n_words",
        "n_tokens",
        "token_ids",
        "item_id",
        "signature",
        "toxic",
        "a.b",
        "_route",
    ),
)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_words(seed: object, n_words: int) -> list[str]:
    """Generate random words that are unlikely to collide with those of another seed."""
    rng = random.Random(str(seed))
    alphabet = "abcdefghiklmnoprstué"
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a `documents` DataFrame from (id, text) pairs, with at most three partitions."""
    rows = list(rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array([text and "en" for _, text in rows], pa.string()),
        "source": pa.nulls(len(rows), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for _, text in rows], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(spark, enumerate(texts))


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create edge-case documents with null, duplicate and extreme ids and conflicting columns."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, None),
        (4, "word"),
        (4, "other"),
    ]
    rows += [(2**63 - 1, "greatest id"), (-(2**63), "least id")]
    conflicting_columns = [f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return documents(spark, rows).selectExpr("*", *conflicting_columns)


def read_sample_texts(input_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{input_dir}/documents.parquet").to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect a dict from `doc_id` to the column value, or to a tuple for multiple columns."""
    rows = df.select("doc_id", *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))
