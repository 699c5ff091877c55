"""Corpus table access and column expressions shared by all operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    get,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    transform,
    xxhash64,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(
    spark: SparkSession, input_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table: `documents`, `labels` (doc_id, toxic) or `benchmark` (item_id, text)."""
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def row_key() -> Column:
    """Return a non-null join key hashed from `doc_id` and `text`."""
    return xxhash64("doc_id", "text")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as columns, replacing existing columns of the same name.

    A generator ensures the struct is evaluated once per row, however its fields are used later.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.drop(*field_names).select("*", inline(array(struct_col)))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return transform(array(value), lambda evaluated: func(evaluated))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Encode a nested list or dict as a single literal rather than one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def choose_by_hash(choices: Column, *seed: Column | str) -> Column:
    """Select one element of a non-empty array by the hash of `seed`."""
    return get(choices, pmod(xxhash64(*seed), F.size(choices)).cast("int"))


def hash_sample(df: DataFrame, key: Column, size: int) -> DataFrame:
    """Sample about `size` rows by the hash of `key`, or all rows if there are at most `size`.

    The sample is deterministic and independent of partitioning and row order.
    """
    return df.where(pmod(xxhash64(key), lit(max(df.count(), 1))) < size)
