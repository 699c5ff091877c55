"""Detect documents that contain exact or near-exact benchmark passages.

The benchmark is indexed in bounded-size shards (`qgram_index`). Each shard is sent to the tasks
and all documents are scanned against it, so the search does not shuffle document text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    inline_outer,
    length,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from fragmill.llm.blocks import apply_text_udf, build_struct_lists
from fragmill.llm.corpus import read_corpus_table, sanitized_text
from fragmill.llm.qgram_index import QGramIndex
from fragmill.operators.joins import lookup
from fragmill.runtime import materialize

LEAKS_SCHEMA = "leaks array<struct<item_id: long, edits: int, passage: string>>"


@dataclass(frozen=True)
class ContaminationRule:
    """A document matches an item if it contains one of the item's passages within `max_edit_rate`.

    Case, punctuation and whitespace are ignored. A passage is any substring of at least
    `passage_chars`, at any offset, or the whole of a shorter item. Items under `min_chars` never
    match, as they are too short to rule out a coincidence. `shard_chars` sets how much of the
    benchmark is searched per pass; it does not affect the result.
    """

    max_edit_rate: float = 0.08
    passage_chars: int = 60
    min_chars: int = 32
    shard_chars: int = 1_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each matching `doc_id` and `item_id`, with the closest `passage` and its `edits`.

    Each distinct (id, text) pair is searched independently and keyed by the `row` column, so ids
    may be null or duplicated. Null and empty texts and items never match. Ties between an item's
    passages go to the first. Other input columns are not read.
    """
    shard_results = []
    for leaks in _iter_shard_searches(benchmark, rule):
        matches = docs.select(_row().alias("row"), "doc_id", inline_outer(leaks))
        shard_results.append(
            materialize(matches.where(col("edits").isNotNull()), "leaks")
        )
    closest = F.min(struct("edits", "passage")).alias("closest")
    by_item = (
        reduce(DataFrame.union, shard_results)
        .groupBy("row", "doc_id", "item_id")
        .agg(closest)
    )
    return by_item.select("row", "doc_id", "item_id", "closest.*")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows matched by `find_leaks`, preserving the input columns.

    A single-shard benchmark is searched directly in the filter, which avoids a shuffle.
    """
    if _count_shards(benchmark, rule) == 1:
        return docs.where(size(next(_iter_shard_searches(benchmark, rule))) == 0)
    contaminated_keys = find_leaks(docs, benchmark, rule).select("row").distinct()
    keyed_docs = docs.select(_row().alias("row"), struct("*").alias("columns"))
    return lookup(keyed_docs, contaminated_keys, ["row"], "left_anti").select(
        "columns.*"
    )


def query_decontamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched item count and closest match."""
    docs = read_corpus_table(spark, input_dir)
    leaks = find_leaks(docs, read_corpus_table(spark, input_dir, "benchmark"))
    by_row = leaks.groupBy("row").agg(
        count("*").alias("n_items"),
        F.min(struct("edits", "item_id", "passage")).alias("closest"),
    )
    return lookup(
        docs.select(_row().alias("row"), "doc_id"), by_row, ["row"], "left"
    ).select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "closest.*",
    )


def _row() -> Column:
    return struct(xxhash64("doc_id").alias("id"), xxhash64("text").alias("text"))


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(
        col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()


def _count_shards(benchmark: DataFrame, rule: ContaminationRule) -> int:
    n_chars = (
        _prepare_benchmark_items(benchmark).agg(F.sum(length("text"))).first()[0] or 0
    )
    return 1 + n_chars // rule.shard_chars


def _iter_shard_searches(
    benchmark: DataFrame, rule: ContaminationRule
) -> Iterator[Column]:
    """Yield one column per benchmark shard, listing each text's matches in that shard."""
    n_shards = _count_shards(benchmark, rule)
    item_shard = pmod(xxhash64("item_id", "text"), lit(n_shards))
    for shard in range(n_shards):
        items = _prepare_benchmark_items(benchmark).where(item_shard == shard).toArrow()
        texts = items["text"].to_pylist()
        item_ids = items["item_id"].combine_chunks()
        index = QGramIndex(
            texts, rule.max_edit_rate, rule.passage_chars, rule.min_chars
        )
        yield apply_text_udf(partial(_search_index, index, item_ids), LEAKS_SCHEMA)[
            "leaks"
        ]


def _search_index(index: QGramIndex, item_ids: pa.Array, texts: pa.Array) -> list:
    text_indices, item_indices, edits, passages = index.search(texts.to_pylist())
    bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    passage_array = pa.array(passages, pa.string())
    return [
        build_struct_lists(
            bounds,
            item_id=item_ids.take(item_indices),
            edits=edits,
            passage=passage_array,
        )
    ]
