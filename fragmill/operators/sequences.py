"""Order-dependent calculations that avoid sorting an entire group in a single task.

A plain window sends all rows of a key to one task, which fails on skewed keys such as a very long
recording or a team that plays in a third of all matches. These operators take a `block` column that
splits a group into contiguous ranges; its value must be non-decreasing in the sort order. Blocks
are processed in parallel, and only per-block summaries are shuffled to combine adjacent blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from fragmill.operators.joins import union_by_name
from fragmill.runtime import materialize

ROWS_PER_BLOCK = 100_000

_RUN_ID_COLUMNS = ("_lane", "_run")


class RangeBlocks(NamedTuple):
    """Rows with an increasing `position`, in similarly sized blocks 0 to `n_blocks - 1`."""

    rows: DataFrame
    n_blocks: int


def split_into_range_blocks(
    rows: DataFrame, order: Sequence[str], rows_per_block: int = ROWS_PER_BLOCK
) -> RangeBlocks:
    """Range-partition rows into blocks by a unique `order`, even if its distribution is skewed.

    Range boundaries are sampled, so the result is materialized to give all readers the same blocks.
    """
    n_blocks = max(1, math.ceil(rows.count() / rows_per_block))
    numbered = (
        rows.repartitionByRange(n_blocks, *order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"block": spark_partition_id(), "position": monotonically_increasing_id()}
        )
    )
    return RangeBlocks(materialize(numbered, "blocks"), n_blocks)


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: str,
    aggregate: Callable[[str], Column],
    **values: Column,
) -> DataFrame:
    """Add the cumulative `aggregate` of each of `values`, including the current row.

    `aggregate` must be able to merge its own partial results, like `F.sum`, `F.min` and `F.max`.
    The aggregate of all preceding blocks is prepended to each block as a carry row, so `rows` are
    read twice but shuffled only once. Null keys form their own group.
    """
    with_values = rows.withColumns({**values, "_is_carry": lit(False)})
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        with_values.groupBy(*keys, block)
        .agg(*(aggregate(name).alias(name) for name in values))
        .withColumns({name: aggregate(name).over(preceding_blocks) for name in values})
        .dropna(how="all", subset=list(values))
        .withColumn("_is_carry", lit(True))
    )
    cumulative_window = (
        Window.partitionBy(*keys, block)
        .orderBy(desc("_is_carry"), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        union_by_name(with_values, carry_rows)
        .withColumns({name: aggregate(name).over(cumulative_window) for name in values})
        .where(~col("_is_carry"))
        .drop("_is_carry")
    )


def runs(
    spans: DataFrame,
    keys: Sequence[str],
    block: str,
    totals: Sequence[str],
    labels: Sequence[str] = (),
    max_gap: int | None = None,
) -> DataFrame:
    """Merge each group's consecutive spans into maximal runs (gaps and islands).

    A span is the interval from column `first` to column `last`, which are equal for a single event.
    Spans within a group must not overlap. A run ends when any of `labels` changes or the gap to the
    next span exceeds `max_gap`. Returns `keys`, `labels`, `first`, `last` and the sum of each
    column in `totals`.
    """
    sums = [F.sum(total).alias(total) for total in totals]
    return (
        _aggregate_run_segments(spans, keys, block, sums, labels, max_gap)
        .groupBy(*keys, *_RUN_ID_COLUMNS, *labels)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *sums)
        .drop(*_RUN_ID_COLUMNS)
    )


def with_position_in_run(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: str,
    max_gap: int,
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group as `output_col`, restarting after gaps over `max_gap`.

    Identical rows are deduplicated. The integer `order` must otherwise be unique within a group.
    """
    fields = [
        order,
        *(column for column in rows.columns if column not in (*keys, order, block)),
    ]
    members = sort_array(collect_set(struct(*fields))).alias("_members")
    size = F.size("_members")
    offset = (
        F.sum(size).over(Window.partitionBy(*keys, *_RUN_ID_COLUMNS).orderBy("first"))
        - size
    )
    return (
        _aggregate_run_segments(
            events_to_spans(rows, order), keys, block, [members], (), max_gap
        )
        .withColumn("_before", offset)
        .select(*keys, block, "_before", posexplode("_members").alias("_index", "_row"))
        .select(
            *keys,
            block,
            "_row.*",
            (col("_before") + col("_index") + 1).alias(output_col),
        )
    )


def events_to_spans(events: DataFrame, order: str) -> DataFrame:
    """Convert each event to a span with `first` and `last` both set to its `order` value."""
    return events.withColumns({"first": col(order), "last": col(order)})


def _aggregate_run_segments(
    spans: DataFrame,
    keys: Sequence[str],
    block: str,
    aggregates: Sequence[Column],
    labels: Sequence[str],
    max_gap: int | None,
) -> DataFrame:
    """Return one segment per run and block. A run's segments share `keys` and `_RUN_ID_COLUMNS`.

    Only a block's first and last segments can continue into another block. These go to one shared
    window partition per group (`_lane` is null), where they are linked. Interior segments remain
    partitioned by block.
    """

    def is_run_start(window: WindowSpec) -> Column:
        previous_last = lag("last").over(window)
        is_start = previous_last.isNull()
        if max_gap is not None:
            is_start |= col("first") - previous_last > max_gap
        for label in labels:
            is_start |= ~col(label).eqNullSafe(lag(label).over(window))
        return is_start

    block_window = Window.partitionBy(*keys, block)
    ordered_block_window = block_window.orderBy("first")
    segments = (
        spans.withColumn("_starts", is_run_start(ordered_block_window))
        .withColumn("_piece", count_if("_starts").over(ordered_block_window))
        .groupBy(*keys, block, "_piece", *labels)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *aggregates)
    )

    has_previous_segment = col("_piece") > 1
    is_interior = has_previous_segment & (
        col("_piece") < F.max("_piece").over(block_window)
    )
    lane_window = Window.partitionBy(*keys, "_lane").orderBy("first")
    return (
        segments.withColumn("_lane", when(is_interior, col(block)))
        .withColumn("_starts", has_previous_segment | is_run_start(lane_window))
        .withColumn("_run", count_if("_starts").over(lane_window))
    )
