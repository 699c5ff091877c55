"""Prune table scans to the key ranges that cover a given set of matches."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    lag,
    lit,
    ntile,
    row_number,
    try_divide,
    when,
)

from fragmill.functions.game import tournament_id
from fragmill.operators.joins import lookup, union_by_name

# Every scanned row is compared with each range. Dozens of ranges also make the scan's generated
# code too long for the JVM to compile, which slows down every operator in the same stage.
MAX_KEY_RANGES = 6

# Skipping a gap with less than this share of a table's matches saves less than the check costs.
MIN_GAP_SHARE = 0.02


def build_key_range_filter(
    matches: DataFrame, among: DataFrame | None = None
) -> Column:
    """Build a pushdown predicate from a few `match_key` ranges that cover all `matches`.

    Ranges are split at tournament boundaries. Given `among`, the matches in the table, they are
    split only where that skips the most matches, so loading every tournament uses a single range.
    """
    key = col("match_key")
    window = Window.orderBy("first")
    keys = matches.select(key, key.alias("wanted"))
    if among is not None:
        keys = union_by_name(keys, among.select(key))
    tournaments = keys.groupBy(tournament_id()).agg(
        F.min(key).alias("first"),
        F.min("wanted").alias("least"),
        F.max("wanted").alias("greatest"),
        count_if(col("wanted").isNull()).alias("n_held"),
    )
    if among is None:
        with_range_id = tournaments.withColumn(
            "range", ntile(MAX_KEY_RANGES).over(window)
        )
    else:
        with_range_id = _split_at_largest_gaps(tournaments)
    ranges = with_range_id.groupBy("range").agg(F.min("least"), F.max("greatest"))
    predicates = (
        key.between(lower, upper) for _, lower, upper in sorted(ranges.collect())
    )
    return reduce(operator.or_, predicates, lit(False))


def _split_at_largest_gaps(tournaments: DataFrame) -> DataFrame:
    """Assign a `range` ID to tournaments with requested matches, splitting at the largest gaps."""
    window = Window.orderBy("first")
    is_requested = col("least").isNotNull()
    n_skipped = F.sum(when(is_requested, 0).otherwise(col("n_held"))).over(window)
    share_skipped = try_divide(n_skipped, F.sum("n_held").over(Window.partitionBy()))
    is_top_gap = (
        row_number().over(Window.orderBy(desc("gap"), "first")) < MAX_KEY_RANGES
    )
    return (
        tournaments.withColumn("skipped", share_skipped)
        .where(is_requested)
        .withColumn("gap", col("skipped") - lag("skipped").over(window))
        .withColumn("opens", is_top_gap & (col("gap") >= MIN_GAP_SHARE))
        .withColumn("range", count_if("opens").over(window))
    )


def filter_by_matches(df: DataFrame, matches: DataFrame) -> DataFrame:
    """Keep rows whose `match_key` is in `matches`, skipping row groups outside their key ranges."""
    keys = matches.select("match_key").distinct()
    return lookup(
        df.where(build_key_range_filter(matches)), keys, ["match_key"], "left_semi"
    )
