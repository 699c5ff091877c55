"""Select and rank rows within groups, reducing each group before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit

from fragmill.operators.joins import lookup


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark applies the limit in every task before the shuffle, so few rows of a hot key are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the entire first row of each group, including any null values."""
    return top_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def deduplicate_events(rows: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in `seq`, keeping the last and counting them in `n_copies`.

    Apply this before joining two event tables to prevent fan-out from duplicates.
    """
    dedup_keys = [column for column in rows.columns if column != "seq"]
    return rows.groupBy(*dedup_keys).agg(
        F.max("seq").alias("seq"), count("*").alias("n_copies")
    )


def most_frequent(
    rows: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Return the mode of `value_col` for each group.

    Null counts as a value. Ties go to the smallest value, nulls last. `weight` names an optional
    column of frequency weights.
    """
    counts = rows.groupBy(*keys, value_col).agg(F.sum(weight or lit(1)).alias("count"))
    return first_per_group(
        counts, keys, [desc("count"), asc_nulls_last(value_col)]
    ).drop("count")


def with_rank(
    rows: DataFrame, keys: Sequence[str], score_cols: Sequence[str], rank_col: str
) -> DataFrame:
    """Rank each group's rows by descending, non-null `score_cols`; ties leave a gap (1, 1, 3).

    The window sorts only a group's distinct scores, not all of its rows.
    """
    window = Window.partitionBy(*keys).orderBy(*map(desc, score_cols))
    n_higher = F.sum("count").over(window) - col("count")
    ranks = (
        rows.groupBy(*keys, *score_cols)
        .count()
        .select(*keys, *score_cols, (n_higher + 1).cast("int").alias(rank_col))
    )
    return lookup(rows, ranks, [*keys, *score_cols], "left")
