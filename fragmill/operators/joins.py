"""Joins that tolerate skew, where one match, map or player has a large share of the rows.

Nothing here forces a broadcast. Spark broadcasts a side only if its size is below the session's
threshold, and shuffles it otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from fragmill.functions.names import quote_identifiers

# Intervals are indexed by buckets of 2^11 ticks (32 seconds), slightly longer than a smoke lasts.
INTERVAL_BUCKET_BITS = 11

# Number of salt buckets, which is also the maximum number of times an interval is replicated.
INTERVAL_SALT_BUCKETS = 64


def lookup(
    rows: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows` to a dimension with one row per key, keeping skewed partitions splittable.

    Adaptive query execution splits a skewed join partition only if both inputs come directly from a
    shuffle and no later step relies on the join's partitioning. Adding a hash of the keys to the
    join key gives the join its own partitioning, which ensures both.
    """
    row_types = dict(rows.dtypes)
    dimension_types = dict(dimension.dtypes)
    mismatched = [key for key in keys if row_types.get(key) != dimension_types.get(key)]
    if mismatched:
        raise TypeError(
            f"To hash alike, these keys need one type on both sides: {mismatched}"
        )
    key_hash = xxhash64(*keys)
    hashed_rows, hashed_dimension = (
        df.withColumn("_route", key_hash) for df in (rows, dimension)
    )
    joined = hashed_rows.join(hashed_dimension, [*keys, "_route"], how)
    added_columns = [name for name in joined.columns if name not in hashed_rows.columns]
    return joined.select(*quote_identifiers([*rows.columns, *added_columns]))


def merge_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two event-sized tables.

    Telemetry compresses about 30x, so based on file size the planner would broadcast tables that
    take hundreds of megabytes in memory.
    """
    return left.join(right.hint("merge"), list(keys), how)


def lookback_join(
    rows: DataFrame,
    anchors: DataFrame,
    keys: Sequence[str],
    anchor_tick_col: str,
    max_age: int,
    how: str = "inner",
) -> DataFrame:
    """Range join `rows` to the anchors that occur 0 to `max_age` ticks after their `tick`.

    Ticks are grouped into buckets wider than `max_age`, so an anchor probes at most two buckets
    regardless of match length. `how="left"` keeps the rows with no matching anchor.
    """
    bucket_bits = max_age.bit_length()
    earliest = col(anchor_tick_col) - max_age
    latest = col(anchor_tick_col)
    buckets = sequence(
        shiftright(earliest, bucket_bits), shiftright(latest, bucket_bits)
    )
    anchor_keys = {key: f"_anchor_{key}" for key in keys}
    replicated = anchors.withColumnsRenamed(anchor_keys).withColumn(
        "_bucket", explode(buckets)
    )
    condition = [
        shiftright("tick", bucket_bits) == col("_bucket"),
        *(col(key) == col(anchor_key) for key, anchor_key in anchor_keys.items()),
        col("tick").between(earliest, latest),
    ]
    return rows.join(replicated, condition, how).drop("_bucket", *anchor_keys.values())


def interval_join(
    events: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each event to the intervals for which `start_tick <= tick <= end_tick`.

    An interval is replicated to the tick buckets it overlaps and compared only with their events.
    One that spans more than `INTERVAL_SALT_BUCKETS` buckets, such as a smoke with a corrupt end
    tick, is instead replicated to every salt bucket, and all events with its key are salted across
    those as well. Either way each pair is produced exactly once. Both inputs may be streams.
    """

    def bucket_key(is_salted: bool, bucket_id: Column) -> Column:
        return struct(bucket_id.alias("_slot"), lit(is_salted).alias("_is_lane"))

    bucket, start_bucket, end_bucket = (
        shiftright(tick, INTERVAL_BUCKET_BITS)
        for tick in ("tick", "start_tick", "end_tick")
    )
    event_buckets = array(
        bucket_key(False, bucket),
        bucket_key(True, pmod(bucket, lit(INTERVAL_SALT_BUCKETS))),
    )
    needs_salting = end_bucket - start_bucket >= INTERVAL_SALT_BUCKETS
    interval_buckets = sequence(
        when(needs_salting, 0).otherwise(start_bucket),
        when(needs_salting, INTERVAL_SALT_BUCKETS - 1).otherwise(end_bucket),
    )
    replicated = intervals.where(col("start_tick") <= col("end_tick")).select(
        "*", explode(interval_buckets).alias("_slot"), needs_salting.alias("_is_lane")
    )
    return (
        merge_join(
            events.select("*", inline(event_buckets)),
            replicated,
            ["_slot", "_is_lane", *keys],
        )
        .where(col("tick").between(col("start_tick"), col("end_tick")))
        .drop("_slot", "_is_lane")
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    A union followed by one aggregation can replace a chain of outer joins on the same key.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
