"""Co-partition events and tick state once, so that later joins need no shuffle.

A join that shuffles by tick scatters each match over all partitions, and the next join, by tick and
player, shuffles it again. The more partitions there are, the worse such rows compress and sort.
Contiguous blocks of ticks stay cheap to shuffle and sort, and still distribute a long match.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from fragmill.functions.game import TICK_KEY, tick_block

STATE_ROWS_PER_TASK = 500_000

TASK_COLUMN = "_task"


def copartition_by_tick(state: DataFrame, *others: DataFrame) -> list[DataFrame]:
    """Co-partition tables by match and tick block, scaling the partition count with `state`.

    Adds `TASK_COLUMN` to each table, so joins and aggregations whose keys include `get_tick_key`
    need no further shuffle. Triggers a count of `state`. Tables that are already co-partitioned are
    returned unchanged.
    """
    tables = [state, *others]
    if all(TASK_COLUMN in df.columns for df in tables):
        return tables
    n_cores = state.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * max(
        1, math.ceil(state.count() / STATE_ROWS_PER_TASK / n_cores)
    )
    partition_id = pmod(
        F.hash("match_key", tick_block().cast("long")), lit(n_partitions)
    )
    # After a plain `repartition`, Spark would shuffle again for a join with additional keys.
    return [
        df.withColumn(TASK_COLUMN, partition_id).repartitionById(
            n_partitions, TASK_COLUMN
        )
        for df in tables
    ]


def get_tick_key(df: DataFrame) -> tuple[str, ...]:
    """Return a tick's key columns. Co-partitioned rows sort by match, as stored tables do."""
    return ("match_key", TASK_COLUMN, "tick") if TASK_COLUMN in df.columns else TICK_KEY
