"""Connect matching members of candidate groups without materialising all pairs.

A group is only a candidate set; a matcher decides which pairs in it are linked. Only connectivity
matters, so a task skips pairs that are already connected and emits one edge per member.

No task receives more than two blocks of a group. A larger group is first hash-partitioned into
blocks, with a few probe nodes replicated to every block, which connects a cluster of similar
members in linear time. The largest such component is the group's core. Every non-core block is
then compared with every other block, so no edge is missed and core blocks need not be compared
with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from fragmill.llm.arrays import lengths_to_offsets, find_run_offsets, find_run_starts
from fragmill.llm.blocks import ship_package
from fragmill.operators.joins import lookup
from fragmill.runtime import materialize, delete_materialized

# Takes a batch of members and returns a vectorised match predicate over pairs of row indices.
Matcher = Callable[[pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]]

# A group's probes are its roughly NUM_PROBES nodes with the lowest hashes. The hash depends only on
# the node, so overlapping groups share probes and emit duplicate edges instead of new ones.
NUM_PROBES = 8
RANDOM_DRAW_RANGE = 1 << 52


def find_spanning_edges(
    members: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Return edges (`node`, `label`) with the same connectivity as all within-group matches.

    `members` must have `group`, `node` and `weight` columns, plus any that the matcher reads.
    `weight` is the block capacity that the row uses, from 1 to `block_weight`.
    """
    members = materialize(members, "members")
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("group_size"), F.sum("weight").alias("group_weight")
    )
    edges = find_spanning_edges_with_sizes(
        lookup(members, group_sizes, ["group"]), matcher, block_weight
    )
    delete_materialized(members)
    return edges


def find_spanning_edges_with_sizes(
    sized_members: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Like `find_spanning_edges`, for members that already have `group_size` and `group_weight`.

    The input is read only once, so it does not need to be materialised first.
    """
    members = sized_members.withColumn("label", col("node"))
    passthrough_cols = members.drop("group_size", "group_weight").columns

    def count_blocks(weight: Column) -> Column:
        return ceil(weight / block_weight)

    def hash_bucket(n_buckets: Column | str, seed: int) -> Column:
        return pmod(xxhash64("node", lit(seed)), n_buckets)

    n_blocks = count_blocks(col("group_weight"))
    primary_block = hash_bucket(n_blocks, 0)
    is_split = n_blocks > 1
    is_probe = is_split & (
        hash_bucket(lit(RANDOM_DRAW_RANGE), 1) / RANDOM_DRAW_RANGE
        < NUM_PROBES / col("group_size")
    )
    target_blocks = when(is_probe, sequence(lit(0), n_blocks - 1)).otherwise(
        array(primary_block)
    )
    block_rows = members.withColumn("block", explode(target_blocks)).select(
        *passthrough_cols,
        xxhash64("group", "block").alias("cell"),
        is_probe.alias("leads"),
        (is_split & (col("block") == primary_block)).alias("is_unfinished"),
    )
    is_edge = col("node") != col("label")
    first_pass = _label_cell_components(block_rows, matcher, block_weight).where(
        is_edge | col("is_unfinished")
    )
    first_pass = materialize(first_pass, "scouted")

    unfinished = first_pass.where("is_unfinished")
    components = unfinished.groupBy("group", "label").agg(
        F.sum("weight").alias("weight")
    )
    cores = components.groupBy("group").agg(
        F.max(struct("weight", "label"))["label"].alias("core"),
        count_blocks(F.max("weight")).alias("n_inner"),
        count_blocks(F.sum("weight") - F.max("weight")).alias("n_outer"),
    )
    in_core = col("label") == col("core")
    core_block = col("n_outer") + hash_bucket("n_inner", 0)
    block_id = when(in_core, core_block).otherwise(hash_bucket("n_outer", 0))
    n_paired_blocks = col("n_outer") + when(in_core, 0).otherwise(col("n_inner"))
    block_pair_rows = (
        lookup(unfinished, cores.where(col("n_outer") > 0), ["group"])
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .select(
            *passthrough_cols,
            xxhash64(
                "group", least(block_id, "other"), greatest(block_id, "other")
            ).alias("cell"),
            in_core.alias("leads"),
        )
    )
    second_pass = _label_cell_components(block_pair_rows, matcher, block_weight)
    return (
        first_pass.select("node", "label")
        .union(second_pass.select("node", "label"))
        .where(is_edge)
    )


def _label_cell_components(
    df: DataFrame, matcher: Matcher, block_weight: int
) -> DataFrame:
    """Assign one label per connected component in each `cell`, preferring a `leads` row's label."""

    def relabel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_cell(batches, 2 * block_weight):
            roots = _find_component_roots(
                batch["cell"].to_numpy(), batch["label"].to_numpy(), matcher(batch)
            )
            label_index = batch.schema.get_field_index("label")
            yield batch.set_column(
                label_index, batch.field(label_index), batch["label"].take(roots)
            )

    ship_package()
    sorted_df = df.repartition("cell").sortWithinPartitions(
        "cell", desc("leads"), "label"
    )
    return sorted_df.mapInArrow(relabel, df.schema)


def _rebatch_by_cell(
    batches: Iterator[pa.RecordBatch], target_weight: int
) -> Iterator[pa.RecordBatch]:
    """Regroup sorted rows into batches of about `target_weight` without splitting any cell."""
    pending = []
    for input_batch in filter(len, batches):
        batch = pa.concat_batches([*pending, input_batch])
        cell_starts = find_run_starts(batch["cell"].to_numpy())
        batch_starts = cell_starts[
            find_run_starts(
                lengths_to_offsets(batch["weight"].to_numpy())[cell_starts]
                // target_weight
            )
        ]
        yield from (batch[start:end] for start, end in pairwise(batch_starts))
        pending = [batch[batch_starts[-1] :]]
    yield from pending


def _find_component_roots(
    cells: np.ndarray, labels: np.ndarray, are_linked: Callable
) -> np.ndarray:
    """Return, for each row, the index of the first row of its connected component in its cell.

    Runs a vectorised union-find over all cells at once: each row is compared with the row at
    offset 1, 2, 3, ... after it, skipping pairs that are already connected.
    """
    cell_bounds = find_run_offsets(cells)
    label_bounds = find_run_offsets(cells, labels)
    cell_ends = np.repeat(cell_bounds[1:], np.diff(cell_bounds))
    roots = np.repeat(label_bounds[:-1], np.diff(label_bounds))
    rows = np.arange(len(cells))
    for offset in count(1):
        rows = rows[rows + offset < cell_ends[rows]]
        if not len(rows):
            return roots
        candidates = rows[roots[rows] != roots[rows + offset]]
        linked = (
            candidates[are_linked(candidates, candidates + offset)]
            if len(candidates)
            else candidates
        )
        while len(linked):
            left_roots = roots[linked]
            right_roots = roots[linked + offset]
            np.minimum.at(
                roots,
                np.maximum(left_roots, right_roots),
                np.minimum(left_roots, right_roots),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
            linked = linked[roots[linked] != roots[linked + offset]]
