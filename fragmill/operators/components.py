"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from fragmill.operators.joins import lookup
from fragmill.operators.reshape import explode_variants
from fragmill.runtime import materialize, delete_materialized, supersede


def find_connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Map each `node` to its component's `root` (smallest node). Roots themselves are omitted.

    Every edge points from its larger endpoint to its smaller one, and a node's parent is its
    smallest target. Each iteration moves the edges to their endpoints' parents, until every
    component is a star around its root (based on Liu and Tarjan, 2019). An iteration shortens a
    path by a fraction of its length, the edge count never grows, and a high-degree node's
    neighbours are only aggregated and joined, never collected. A single parents table serves as
    the convergence check, the join input and the result.
    """
    links = materialize(_canonicalize_edges(edges, a, b), "links")
    parents = materialize(_parents(links), "parents")
    while not parents.where(col("is_fork") | col("is_target")).isEmpty():
        links = supersede(links, _contract_edges(links, parents), "links")
        parents = supersede(parents, _parents(links), "parents")
    delete_materialized(links)
    return parents.select("node", col("parent").alias("root"))


def _canonicalize_edges(
    edges: DataFrame, a: Column | str, b: Column | str
) -> DataFrame:
    """Orient edges from larger to smaller node, and drop self-loops and duplicates.

    Deduplication shrinks a dense subgraph as its nodes come to share parents.
    """
    links = edges.select(greatest(a, b).alias("node"), least(a, b).alias("target"))
    return links.where(col("node") != col("target")).distinct()


def _parents(links: DataFrame) -> DataFrame:
    """Return each source node's `parent`, flagging nodes that have several targets or are one."""
    endpoints = explode_variants(
        ("node", "target"), ("node", "target"), ("target", lit(None))
    )
    return (
        links.select(endpoints)
        .groupBy("node")
        .agg(
            F.min("target").alias("parent"),
            (F.min("target") < F.max("target")).alias("is_fork"),
            (count("target") < count("*")).alias("is_target"),
        )
        .where(col("parent").isNotNull())
    )


def _contract_edges(links: DataFrame, parents: DataFrame) -> DataFrame:
    """Move each node's non-parent edges to its parent, then replace targets with their parents."""
    forks = parents.where("is_fork").select("node", "parent")
    extra_edges = lookup(links, forks, ["node"]).where(col("target") != col("parent"))
    parent_edges = parents.select("node", col("parent").alias("target"))
    target_parents = parents.where("is_target").select(
        col("node").alias("target"), "parent"
    )
    rewired = lookup(
        parent_edges.union(extra_edges.select("parent", "target")),
        target_parents,
        ["target"],
        "left",
    )
    return _canonicalize_edges(rewired, "node", coalesce("parent", "target"))
