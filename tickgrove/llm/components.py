"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickgrove.llm.scratch import ScratchSpace
from tickgrove.operators.keyed import prepare_for_skew_join


def connected_components(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``node, parent`` rows mapping each node to the smallest node in its component, which itself has no row.

    ``input_edges`` has two columns of node ids. Neighbours are aggregated to their minimum rather than collected, and
    a long chain converges in a logarithmic number of iterations.
    """
    directed_edges = input_edges.select(
        F.greatest(*input_edges.columns).alias("node"),
        F.least(*input_edges.columns).alias("parent"),
    )
    edges = scratch.save(directed_edges.filter("node != parent").distinct())
    while not _is_star_forest(edges):
        edges = scratch.save(_small_star(scratch.save(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    min_parents = _min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(min_parents, "parent", "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to the node's minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return (
        edges.join(_min_parents(edges), "node")
        .select(child.alias("node"), F.col("least").alias("parent"))
        .distinct()
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("parent").alias("least"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("has_parent", "node")
    )
    has_extra_edges = (F.max("has_parent") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
