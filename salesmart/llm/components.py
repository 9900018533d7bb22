"""Distributed connected components for graphs that are too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.scratch import ScratchDir
from salesmart.llm.skew import salted_join


def to_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    """Return the distinct undirected edges in `df` as (`low`, `high`), excluding self-loops."""
    pairs = df.select(
        F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high")
    )
    return pairs.filter("low < high").distinct()


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Label each `node` in `edges` with its `component`: the smallest reachable node id.

    `edges` has distinct `low` and `high` nodes, as returned by `to_edges`. In each iteration, every
    node picks its smallest neighbour as its parent and is shortcut to its grandparent, and all
    other edges are rewired to their endpoints' parents. Path lengths halve until only star graphs
    remain. This follows Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components" (2019). Each iteration is materialized, and high-degree nodes are salted so that no
    task holds all of a node's neighbours.
    """
    while True:
        edges = scratch.store(edges)
        endpoints = edges.select("low", F.explode(F.array("low", "high")).alias("node"))
        nodes = scratch.store(
            endpoints.groupBy("node").agg(
                F.min("low").alias("parent"), F.count("*").alias("size")
            )
        )
        if nodes.filter("parent < node AND size > 1").isEmpty():
            return nodes.select("node", F.col("parent").alias("component"))
        is_parent_edge = F.col("low") == F.col("high_parent")
        new_endpoint = F.when(is_parent_edge, F.col("high")).otherwise(
            F.col("high_parent")
        )
        edges = to_edges(
            at_both_ends(edges, nodes, "parent"), new_endpoint, F.col("low_parent")
        )


def node_degrees(pairs: DataFrame) -> DataFrame:
    """Return each `node` in `pairs` with its degree as `size`."""
    endpoints = pairs.select(F.explode(F.array("low", "high")).alias("node"))
    return endpoints.groupBy("node").agg(F.count("*").alias("size"))


def at_both_ends(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join `low_<column>` and `high_<column>` from a materialized table with `node_degrees` columns."""
    for endpoint, other_endpoint in (("low", "high"), ("high", "low")):
        lookup_df = nodes.select("node", "size", column).toDF(
            endpoint, "size", f"{endpoint}_{column}"
        )
        pairs = salted_join(
            pairs, lookup_df, [endpoint], spread_by=other_endpoint
        ).drop("size")
    return pairs


def with_component_min(df: DataFrame, column: str, scratch: ScratchDir) -> DataFrame:
    """Add the per-component minimum of `column` as `least`. Requires `node` and `component`."""
    component_stats = df.groupBy("component").agg(
        F.min(column).alias("least"), F.count("*").alias("nodes")
    )
    stored_stats = scratch.store(component_stats)
    return salted_join(
        df, stored_stats, ["component"], spread_by="node", size="nodes"
    ).drop("nodes")
