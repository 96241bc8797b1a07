"""Distributed and in-memory connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from peakcast.llm.frames import Save, join_summary


def with_components(df: DataFrame, edges: DataFrame, save: Save) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` in the row's component, and ``kept``, true if the row has that id."""
    roots = connected_components(edges, save)
    joined = join_summary(df, roots, ["id"], roots.count(), "left")
    return joined.withColumns(
        {"component_id": coalesce("root", "id"), "kept": col("root").isNull()}
    ).drop("root")


def connected_components(input_edges: DataFrame, save: Save) -> DataFrame:
    """Reduce ``(id, root)`` edges to one row per non-root node, where ``root`` is the smallest id in its component.

    Alternates large-star and small-star steps (Kiveris et al. 2014), so a chain converges in a logarithmic number of
    iterations. Each step is an aggregation and a join, and never collects a node's adjacency list.
    """
    oriented = input_edges.select(
        greatest("id", "root").alias("id"), least("id", "root").alias("root")
    )
    edges = save(oriented.filter(col("id") != col("root")).distinct())
    while True:
        num_nodes, num_unconverged = _count_nodes(edges)
        if not num_unconverged:
            return edges
        edges = save(_small_star(_large_star(edges, num_nodes), num_nodes))


def _count_nodes(edges: DataFrame) -> tuple[int, int]:
    """Count all nodes and the unconverged ones, which are neither a star centre nor a leaf."""
    endpoints = edges.select(posexplode(array("root", "id")).alias("has_root", "node"))
    nodes = endpoints.groupBy("node").agg(
        ((F.max("has_root") == 1) & (count("*") > 1)).alias("unsettled")
    )
    return nodes.agg(count("*"), count_if("unsettled")).first()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame, num_nodes: int) -> DataFrame:
    joined = join_summary(
        edges,
        _min_neighbours(edges).withColumnRenamed("id", "root"),
        ["root"],
        num_nodes,
        "left",
    )
    return joined.select("id", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame, num_nodes: int) -> DataFrame:
    joined = join_summary(edges, _min_neighbours(edges), ["id"], num_nodes)
    relinked_id = when(col("root") == col("smallest"), col("id")).otherwise(col("root"))
    return joined.select(
        relinked_id.alias("id"), col("smallest").alias("root")
    ).distinct()


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union ``left[i]`` with ``right[i]``, updating ``roots`` in place to the smallest node of each component."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
