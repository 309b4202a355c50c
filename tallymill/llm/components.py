"""Distributed connected components, computed without collecting the graph to the driver."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from tallymill.execution import ScratchTable
from tallymill.operators.joins import salted_join


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's component, given the in-memory edges of a single task."""
    roots = np.arange(n_nodes)
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in the edge list to its ``root``, the smallest node in its component.

    ``edges_df`` has the columns ``left`` and ``right``. Following Liu and Tarjan (2019), each iteration sets a node's
    parent to its smallest neighbour, shortcuts to its grandparent, and redirects its other edges to its parent. Path
    lengths shrink geometrically and the edge count never grows. Joins are salted for high-degree nodes, so no single
    task receives all of their edges.
    """

    def store_edges(pairs_df: DataFrame) -> ScratchTable:
        endpoints = greatest("left", "right").alias("high"), least(
            "left", "right"
        ).alias("low")
        return ScratchTable(
            pairs_df.select(*endpoints).filter("high != low").distinct()
        )

    edges = store_edges(edges_df)
    while True:
        parents = ScratchTable(
            edges.rows.groupBy("high").agg(
                F.min("low").alias("parent"), count("*").alias("n")
            )
        )
        high_parent_df = parents.rows.drop("n")
        low_parent_df = parents.rows.selectExpr("high AS low", "parent AS low_parent")
        is_forest = parents.rows.filter("n > 1").isEmpty()
        if (
            is_forest
            and edges.rows.select("low").distinct().join(low_parent_df, "low").count()
            == 0
        ):
            edges.release()
            return high_parent_df.toDF("node", "root")
        joined_df = salted_join(
            salted_join(edges.rows, high_parent_df, "high"),
            low_parent_df,
            "low",
            "left",
        )
        updated_df = joined_df.selectExpr(
            "if(low = parent, high, parent) AS left",
            "coalesce(low_parent, low) AS right",
        )
        prev_edges, edges = edges, store_edges(updated_df)
        prev_edges.release()
        parents.release()
