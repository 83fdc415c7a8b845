"""Local and distributed union-find. Each set is identified by its smallest member."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from dryspell.functions.records import explode_structs, make_struct
from dryspell.llm.groups import with_group_totals
from dryspell.sources.scratch import materialize


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each node's root after merging the sets of every ``left[i]`` and ``right[i]``."""
    parents = np.arange(n_nodes)
    while (unmerged := parents[left] != parents[right]).any():
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return parents


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Return ``id`` and ``component`` for each node that ``node_pairs`` connects to a smaller one.

    In each iteration, every node takes its smallest neighbour as its parent. Its edge to that
    parent is redirected to the grandparent (path compression), and its other edges move to the
    parents of both endpoints (union). Path lengths halve, so even long chains quickly converge to
    star graphs around their roots.
    """
    edges = node_pairs.toDF("node", "other")
    node = col("node")
    other = col("other")
    parent = col("parent")
    aggregations = {"parent": F.min(least(node, other)), "degree": count("*")}
    while True:
        symmetric_edges = explode_structs(
            [make_struct(node=node, other=other), make_struct(node=other, other=node)]
        )
        adjacency = edges.filter(node != other).select(symmetric_edges).distinct()
        adjacency = materialize(
            with_group_totals(adjacency, ["node"], aggregations, spread_by=["other"])
        )
        if not adjacency.filter((parent < node) & (col("degree") > 1)).count():
            return adjacency.filter(parent < node).select(
                node.alias("id"), parent.alias("component")
            )
        edge_parents = adjacency.groupBy(
            greatest(node, other).alias("high"), least(node, other).alias("low")
        ).agg(
            F.min(when(node > other, parent)).alias("high_parent"),
            F.min(when(node < other, parent)).alias("low_parent"),
        )
        is_parent_edge = col("high_parent") == col("low")
        edges = edge_parents.select(
            when(is_parent_edge, col("high"))
            .otherwise(col("high_parent"))
            .alias("node"),
            col("low_parent").alias("other"),
        )
