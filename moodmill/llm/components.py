"""Local and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, least

from moodmill.llm.frames import checkpoint_and_clean_shuffle, with_group_totals


def local_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the minimum node in each node's component, for a small in-memory graph."""
    roots = np.arange(n_nodes)
    while len(unmerged_edges := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged_edges]]
        right = roots[right[unmerged_edges]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node in its component.

    ``edges_df`` must have two columns. Large-star and small-star steps alternate until every
    component is a star, which takes a logarithmic number of rounds even for long chains (Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014). A node's edges never need to be
    shuffled to a single task.
    """
    pairs_df = edges_df.toDF("a", "b").filter("a != b")
    parents_df = checkpoint_and_clean_shuffle(
        pairs_df.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct()
    )
    while not _is_star_forest(parents_df):
        symmetric_df = parents_df.union(parents_df.select("root", "node"))
        larger_neighbours_df = _with_min_neighbour(symmetric_df).filter("root > node")
        large_star_df = _with_min_neighbour(
            checkpoint_and_clean_shuffle(
                larger_neighbours_df.selectExpr(
                    "root AS node", "least AS root"
                ).distinct()
            )
        )
        small_star_df = large_star_df.selectExpr(
            "explode(array(node, root)) AS node", "least AS root"
        )
        parents_df = checkpoint_and_clean_shuffle(
            small_star_df.filter("node != root").distinct()
        )
    return parents_df


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    """Add ``least``, the minimum of each edge's ``node`` and all of that node's neighbours."""
    return with_group_totals(
        edges_df, "node", "root", least=(F.min, least("node", "root"))
    )


def _is_star_forest(parents_df: DataFrame) -> bool:
    """Return whether every child node has exactly one edge."""
    endpoints_df = parents_df.selectExpr(
        "inline(array(struct(node, true), struct(root AS node, false)))"
    )
    by_node = endpoints_df.toDF("node", "is_child").groupBy("node")
    is_violation = bool_or("is_child") & (count("*") > 1)
    return not by_node.agg(is_violation.alias("misfit")).filter("misfit").count()
