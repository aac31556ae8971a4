"""Cost-complexity pruning of distributed trees.

A node's cost is its Gini impurity times its fraction of all rows. Each node gets a *pruning
threshold*: the alpha at which it is removed. One fitted tree thus represents all its pruned and
depth-limited versions, and the pruning path is a running total over the sorted thresholds.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, zeroifnull

from moodmill.cluster import checkpointed, create_small_df
from moodmill.config import N_CLASSES
from moodmill.functions.metrics import safe_divide
from moodmill.models.examples import Examples
from moodmill.models.trees.fitted import TopTrees, FittedTrees, LeafPartition, Subtrees
from moodmill.models.trees.histograms import TIE_TOLERANCE
from moodmill.models.trees.nodes import NONE, group_inner_nodes
from moodmill.operators.ordering import with_running_totals

# A group of splits that are pruned together: (negated alpha, cost decrease, number of splits).
Link = tuple[float, float, int]


def _compute_cost_decrease(
    nodes: np.ndarray, inner: np.ndarray, top_trees: TopTrees
) -> np.ndarray:
    counts = nodes["counts"]
    left = nodes["left"][inner]
    purity = (counts**2).sum(axis=1) / np.maximum(counts.sum(axis=1), 1)
    return (purity[left] + purity[left + 1] - purity[inner]) / top_trees.nodes[
        "counts"
    ][0].sum()


def _weakest_links(
    nodes: np.ndarray,
    top_trees: TopTrees,
    max_depth: float,
    links: dict[int, list[Link]],
) -> np.ndarray:
    """Return the alpha at which each node becomes a leaf, assuming no ancestor is pruned first.

    ``links`` is updated in place. On entry it holds the heaps of the subtrees below the leaves; on
    return it holds the heaps of the roots.
    """
    alphas = np.full(len(nodes), -np.inf)
    inner = np.flatnonzero((nodes["left"] != NONE) & (nodes["depth"] < max_depth))[::-1]
    gains = _compute_cost_decrease(nodes, inner, top_trees)
    for node, left, gain in zip(
        inner.tolist(), nodes["left"][inner].tolist(), gains.tolist()
    ):
        smaller_heap, heap = sorted(
            [links.pop(left, []), links.pop(left + 1, [])], key=len
        )
        for link in smaller_heap:
            heapq.heappush(heap, link)
        n_splits = 1
        while heap and -heap[0][0] >= gain / n_splits:
            _, link_gain, link_splits = heapq.heappop(heap)
            gain = gain + link_gain
            n_splits = n_splits + link_splits
        alphas[node] = gain / n_splits
        heapq.heappush(heap, (-gain / n_splits, gain, n_splits))
        links[node] = heap
    return alphas


def _propagate_thresholds(
    nodes: np.ndarray, alphas: np.ndarray, root_thresholds: Sequence = ()
) -> np.ndarray:
    thresholds = np.full(len(nodes), np.inf)
    thresholds[: len(root_thresholds)] = root_thresholds
    for inner in group_inner_nodes(nodes, "depth"):
        left = nodes["left"][inner]
        thresholds[left] = thresholds[left + 1] = np.minimum(
            thresholds[inner], alphas[inner]
        )
    return thresholds


def survives_pruning(thresholds, ccp_alpha: float):
    """Return whether each node remains after pruning at ``ccp_alpha``; 0 disables pruning."""
    return thresholds > (ccp_alpha + TIE_TOLERANCE if ccp_alpha else -1)


class PruningThresholds:
    """Per-node pruning thresholds for each depth limit, for use on executors.

    If ``pruned`` is false, only the depth limit applies, which avoids scanning the subtrees.
    """

    def __init__(
        self, trees: FittedTrees, max_depths: Sequence[float], pruned: bool = True
    ):
        self.pruned = pruned
        if pruned and any(
            len(top_trees.nodes) > 1 for top_trees in trees.crowns.values()
        ):
            top_thresholds = _compute_top_tree_thresholds(trees, max_depths)
        else:
            top_thresholds = {
                (group_id, depth): _propagate_thresholds(
                    top_trees.nodes, self._within_depth(top_trees.nodes, depth)
                )
                for group_id, top_trees in trees.crowns.items()
                for depth in max_depths
            }
        self._of_crowns = trees.spark.sparkContext.broadcast(top_thresholds)

    def of(
        self, top_trees: TopTrees, subtrees: Subtrees | None, max_depth: float
    ) -> np.ndarray:
        top_thresholds = self._of_crowns.value[top_trees.bundle, max_depth]
        if subtrees is None:
            return top_thresholds
        if self.pruned:
            alphas = _weakest_links(subtrees.nodes, top_trees, max_depth, {})
        else:
            alphas = self._within_depth(subtrees.nodes, max_depth)
        return _propagate_thresholds(
            subtrees.nodes, alphas, top_thresholds[subtrees.origins]
        )

    @staticmethod
    def _within_depth(nodes: np.ndarray, max_depth: float) -> np.ndarray:
        return np.where(nodes["depth"] < max_depth, np.inf, -np.inf)


def _compute_top_tree_thresholds(
    trees: FittedTrees, max_depths: Sequence[float]
) -> dict[tuple, np.ndarray]:
    """Compute exact top-tree pruning thresholds without collecting subtree links to the driver.

    The links below each top-tree leaf are aggregated into a few buckets by alpha. A bucket that
    straddles its leaf's threshold is split at that threshold; the result is exact once none does.
    """

    def list_links(top_trees: TopTrees, subtrees: Subtrees | None):
        for depth in max_depths if subtrees else ():
            heaps = {}
            _weakest_links(subtrees.nodes, top_trees, depth, heaps)
            records = [
                (subtrees.origins[root], *link[1:])
                for root in heaps
                for link in heaps[root]
            ]
            if records:
                keys = {
                    "bundle": [top_trees.bundle] * len(records),
                    "depth": [depth] * len(records),
                }
                yield keys | dict(zip(["leaf", "gain", "splits"], zip(*records)))

    key_cols = ["bundle", "depth", "leaf"]
    key_schema = "bundle int, depth double, leaf int"
    links_df = trees.map_parts(list_links, f"{key_schema}, gain double, splits bigint")
    links_df = checkpointed(links_df.withColumn("strength", expr("gain / splits")))
    boundaries = defaultdict(list)
    while True:
        boundary_rows = [(*key, alphas) for key, alphas in boundaries.items()]
        buckets = (
            links_df.join(
                create_small_df(
                    trees.spark, boundary_rows, f"{key_schema}, at array<double>"
                ),
                key_cols,
                "left",
            )
            .groupBy(*key_cols, expr("size(filter(at, divider -> divider < strength))"))
            .agg(
                F.sum("gain").alias("gain"),
                F.sum("splits").alias("splits"),
                F.min("strength").alias("weakest"),
                F.max("strength").alias("strongest"),
            )
            .collect()
        )
        heaps = defaultdict(lambda: defaultdict(list))
        for bucket in buckets:
            link = -bucket.gain / bucket.splits, bucket.gain, bucket.splits
            heapq.heappush(heaps[bucket.bundle, bucket.depth][bucket.leaf], link)
        thresholds = {
            (group_id, depth): _propagate_thresholds(
                top_trees.nodes,
                _weakest_links(
                    top_trees.nodes, top_trees, depth, heaps[group_id, depth]
                ),
            )
            for group_id, top_trees in trees.crowns.items()
            for depth in max_depths
        }
        is_exact = True
        for bucket in buckets:
            threshold = float(thresholds[bucket.bundle, bucket.depth][bucket.leaf])
            if bucket.weakest < threshold < bucket.strongest:
                boundaries[bucket.bundle, bucket.depth, bucket.leaf].append(threshold)
                is_exact = False
        if is_exact:
            return thresholds


def _compute_correct_gain(
    nodes: np.ndarray, inner: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    correct = counts[np.arange(len(nodes)), nodes["counts"].argmax(axis=1)]
    left = nodes["left"][inner]
    return correct[left] + correct[left + 1] - correct[inner]


def split_table(
    trees: FittedTrees, thresholds: PruningThresholds, max_depths: Sequence[float]
) -> DataFrame:
    """Return one row per split and depth limit, with its pruning alpha (``strength``) and gains."""

    def list_splits(top_trees: TopTrees, subtrees: Subtrees | None):
        nodes = (subtrees or top_trees).nodes
        for depth in max_depths:
            inner = np.flatnonzero((nodes["left"] != NONE) & (nodes["depth"] < depth))
            yield {
                "fold": np.full(len(inner), top_trees.fold),
                "min_leaf": np.full(len(inner), top_trees.min_leaf),
                "max_depth": np.full(len(inner), depth),
                "strength": thresholds.of(top_trees, subtrees, depth)[
                    nodes["left"][inner]
                ],
                "fall_in_cost": _compute_cost_decrease(nodes, inner, top_trees),
                "train_gain": _compute_correct_gain(nodes, inner, nodes["counts"]),
            }

    gains_schema = "strength double, fall_in_cost double, train_gain double"
    return trees.map_parts(
        list_splits, f"fold int, min_leaf int, max_depth double, {gains_schema}"
    )


def _held_out_gains(
    trees: FittedTrees, thresholds: PruningThresholds, examples: Examples
) -> DataFrame:
    """Return each split's gain in correct held-out predictions, as partial sums per partition."""

    def compute_gains(
        top_trees: TopTrees,
        subtrees: Subtrees | None,
        leaves: np.ndarray,
        classes: np.ndarray,
    ):
        nodes = (subtrees or top_trees).nodes
        counts = np.zeros((len(nodes), N_CLASSES))
        np.add.at(counts, (leaves, classes), 1)
        for inner in reversed(group_inner_nodes(nodes, "depth")):
            counts[inner] = (
                counts[nodes["left"][inner]] + counts[nodes["left"][inner] + 1]
            )
        inner = np.flatnonzero((nodes["left"] != NONE) & counts.any(axis=1))
        alphas = thresholds.of(top_trees, subtrees, math.inf)[nodes["left"][inner]]
        return alphas, _compute_correct_gain(nodes, inner, counts)

    def evaluate_partition(
        partition: LeafPartition, subtree_batches: list[Subtrees]
    ) -> dict:
        results = [
            compute_gains(
                partition.crown,
                None,
                partition.visited,
                partition.classes[partition.visitor],
            )
        ]
        for subtrees in subtree_batches:
            visit_idx, leaves = partition.descend(subtrees)
            results.append(
                compute_gains(
                    partition.crown,
                    subtrees,
                    leaves,
                    partition.classes[partition.visitor[visit_idx]],
                )
            )
        return dict(zip(["strength", "test_gain"], map(np.concatenate, zip(*results))))

    return trees.visit(
        examples, evaluate_partition, "strength double, test_gain double"
    )


def pruning_path(model: DataFrame, examples: Examples) -> DataFrame:
    """Compute the cost-complexity pruning path, from the full tree (step 0) down to the root.

    There is one step for each alpha at which the tree shrinks.

    ``model`` holds one tree. Returns ``step``, ``last_step``, ``ccp_alpha``, ``n_nodes``,
    ``total_impurity``, ``train_accuracy`` and ``test_accuracy``.
    """
    trees = FittedTrees(model)
    thresholds = PruningThresholds(trees, [math.inf])
    root_counts = sum(examples.class_sizes.values(), np.zeros(N_CLASSES))
    test_counts = dict(examples.held_out.groupBy("class_id").count().collect())

    metrics = ["splits", "fall_in_cost", "train_gain", "test_gain"]
    unpruned_df = create_small_df(
        trees.spark, [(-1.0,)] * len(trees.crowns), "strength double"
    )
    steps_df = (
        split_table(trees, thresholds, [math.inf])
        .withColumn("splits", lit(1))
        .unionByName(
            _held_out_gains(trees, thresholds, examples), allowMissingColumns=True
        )
        .withColumn("strength", expr(f"if(strength < {TIE_TOLERANCE}, 0D, strength)"))
        .unionByName(unpruned_df, allowMissingColumns=True)
        .groupBy(F.round(col("strength") / TIE_TOLERANCE).alias("level"))
        .agg(
            greatest(F.min("strength"), lit(0.0)).alias("ccp_alpha"),
            lit(1).alias("steps"),
            *[zeroifnull(F.sum(metric)).alias(metric) for metric in metrics],
        )
    )
    remaining = {
        metric: col(f"total_{metric}") - col(f"running_{metric}") for metric in metrics
    }
    root_impurity = 1 - float(((root_counts / max(root_counts.sum(), 1)) ** 2).sum())
    train_correct = remaining["train_gain"] + float(root_counts.max())
    test_correct = remaining["test_gain"] + test_counts.get(
        int(root_counts.argmax()), 0
    )
    return with_running_totals(steps_df, [], col("level"), ["steps", *metrics]).select(
        expr("int(running_steps - 1) AS step"),
        expr("int(total_steps - 1) AS last_step"),
        "ccp_alpha",
        (1 + 2 * remaining["splits"]).alias("n_nodes"),
        (root_impurity - remaining["fall_in_cost"]).alias("total_impurity"),
        safe_divide(train_correct, lit(float(root_counts.sum()))).alias(
            "train_accuracy"
        ),
        safe_divide(test_correct, lit(sum(test_counts.values()))).alias(
            "test_accuracy"
        ),
    )
