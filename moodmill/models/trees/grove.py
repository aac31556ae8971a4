"""Grow multiple trees in lockstep from externally computed histograms.

All random choices are functions of the seed, the tree, the node's path and the row id. A tree is
therefore identical whether its histograms are aggregated across the cluster or built in one task.
"""

from __future__ import annotations

import math
from copy import copy
from dataclasses import dataclass

import numpy as np

from moodmill.config import N_CLASSES, SEED
from moodmill.functions.draws import bootstrap_weights, splitmix64
from moodmill.models.trees.feature_draws import FeatureSampler
from moodmill.models.trees.histograms import Histogram, Splits, best_splits, find_runs
from moodmill.models.trees.nodes import NODE, NONE, NodeAssignments, group_inner_nodes
from moodmill.models.trees.splitters import splitter_for


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. ``randomised`` enables row bootstrapping and feature subsampling."""

    width: int
    levels: int
    min_leaf: int
    max_depth: float
    randomised: bool
    seed: int = SEED

    @property
    def n_drawn(self) -> int:
        return math.isqrt(self.width) if self.randomised else self.width

    @property
    def cycle_steps(self) -> int:
        """The number of steps needed to sample every feature once."""
        return math.ceil(self.width / self.n_drawn)

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        size = nodes["counts"].sum(axis=1)
        is_impure = nodes["counts"].max(axis=1) < size
        within_limits = (nodes["depth"] < self.max_depth) & (size >= 2 * self.min_leaf)
        return is_impure & within_limits & (self.width > 0)

    def row_weights(self, trees: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
        """Return how many times each row occurs in each tree's training sample."""
        if not self.randomised:
            return np.ones((len(trees), len(row_ids)), np.int8)
        return bootstrap_weights(self.seed, trees, row_ids)


@dataclass(frozen=True)
class Frontier:
    """The open leaves in one step, with the state needed to build histograms and choose splits."""

    rules: TreeParams
    chains: np.ndarray
    depths: np.ndarray
    totals: np.ndarray
    draws: FeatureSampler

    @property
    def cells_per_node(self) -> int:
        return self.rules.n_drawn * self.rules.levels

    def cells(self, assignments: NodeAssignments) -> tuple[np.ndarray, np.ndarray]:
        return assignments.drawn_cells(self.chains, self.draws, self.rules.levels)

    def count(
        self, sample_idx, cells, classes: np.ndarray, weights: np.ndarray
    ) -> Histogram:
        n_cells = len(self.chains) * self.cells_per_node
        return Histogram.count(cells, classes[sample_idx], weights[sample_idx], n_cells)

    def choose(self, histogram: Histogram) -> Splits:
        """Return the best splits of the open leaves. ``histogram`` must cover all their rows."""
        params = self.rules
        return best_splits(
            histogram, self.totals, params.n_drawn, params.levels, params.min_leaf
        )


class ForestBuilder:
    """Grows trees step by step, sampling a separate feature subset for every open leaf.

    If all its sampled features are constant, a leaf resamples in the next step, until it has
    tried every feature.

    Growth ends when no open leaf has more than ``large_rows`` rows. Smaller leaves are split in
    the same steps, which scan their rows anyway, but only until there are ``node_budget`` nodes.
    """

    def __init__(
        self,
        params: TreeParams,
        trees: np.ndarray,
        roots: np.ndarray,
        large_rows: int = 0,
        node_budget: int = 0,
    ):
        self.rules, self.trees = params, trees
        self.large_rows = large_rows
        self._spare_nodes = node_budget
        self._store, self._size = roots.copy(), len(roots)
        self._step = 0
        self._wait_for(self._worth_opening(np.arange(len(roots))))

    @property
    def nodes(self) -> np.ndarray:
        return self._store[: self._size]

    @property
    def is_growing(self) -> bool:
        return self._is_large(self.open).any()

    def finish(
        self, assignments: NodeAssignments, classes: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Grow the trees to completion. ``assignments`` must cover all samples."""
        splitter = splitter_for(assignments, self.rules.randomised)(
            assignments, classes, weights
        )
        while self.is_growing:
            frontier = self.frontier
            splits = splitter.choose(frontier)
            splitter.follow(frontier, splits, self.advance(splits))
        return self.nodes

    def advance(self, splits: Splits) -> np.ndarray:
        """Apply the splits, advance to the next step, and return the nodes that were split."""
        features = self.frontier.draws.features(splits.node, splits.feature)
        split_idx, n_remaining = find_runs(splits.node)
        parents = self.open[splits.node[split_idx]]
        split_nodes = np.empty(len(splits.node), NODE)
        while len(split_idx):
            split_nodes[split_idx] = self._split(
                parents,
                features[split_idx],
                splits.cut[split_idx],
                splits.right[split_idx],
            )
            split_idx = split_idx[n_remaining > 1] + 1
            n_remaining = n_remaining[n_remaining > 1] - 1
            parents = split_nodes["left"][split_idx - 1]

        self._step += 1
        children = np.arange(self._size - 2 * len(split_nodes), self._size)
        unsplit = np.delete(self.open, np.concatenate([splits.node, splits.blocked]))
        unsplit = unsplit[
            self.nodes["step"][unsplit] > self._step - self.rules.cycle_steps
        ]
        self._wait_for(
            np.concatenate([self._later, unsplit, self._worth_opening(children)])
        )
        return split_nodes

    def _split(
        self,
        parents: np.ndarray,
        features: np.ndarray,
        thresholds: np.ndarray,
        right_counts: np.ndarray,
    ) -> np.ndarray:
        children = self._allocate(2 * len(parents))
        nodes = self.nodes
        siblings = nodes[self._size - len(children) :].reshape(len(parents), 2)
        parent_nodes = nodes.take(parents)
        siblings["tree"], siblings["depth"] = (
            parent_nodes["tree"][:, None],
            parent_nodes["depth"][:, None] + 1,
        )
        siblings["step"], siblings["left"] = self._step + 1, NONE
        siblings["chain"] = np.column_stack([parent_nodes["chain"], children[1::2]])
        siblings["path"] = splitmix64(
            parent_nodes["path"][:, None] + np.array([1, 2], np.uint64)
        )
        child_counts = np.hstack([parent_nodes["counts"] - right_counts, right_counts])
        siblings["counts"] = child_counts.reshape(len(parents), 2, N_CLASSES)

        parent_nodes["feature"], parent_nodes["cut"] = features, thresholds
        parent_nodes["left"], parent_nodes["step"] = children[::2], self._step
        nodes.put(parents, parent_nodes)
        return parent_nodes

    def only(self, trees: range) -> ForestBuilder:
        """Return a builder for the trees at these indices, resuming from their current state."""
        subset, nodes = copy(self), self.nodes.copy()
        subset.trees = self.trees[trees]
        nodes["tree"] -= trees.start
        subset._keep(nodes, (nodes["tree"] >= 0) & (nodes["tree"] < len(trees)))
        return subset

    def cut_back(self, large_rows: int) -> None:
        """Prune the splits of nodes with at most ``large_rows`` rows, and stop splitting them."""
        self.large_rows, self._spare_nodes, nodes = large_rows, 0, self.nodes
        inner = np.flatnonzero(nodes["left"] != NONE)
        retained = inner[self._is_large(inner)]
        pruned = inner[~self._is_large(inner)]
        children = nodes["left"][retained, None] + np.arange(2)
        keep_mask = nodes["depth"] == 0
        first_step = np.zeros(len(nodes), np.int32)
        keep_mask[children], first_step[children] = (
            True,
            nodes["step"][retained, None] + 1,
        )
        nodes["left"][pruned], nodes["step"][pruned] = NONE, first_step[pruned]
        nodes["feature"][pruned], nodes["cut"][pruned] = 0, 0
        self._keep(nodes, keep_mask)

    def tighten(self, params: TreeParams, assignments: NodeAssignments) -> None:
        """Raise the minimum leaf size of finished trees, and reopen nodes whose splits violate it.

        A best split that leaves enough rows on both sides is still the best under ``params``.
        """
        nodes = self.nodes.copy()
        left = nodes["left"].copy()
        sizes = nodes["counts"].sum(axis=1)
        is_invalid = left != NONE
        is_invalid[is_invalid] = (
            np.minimum(sizes[left[is_invalid]], sizes[left[is_invalid] + 1])
            < params.min_leaf
        )
        merged_into = np.arange(len(nodes))
        is_pruned = is_invalid.copy()
        for inner in group_inner_nodes(nodes, "depth"):
            inner = inner[is_pruned[inner]]
            for children in (left[inner], left[inner] + 1):
                merged_into[children], is_pruned[children] = merged_into[inner], True
        keep_mask = merged_into == np.arange(len(nodes))
        chain_mapping = np.append(
            (np.cumsum(keep_mask) - 1)[nodes["chain"][merged_into]], NONE
        )
        assignments.chains[:] = chain_mapping[assignments.chains]

        self.rules, self.open = params, np.flatnonzero(is_invalid & keep_mask)
        nodes["left"][self.open], nodes["step"][self.open] = NONE, self._step
        nodes["feature"][self.open], nodes["cut"][self.open] = 0, 0
        self._keep(nodes, keep_mask)

    def _keep(self, nodes: np.ndarray, keep_mask: np.ndarray) -> None:
        new_ids = np.cumsum(keep_mask) - 1
        pending = np.concatenate([self.open, self._later])
        nodes = nodes[keep_mask]
        nodes["chain"] = new_ids[nodes["chain"]]
        nodes["left"] = np.where(nodes["left"] == NONE, NONE, new_ids[nodes["left"]])
        self._store, self._size = nodes, len(nodes)
        self._wait_for(self._worth_opening(new_ids[pending[keep_mask[pending]]]))

    def _worth_opening(self, leaves: np.ndarray) -> np.ndarray:
        is_eligible = self._size < self._spare_nodes or self._is_large(leaves)
        nodes = self.nodes.take(leaves)
        return leaves[
            is_eligible & (nodes["left"] == NONE) & self.rules.may_split(nodes)
        ]

    def _is_large(self, leaves: np.ndarray) -> np.ndarray:
        if not self.large_rows:
            return np.ones(len(leaves), bool)
        return self.nodes["counts"][leaves].sum(axis=1) > self.large_rows

    def _wait_for(self, leaves: np.ndarray) -> None:
        first_step = self.nodes["step"][leaves]
        if len(leaves):
            self._step = max(self._step, int(first_step.min()))
        self.open, self._later = (
            leaves[first_step <= self._step],
            leaves[first_step > self._step],
        )

        params = self.rules
        nodes = self.nodes.take(self.open)
        keys = splitmix64(self.trees[nodes["tree"]] << 32) ^ nodes["path"]
        attempts = self._step - nodes["step"]
        trees = nodes["tree"].astype(np.int64)
        sampler = FeatureSampler.of(
            params.width, params.n_drawn, params.seed, trees, keys, attempts
        )
        totals = np.ascontiguousarray(nodes["counts"].T)
        self.frontier = Frontier(
            params, nodes["chain"].copy(), nodes["depth"].copy(), totals, sampler
        )

    def _allocate(self, n_nodes: int) -> np.ndarray:
        if self._size + n_nodes > len(self._store):
            self._store = np.concatenate(
                [self.nodes, np.zeros(self._size + n_nodes, NODE)]
            )
        self._size += n_nodes
        return np.arange(self._size - n_nodes, self._size)
