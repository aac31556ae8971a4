"""Strategies for finding and applying splits in a task that holds all rows of a set of nodes.

All strategies produce the same splits. They differ in how much data they read and in what order.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import TYPE_CHECKING

import numpy as np

from moodmill.config import N_CLASSES
from moodmill.linalg.rows import spans
from moodmill.models.trees.histograms import (
    Splits,
    best_splits_from_samples,
    best_splits_of_table,
    weight_type,
)
from moodmill.models.trees.nodes import (
    DenseColumns,
    NodeAssignments,
    sort_by_slot,
    batch_groups,
)
from moodmill.models.trees.postings import Postings

if TYPE_CHECKING:
    from moodmill.models.trees.grove import Frontier

# Histograms of small dense nodes are built in batches that fit in the CPU cache.
_BATCH_CODES = 1 << 17
# A dense node with more samples than this is processed on its own, one feature at a time.
_LARGE_NODE_SAMPLES = 2048
# A dense node with at most this many samples is scored from its bin codes, without a histogram.
_SMALL_NODE_SAMPLES = 16
# Bucket boundaries for batching nodes by sample count.
_SIZE_BUCKETS = (2, 4, 8, _SMALL_NODE_SAMPLES, 128, _LARGE_NODE_SAMPLES)
# A size bucket with fewer bin codes than this in total is merged into the next bucket.
_MIN_BATCH_CODES = 1 << 10
_CACHE_LINE = 64
# Fetching a cache line takes about as long as copying this many bin codes.
_CODES_PER_FETCH = 16


class Splitter:
    """Builds histograms for all frontier nodes at once, reusing the cells to reassign samples."""

    def __init__(
        self, assignments: NodeAssignments, classes: np.ndarray, weights: np.ndarray
    ):
        self.walk = assignments
        self.classes = classes
        self.weights = weights

    def choose(self, frontier: Frontier) -> Splits:
        self._found = self._cells(frontier)
        return frontier.choose(frontier.count(*self._found, self.classes, self.weights))

    def follow(
        self, frontier: Frontier, splits: Splits, split_nodes: np.ndarray
    ) -> None:
        """Reassign samples using the ``splits`` just chosen, recorded as ``split_nodes``."""
        (samples, cells), rules = self._found, frontier.rules
        first_cell = (splits.node * rules.n_drawn + splits.feature) * rules.levels
        lower, upper, right_child = np.zeros((3, len(frontier.chains)), cells.dtype)
        lower[splits.node] = first_cell + splits.cut
        upper[splits.node] = first_cell + rules.levels
        right_child[splits.node] = split_nodes["left"] + 1

        node = cells[0] // frontier.cells_per_node
        exceeds_threshold = (cells > lower.take(node)) & (cells < upper.take(node))
        right_idx = np.flatnonzero(exceeds_threshold.any(axis=0))
        self._move(samples[right_idx], right_child[node[right_idx]])

    def _cells(self, frontier: Frontier) -> tuple[np.ndarray, np.ndarray]:
        return frontier.cells(self.walk)

    def _move(self, samples: np.ndarray, chains: np.ndarray) -> None:
        self.walk.chains[samples] = chains


class IndexedSplitter(Splitter):
    """Splitter for sparse rows, where each node samples only a few of the features."""

    def __init__(
        self, assignments: NodeAssignments, classes: np.ndarray, weights: np.ndarray
    ):
        super().__init__(assignments, classes, weights)
        self._postings = Postings(assignments)

    def _cells(self, frontier: Frontier) -> tuple[np.ndarray, np.ndarray]:
        sizes = frontier.totals.sum(axis=0)
        levels = frontier.rules.levels
        return self._postings.drawn_cells(
            frontier.chains, sizes, frontier.draws, levels
        )

    def _move(self, samples: np.ndarray, chains: np.ndarray) -> None:
        super()._move(samples, chains)
        self._postings.note_moves(samples)


class BatchedSplitter(Splitter):
    """Splitter for dense rows. Processes nodes in small batches, with bin codes grouped by node."""

    def __init__(
        self, assignments: NodeAssignments, classes: np.ndarray, weights: np.ndarray
    ):
        super().__init__(assignments, classes, weights)
        self._codes = assignments.columns.by_feature
        self._n_fetches = 0
        self._place = np.arange(len(classes)) % self._codes.shape[1]
        self._found = (np.zeros(0, np.int64),) * 3

    def choose(self, frontier: Frontier) -> Splits:
        rules, batch_splits = frontier.rules, []
        samples, slots, offsets = sort_by_slot(*self._members(frontier))
        positions = self._places(samples, offsets, rules.n_drawn)
        sizes = np.diff(offsets)
        self._found = samples, positions, slots
        classes = self.classes.take(samples)
        weights = self.weights.take(samples)
        for batch in _batches_by_size(sizes, rules.n_drawn, rules.levels):
            features = frontier.draws.features(batch)
            totals = frontier.totals[:, batch]
            starts = offsets.take(batch)
            lengths = sizes.take(batch)
            if lengths.max() <= _SMALL_NODE_SAMPLES:
                # Pad smaller nodes by repeating their last sample with zero weight.
                ranks = np.arange(lengths.max())[:, None]
                idx = starts + np.minimum(ranks, lengths - 1)
                inputs = positions[idx], classes[idx], weights[idx] * (ranks < lengths)
                gathered = self._list_few(features, *inputs)
                splits = best_splits_from_samples(*gathered, totals, rules.min_leaf)
            else:
                idx = spans(starts, lengths)
                inputs = (
                    positions[idx],
                    classes[idx],
                    weights[idx].astype(weight_type(totals)),
                )
                if lengths[0] > _LARGE_NODE_SAMPLES:
                    histogram = self._count_one(features[0], *inputs, rules.levels)
                else:
                    histogram = self._count_many(
                        features, lengths, *inputs, rules.levels
                    )
                splits = best_splits_of_table(histogram, totals, rules.min_leaf)
            batch_splits.append(splits.renumbered(batch))
        return Splits.stack(batch_splits).in_order()

    def follow(
        self, frontier: Frontier, splits: Splits, split_nodes: np.ndarray
    ) -> None:
        samples, positions, slots = self._found
        feature, right_child = np.zeros((2, len(frontier.chains)), np.int64)
        threshold = np.full(len(frontier.chains), np.inf)
        feature[splits.node], threshold[splits.node] = (
            split_nodes["feature"],
            split_nodes["cut"],
        )
        right_child[splits.node] = split_nodes["left"] + 1
        codes = self._codes.take(
            (feature * self._codes.shape[1]).take(slots) + positions
        )
        right_idx = np.flatnonzero(codes > threshold.take(slots))
        self._move(samples.take(right_idx), right_child.take(slots.take(right_idx)))

    def _members(self, frontier: Frontier) -> tuple[np.ndarray, np.ndarray]:
        """Find the frontier's samples among the previous step's, or rescan if a leaf just opened."""
        samples, slots = self.walk.members_on(frontier.chains, self._found[0])
        if np.bincount(slots, minlength=len(frontier.chains)).all():
            return samples, slots
        return self.walk.members_on(frontier.chains)

    def _places(
        self, samples: np.ndarray, offsets: np.ndarray, n_drawn: int
    ) -> np.ndarray:
        """Locate the samples' bin codes, compacting them once cache misses outweigh the copy."""
        positions = self._place.take(samples)
        starts = offsets[:-1]
        extents = np.maximum.reduceat(positions, starts) - np.minimum.reduceat(
            positions, starts
        )
        self._n_fetches += (
            n_drawn * np.minimum(np.diff(offsets), extents // _CACHE_LINE).sum()
        )
        if self._n_fetches * _CODES_PER_FETCH <= len(samples) * len(self._codes):
            return positions
        self._codes, self._n_fetches = self._codes.take(positions, axis=1), 0
        self._place[samples] = positions = np.arange(len(samples))
        return positions

    def _list_few(
        self, features, positions, classes, weights
    ) -> tuple[np.ndarray, np.ndarray]:
        codes = self._codes.take(
            features * np.int64(self._codes.shape[1]) + positions[:, :, None]
        )
        return codes, weights[:, None] * (
            classes[:, None] == np.arange(N_CLASSES)[:, None]
        )

    def _count_one(
        self, features, positions, classes, weights, levels: int
    ) -> np.ndarray:
        class_offsets = classes * np.int64(levels)
        weights = weights.astype(float, copy=False)
        histogram = np.empty((len(features), N_CLASSES * levels))
        for row, feature in zip(histogram, features.tolist()):
            cells = class_offsets + self._codes[feature].take(positions)
            row[:] = np.bincount(cells, weights, len(row))
        return np.ascontiguousarray(histogram.reshape(-1, 1, N_CLASSES, levels).T)

    def _count_many(
        self, features, sizes, positions, classes, weights, levels: int
    ) -> np.ndarray:
        n_nodes, n_drawn = features.shape
        cells = (features.T * np.int64(self._codes.shape[1])).repeat(sizes, axis=1)
        cells += positions
        cells = self._codes.take(cells) * np.int32(N_CLASSES * features.size)
        row_idx = classes * np.int32(n_nodes) + np.arange(
            n_nodes, dtype=np.int32
        ).repeat(sizes)
        cells += row_idx * n_drawn
        cells += np.arange(n_drawn, dtype=np.int32)[:, None]
        histogram = np.zeros(levels * N_CLASSES * features.size, weights.dtype)
        np.add.at(histogram, cells.ravel().astype(np.intp), np.tile(weights, n_drawn))
        return histogram.reshape(levels, N_CLASSES, n_nodes, n_drawn)


def _batches_by_size(
    sizes: np.ndarray, n_drawn: int, levels: int
) -> Iterator[np.ndarray]:
    """Yield batches of indices of similarly sized nodes. Each large node gets its own batch."""
    lower = 0
    for upper in _SIZE_BUCKETS:
        nodes = np.flatnonzero((sizes > lower) & (sizes <= upper))
        n_codes = sizes.take(nodes) * n_drawn
        if n_codes.sum() >= (_MIN_BATCH_CODES if upper < _LARGE_NODE_SAMPLES else 1):
            costs = n_codes + levels * n_drawn * (upper > _SMALL_NODE_SAMPLES)
            yield from (nodes[batch] for batch in batch_groups(costs, _BATCH_CODES))
            lower = upper
    yield from np.flatnonzero(sizes > _LARGE_NODE_SAMPLES)[:, None]


def splitter_for(
    assignments: NodeAssignments, subsample_features: bool
) -> type[Splitter]:
    if isinstance(assignments.columns, DenseColumns):
        return BatchedSplitter
    return (
        IndexedSplitter
        if subsample_features and assignments.columns.postings is not None
        else Splitter
    )
