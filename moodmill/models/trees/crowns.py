"""Grow top trees by splitting large nodes, using histograms aggregated across the cluster."""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import SparkSession

from moodmill.cluster import new_temp_path
from moodmill.config import N_CLASSES
from moodmill.linalg.blocks import Block, DistributedBlocks, freeze_imports
from moodmill.linalg.rows import SparseRows
from moodmill.models.trees.grove import Frontier, ForestBuilder, TreeParams
from moodmill.models.trees.histograms import Histogram, Splits, find_runs
from moodmill.models.trees.nodes import NONE, NodeAssignments, make_roots
from moodmill.models.trees.peeling import EMPTY_ROWS, grow_split_chain, rows_by_node
from moodmill.sources.files import SharedPath

# Maximum number of nodes held at one time, at 64 bytes each. They are broadcast once, when grown.
MAX_CROWN_NODES = 4_000_000

# Refresh interval for the cached row assignments; between refreshes, tasks replay the new splits.
_REFRESH_EVERY = 16
_SPLITS_PER_REFRESH = 4096
_REFRESHES_PER_CHECKPOINT = 8
_MAX_LINEAGE_LENGTH = 32
_SPARE_NODES = 1_000_000
# A sparse forest would otherwise shuffle whole rows to leaf partitions once per tree, only to read
# a few terms of each.
_SPARSE_FOREST_SPARES = 3
_SHALLOW_DEPTH = 10
_CELLS_PER_REDUCER = 1 << 18
_CELLS_PER_TASK = 1 << 23
_FAN_IN = 256
# A task growing a large node's split chain receives at most this multiple of a small node's rows.
_LOOKAHEAD_NODES = 4


class TreeGroup(NamedTuple):
    """A group of trees from one fold that share the same training parameters."""

    fold: int
    rules: TreeParams
    trees: np.ndarray
    is_sparse: bool

    @property
    def peels(self) -> bool:
        return self.is_sparse and not self.rules.randomised


class _RowAssignments(NamedTuple):
    """Node assignments and sample weights of a block's rows, for each tree in a group."""

    chains: np.ndarray
    weights: np.ndarray


class _TreeUpdate(NamedTuple):
    """A tree group's splits since the last assignment refresh, its frontier and lookahead cells."""

    splits: np.ndarray
    n_nodes: int
    frontier: Frontier
    leads: np.ndarray
    small_rows: int


class _HistogramAccumulator(NamedTuple):
    """Partial histograms for the same nodes, and the rows needed to grow split chains."""

    histograms: list[Histogram]
    rows: list[SparseRows]

    @property
    def n_cells(self) -> int:
        return sum(len(histogram.cells) for histogram in self.histograms)

    def merged(self, other: _HistogramAccumulator) -> _HistogramAccumulator:
        """Merge lazily: sum only once the rest outgrow the first histogram, the running total."""
        combined = _HistogramAccumulator(
            self.histograms + other.histograms, self.rows + other.rows
        )
        first_size, *pending_sizes = (
            len(histogram.cells) for histogram in combined.histograms
        )
        return combined.summed() if sum(pending_sizes) > 2 * first_size else combined

    def summed(self) -> _HistogramAccumulator:
        return self._replace(histograms=[Histogram.summed(self.histograms).narrowed()])


class TreeBatch(NamedTuple):
    """Tree groups and their nodes, with no splittable leaf of more than ``node_rows`` rows."""

    bundles: list[TreeGroup]
    nodes: list[np.ndarray]
    node_rows: int
    is_last: bool


class _GrowthState(NamedTuple):
    """Tree groups and the builders that hold their partially grown trees."""

    bundles: list[TreeGroup]
    groves: list[ForestBuilder]

    @property
    def n_trees(self) -> int:
        return sum(len(group.trees) for group in self.bundles)

    def trees_between(self, start: int, stop: int) -> _GrowthState:
        subset = _GrowthState([], [])
        for group, builder in zip(self.bundles, self.groves):
            if tree_range := range(max(start, 0), min(stop, len(group.trees))):
                subset.groves.append(builder.only(tree_range))
                subset.bundles.append(group._replace(trees=group.trees[tree_range]))
            start = start - len(group.trees)
            stop = stop - len(group.trees)
        return subset


def grow_top_trees(
    spark: SparkSession,
    blocks: DistributedBlocks,
    bundles: list[TreeGroup],
    node_rows: int,
    expected_nodes: int,
) -> Iterator[TreeBatch]:
    """Grow trees in batches that fit in a broadcast, initially assuming ``expected_nodes`` each.

    A batch that exceeds the limit spills half its trees to shared storage, to be resumed later.
    A single tree that exceeds it defers its smallest nodes to individual tasks. No top tree is
    grown twice, and neither fallback changes the resulting trees.
    """
    batch_size = max(1, MAX_CROWN_NODES // expected_nodes)
    spill_paths = []
    while True:
        if spill_paths:
            state = pickle.loads(spill_paths.pop().read_bytes())
        else:
            batch_groups, bundles = _first_trees(bundles, batch_size)
            state = _GrowthState(
                batch_groups, _init_builders(blocks, batch_groups, node_rows)
            )
        while not _grow_within_broadcast_limit(blocks, *state):
            if state.n_trees == 1:
                _shrink_to_broadcast_limit(state.groves[0])
                continue
            batch_size = state.n_trees // 2
            spill_paths.append(SharedPath(spark, new_temp_path(spark, "paused-trees")))
            spill_paths[-1].create(
                pickle.dumps(state.trees_between(batch_size, state.n_trees))
            )
            state = state.trees_between(0, batch_size)
        leaf_rows = max(
            (builder.large_rows for builder in state.groves), default=node_rows
        )
        is_last = not (bundles or spill_paths)
        yield TreeBatch(
            state.bundles,
            [builder.nodes for builder in state.groves],
            leaf_rows,
            is_last,
        )
        if is_last:
            return


def _shrink_to_broadcast_limit(builder: ForestBuilder) -> None:
    """Drop the splits of small nodes, then double the size threshold until the tree fits."""
    builder.cut_back(builder.large_rows)
    while not _fits_in_broadcast([builder]):
        builder.cut_back(2 * builder.large_rows)


def _first_trees(
    bundles: list[TreeGroup], n_trees: int
) -> tuple[list[TreeGroup], list[TreeGroup]]:
    selected, remaining = [], []
    for group in bundles:
        head, tail = np.split(group.trees, [n_trees])
        n_trees -= len(head)
        for target, trees in ((selected, head), (remaining, tail)):
            if len(trees):
                target.append(group._replace(trees=trees))
    return selected, remaining


def _grow_within_broadcast_limit(
    blocks: DistributedBlocks, bundles: list[TreeGroup], builders: list[ForestBuilder]
) -> bool:
    """Continue growing the trees. Return False if growth stopped at the broadcast limit."""
    assignments, lookahead_cells = blocks.rdd.map(_init_row_assignments), defaultdict(
        dict
    )
    cached_node_counts, persisted, step, lineage_length = (
        [0] * len(builders),
        None,
        0,
        0,
    )
    while active_builders := _get_active_builders(builders):
        updates = blocks.rdd.context.broadcast(
            {
                group_idx: _build_tree_update(
                    builder, cached_node_counts[group_idx], lookahead_cells[group_idx]
                )
                for group_idx, builder in active_builders.items()
            }
        )
        new_assignments = assignments.map(
            partial(_update_row_assignments, bundles, updates)
        )
        n_new_splits = (
            sum(len(builder.nodes) for builder in builders) - sum(cached_node_counts)
        ) // 2
        if (
            should_refresh := step % _REFRESH_EVERY == 0
            or n_new_splits > _SPLITS_PER_REFRESH
        ):
            assignments = new_assignments.persist(StorageLevel.MEMORY_AND_DISK)
            cached_node_counts = [len(builder.nodes) for builder in builders]
            lineage_length += 1
            checkpoint_due = (
                step and step % (_REFRESH_EVERY * _REFRESHES_PER_CHECKPOINT) == 0
            )
            if checkpoint_due or lineage_length == _MAX_LINEAGE_LENGTH:
                assignments.checkpoint()
                lineage_length = 0
        lookahead_cells = _run_split_step(
            new_assignments, bundles, updates, active_builders
        )
        # Keep the broadcast of a refresh: it is needed to recompute a lost executor's assignments.
        if not should_refresh:
            updates.destroy()
        elif persisted:
            persisted.unpersist()
        persisted, step = assignments, step + 1
    if persisted:
        persisted.unpersist()
    return _fits_in_broadcast(builders)


def _init_builders(
    blocks: DistributedBlocks, bundles: list[TreeGroup], node_rows: int
) -> list[ForestBuilder]:
    def compute_root_counts(block: Block) -> np.ndarray | None:
        fold_groups = [group for group in bundles if group.fold == block.fold]
        weights = [
            params.row_weights(trees, block.row_ids)
            for _, params, trees, _ in fold_groups
        ]
        return (
            np.vstack(weights) @ np.eye(N_CLASSES)[block.classes] if weights else None
        )

    root_counts = {
        fold: iter(counts) for fold, counts in blocks.total(compute_root_counts).items()
    }
    builders = []
    for group in bundles:
        fold, params, trees, _ = group
        roots = make_roots(
            np.arange(len(trees)), [next(root_counts[fold]) for _ in trees]
        )
        builders.append(
            ForestBuilder(
                params, trees, roots, node_rows, _spare_nodes(group, len(bundles))
            )
        )
    return builders


def _spare_nodes(bundle: TreeGroup, n_groups: int) -> int:
    """Return the top-tree budget for small-node splits, which only help if they avoid a shuffle."""
    if not bundle.is_sparse or (
        bundle.peels and bundle.rules.max_depth > _SHALLOW_DEPTH
    ):
        return 0
    if bundle.rules.randomised and math.isfinite(bundle.rules.max_depth):
        return _SPARSE_FOREST_SPARES * _SPARE_NODES // n_groups
    return _SPARE_NODES // n_groups


def _fits_in_broadcast(builders: list[ForestBuilder]) -> bool:
    return sum(len(builder.nodes) for builder in builders) <= MAX_CROWN_NODES


def _get_active_builders(builders: list[ForestBuilder]) -> dict[int, ForestBuilder]:
    if not _fits_in_broadcast(builders):
        return {}
    return {
        group_idx: builder
        for group_idx, builder in enumerate(builders)
        if builder.is_growing
    }


def _build_tree_update(
    builder: ForestBuilder, n_known: int, lookahead_cells: dict[int, np.ndarray]
) -> _TreeUpdate:
    nodes = builder.nodes
    frontier = builder.frontier
    cells = [np.zeros(0, np.int64)]
    for node in np.flatnonzero(np.isin(frontier.chains, list(lookahead_cells))):
        cells.append(
            node * frontier.cells_per_node + lookahead_cells[frontier.chains[node]]
        )
    splits = nodes.compress(nodes["left"] >= n_known)
    return _TreeUpdate(
        splits, len(nodes), frontier, np.concatenate(cells), builder.large_rows
    )


def _init_row_assignments(block: Block) -> Block:
    return block._replace(features=(block.features, {}))


def _update_row_assignments(
    bundles: list[TreeGroup], news: Broadcast, block: Block
) -> Block:
    """Route the block's rows through the new splits, from their previous nodes or the roots."""
    (columns, previous), assignments = block.features, {}
    for group_idx, (splits, n_nodes, *_) in news.value.items():
        fold, params, trees, _ = bundles[group_idx]
        if fold != block.fold:
            continue
        if group_idx in previous:
            chains, weights = previous[group_idx]
        else:
            weights = params.row_weights(trees, block.row_ids)
            chains = np.where(weights > 0, np.arange(len(trees))[:, None], NONE)
        node_assignments = NodeAssignments(columns, chains, n_nodes)
        node_assignments.catch_up(splits)
        assignments[group_idx] = _RowAssignments(
            node_assignments.chains.astype(np.min_scalar_type(-n_nodes)), weights
        )
    return block._replace(features=(columns, assignments))


def _compute_partial_histograms(
    bundles: list[TreeGroup], news: Broadcast, block: Block
) -> Iterator[tuple[tuple[int, int], _HistogramAccumulator]]:
    """Yield the block's histograms, split at node boundaries into separately reduced chunks."""
    freeze_imports()
    columns, assignments = block.features
    for group_idx, (chains, weights) in assignments.items():
        _, n_nodes, frontier, lookahead_cells, _ = news.value[group_idx]
        row_indices, row_cells = frontier.cells(
            NodeAssignments(columns, chains, n_nodes)
        )
        classes = np.tile(block.classes, len(weights))
        rows = defaultdict(list)
        if len(lookahead_cells):
            is_lookahead_cell = (
                lookahead_cells[np.searchsorted(lookahead_cells[:-1], row_cells[0])]
                == row_cells[0]
            )
            in_lookahead_row = np.isin(row_indices, row_indices[is_lookahead_cell])
            for node, lookahead_rows in rows_by_node(
                frontier,
                row_indices[in_lookahead_row],
                row_cells[0, in_lookahead_row],
                classes,
            ):
                rows[node].append(lookahead_rows)
        cells, sums = frontier.count(row_indices, row_cells, classes, weights.ravel())
        nodes_per_chunk = math.ceil(_CELLS_PER_REDUCER / frontier.cells_per_node)
        chunk_ids = cells // (
            (1 if bundles[group_idx].peels else nodes_per_chunk)
            * frontier.cells_per_node
        )
        for start, length in zip(*find_runs(chunk_ids)):
            span = slice(start, start + length)
            chunk_id = int(chunk_ids[start])
            yield (group_idx, chunk_id), _HistogramAccumulator(
                [Histogram(cells[span], sums[:, span])], rows[chunk_id]
            )


def _choose_splits(
    bundles: list[TreeGroup],
    news: Broadcast,
    piece: tuple[tuple[int, int], _HistogramAccumulator],
) -> tuple:
    """Return a histogram chunk's key, its best splits and the lookahead cells of its chains."""
    (group_idx, node), acc = piece
    update = news.value[group_idx]
    histogram = Histogram.summed(acc.histograms)
    if not bundles[group_idx].peels:
        return (group_idx, node), update.frontier.choose(histogram), {}
    rows = SparseRows.stack([EMPTY_ROWS, *acc.rows])
    max_rows = _LOOKAHEAD_NODES * update.small_rows
    splits, lookahead_cells = grow_split_chain(
        update.frontier, node, histogram, rows, update.small_rows, max_rows
    )
    return (group_idx, node), splits, {update.frontier.chains[node]: lookahead_cells}


def _run_split_step(
    assignments: RDD,
    bundles: list[TreeGroup],
    news: Broadcast,
    active_builders: dict[int, ForestBuilder],
) -> dict[int, dict]:
    """Advance every active builder by one step.

    Histograms are reduced on the executors; only splits and lookahead cells reach the driver.
    """
    histograms = assignments.flatMap(
        partial(_compute_partial_histograms, bundles, news)
    ).mapPartitions(_preaggregate_histograms)
    if histograms.getNumPartitions() > _FAN_IN:
        salted = histograms.mapPartitionsWithIndex(
            lambda partition_id, records: (
                ((key, partition_id // _FAN_IN), acc) for key, acc in records
            )
        )
        histograms = salted.reduceByKey(_HistogramAccumulator.merged).map(
            lambda pair: (pair[0][0], pair[1].summed())
        )
    best_splits = histograms.reduceByKey(_HistogramAccumulator.merged).map(
        partial(_choose_splits, bundles, news)
    )

    splits_by_group = defaultdict(list)
    lookahead_cells = defaultdict(dict)
    for (group_idx, _), splits, cells_by_chain in sorted(
        best_splits.collect(), key=lambda piece: piece[0]
    ):
        splits_by_group[group_idx].append(splits)
        lookahead_cells[group_idx] |= cells_by_chain
    for group_idx, builder in active_builders.items():
        builder.advance(Splits.stack(splits_by_group[group_idx]))
    return lookahead_cells


def _preaggregate_histograms(
    pieces: Iterator[tuple[tuple, _HistogramAccumulator]],
) -> Iterator[tuple[tuple, _HistogramAccumulator]]:
    """Combine histograms by key on the map side, flushing when the buffer holds too many cells."""
    buffer, n_cells = {}, 0
    for key, acc in pieces:
        if key in buffer:
            n_cells -= buffer[key].n_cells
            acc = buffer[key].merged(acc)
        buffer[key], n_cells = acc, n_cells + acc.n_cells
        if n_cells > _CELLS_PER_TASK:
            yield from zip(buffer, map(_HistogramAccumulator.summed, buffer.values()))
            buffer, n_cells = {}, 0
    yield from zip(buffer, map(_HistogramAccumulator.summed, buffer.values()))
