"""Find consecutive splits by histogram subtraction, for decision trees on sparse features.

A split on a sparse feature sends a few rows right and leaves a nearly identical node on the left,
and this repeats thousands of times. Subtracting those rows from the node's histogram gives the next
split without recomputing it. The splits are identical to those from recomputing every time, because
a chain stops at the first split whose right-child rows are not all available locally.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np

from moodmill.linalg.rows import SparseRows, lengths_to_offsets
from moodmill.models.trees.grove import Frontier, ForestBuilder, TreeParams
from moodmill.models.trees.histograms import (
    Histogram,
    Splits,
    best_splits,
    score_splits,
    find_runs,
)
from moodmill.models.trees.nodes import NodeAssignments

EMPTY_ROWS = SparseRows(
    np.zeros(1, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int8)
)

# Below this node size, computing histograms in bulk is faster than growing a split chain per node.
_CHAIN_SPLIT_ROWS = 256


def rows_by_node(
    frontier: Frontier, member: np.ndarray, cells: np.ndarray, classes: np.ndarray
) -> Iterator[tuple[int, SparseRows]]:
    """Yield each node and its rows, with node-local cells as indices and classes as values."""
    starts, lengths = find_runs(member)
    node, local_cells = np.divmod(cells, frontier.cells_per_node)
    local_cells = local_cells.astype(np.min_scalar_type(-frontier.cells_per_node))
    rows = SparseRows(lengths_to_offsets(lengths), local_cells, classes[member])
    node = node[starts]
    order = np.argsort(node, kind="stable")
    for start, length in zip(*find_runs(node[order])):
        yield int(node[order[start]]), rows.take(order[start : start + length])


def grow_split_chain(
    frontier: Frontier,
    node: int,
    histogram: Histogram,
    rows: SparseRows,
    small_node_rows: int,
    lookahead_rows: int = 0,
) -> tuple[Splits, np.ndarray]:
    """Split ``node``, then each successive left child with more than ``small_node_rows`` rows.

    ``histogram`` covers all rows of the node, while ``rows`` may be any subset. Returns the splits
    and the lookahead cells: those likely to be split off next, with at most ``lookahead_rows`` rows.
    """
    params = frontier.rules
    totals = frontier.totals[:, [node]]
    cells = histogram.cells - node * np.int64(frontier.cells_per_node)
    weights = histogram.weights.astype(float)
    by_row = replace(rows, indices=np.searchsorted(cells, rows.indices))
    by_cell = by_row.transposed(len(cells))
    is_active = np.ones(len(rows), bool)
    splits = []
    while True:
        nonempty = np.flatnonzero(weights.any(axis=0))
        remaining_hist = Histogram(cells[nonempty], weights.take(nonempty, axis=1))
        split = best_splits(
            remaining_hist, totals, params.width, params.levels, params.min_leaf
        )
        if not len(split.node):
            return Splits.stack(splits), cells[:0]
        splits.append(split._replace(node=split.node + node))
        left = totals - split.right.T
        depth = frontier.depths[node] + len(splits)
        if left.sum() <= max(small_node_rows, left.max()) or depth >= params.max_depth:
            return Splits.stack(splits), cells[:0]

        right_bounds = split.feature[0] * params.levels + np.array(
            [int(split.cut[0]) + 1, params.levels]
        )
        right_idx = by_cell.indices[
            slice(*by_cell.offsets[np.searchsorted(cells, right_bounds)])
        ]
        right_idx = right_idx[is_active[right_idx]]
        if len(right_idx) < split.right.sum():
            return Splits.stack(splits), _get_lookahead_cells(
                params, remaining_hist, totals, lookahead_rows
            )
        right_rows, totals, is_active[right_idx] = by_row.take(right_idx), left, False
        np.subtract.at(weights, (right_rows.values, right_rows.indices), 1.0)


def _get_lookahead_cells(
    params: TreeParams, histogram: Histogram, totals: np.ndarray, max_rows: int
) -> np.ndarray:
    """Return the right-child cells of the next-best splits, with a margin for threshold changes."""
    right, _, purity = score_splits(
        histogram, totals, params.width, params.levels, params.min_leaf
    )
    feature = histogram.cells // params.levels
    sizes = right.sum(axis=0)
    starts, lengths = find_runs(feature)
    best = np.lexsort((-purity, feature))[starts]
    within_margin = sizes <= 2 * np.repeat(sizes[best], lengths)
    ranked = np.argsort(-purity[best], kind="stable")[1:]
    within_limit = np.zeros(len(starts), bool)
    within_limit[ranked] = (
        np.cumsum(np.maximum.reduceat(sizes * within_margin, starts)[ranked])
        <= max_rows
    )
    return histogram.cells[within_margin & np.repeat(within_limit, lengths)]


def split_large_leaves(
    builder: ForestBuilder, assignments: NodeAssignments, classes: np.ndarray
) -> None:
    """Split until the frontier has only small leaves. ``assignments`` must cover all members."""
    while (is_large := builder.frontier.totals.sum(axis=0) > _CHAIN_SPLIT_ROWS).any():
        frontier = builder.frontier
        member, cells = frontier.cells(assignments)
        hist_cells, weights = frontier.count(
            member, cells, classes, np.ones_like(classes)
        )
        node_ids = hist_cells // frontier.cells_per_node
        in_small_node = ~is_large[node_ids]
        splits = [
            frontier.choose(
                Histogram(hist_cells[in_small_node], weights[:, in_small_node])
            )
        ]
        in_large_node = is_large[cells[0] // frontier.cells_per_node]
        for node, rows in rows_by_node(
            frontier, member[in_large_node], cells[0, in_large_node], classes
        ):
            node_slice = slice(*np.searchsorted(node_ids, [node, node + 1]))
            histogram = Histogram(hist_cells[node_slice], weights[:, node_slice])
            splits.append(
                grow_split_chain(frontier, node, histogram, rows, _CHAIN_SPLIT_ROWS)[0]
            )
        assignments.catch_up(builder.advance(Splits.stack(splits)))
