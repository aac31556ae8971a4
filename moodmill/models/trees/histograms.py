"""Class histograms that can be merged across tasks, and Gini split selection based on them."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from moodmill.config import N_CLASSES
from moodmill.functions.draws import MAX_BOOTSTRAP_WEIGHT

# Impurities and weight fractions within this tolerance are treated as equal.
TIE_TOLERANCE = 1e-12
# Relative tolerance, well above the single-precision rounding error of a purity score.
_ROUNDING_TOLERANCE = 1e-6


class Histogram(NamedTuple):
    """Class weights of the non-empty cells ``(node * n_features + feature) * levels + code``."""

    cells: np.ndarray
    weights: np.ndarray

    @classmethod
    def count(
        cls, cells: np.ndarray, classes: np.ndarray, weights: np.ndarray, n_cells: int
    ) -> Histogram:
        """Sum integer weights by cell and class, in a dense table or, if sparse, by sorting."""
        if n_cells <= cells.size:
            flat_idx = (cells + classes * np.int64(n_cells)).ravel()
            tiled_weights = (
                np.tile(weights.astype(float), len(cells))
                if weights.max() > 1
                else None
            )
            table = np.bincount(flat_idx, tiled_weights, N_CLASSES * n_cells).reshape(
                N_CLASSES, -1
            )
            occupied = np.flatnonzero(table.any(axis=0))
            return cls(occupied, table.take(occupied, axis=1))

        # Pack the class and weight into the six low bits, as sort is faster than argsort.
        packed = (
            cells.astype(np.int32 if n_cells < 1 << 25 else np.int64, copy=False) << 6
        )
        packed |= (classes << 4 | weights).astype(packed.dtype)
        packed = packed.ravel()
        packed.sort()
        sorted_cells = packed >> 6
        starts, lengths = find_runs(sorted_cells)
        flat_idx = np.repeat(np.arange(len(starts)), lengths) + (packed >> 4 & 3) * len(
            starts
        )
        table = np.bincount(
            flat_idx, packed & MAX_BOOTSTRAP_WEIGHT, N_CLASSES * len(starts)
        )
        return cls(sorted_cells[starts], table.reshape(N_CLASSES, len(starts)))

    @classmethod
    def summed(cls, histograms: list[Histogram]) -> Histogram:
        cells = np.concatenate(
            [histogram.cells for histogram in histograms], dtype=np.int64
        )
        weights = np.concatenate(
            [histogram.weights for histogram in histograms], axis=1, dtype=float
        )
        order = np.argsort(cells, kind="stable")
        starts, _ = find_runs(cells[order])
        sums = np.add.reduceat(weights.take(order, axis=1), starts, axis=1)
        return cls(cells[order[starts]], sums)

    def narrowed(self) -> Histogram:
        """Downcast cells and integer weights to the smallest dtypes for transfer to ``summed``."""
        cells = self.cells.astype(
            np.min_scalar_type(-1 - int(self.cells.max(initial=0)))
        )
        max_weight = int(self.weights.max(initial=0))
        return Histogram(cells, self.weights.astype(np.min_scalar_type(max_weight)))


class Splits(NamedTuple):
    """Node splits. Rows of ``node`` go right if their bin code for ``feature`` exceeds ``cut``.

    If a node is repeated, each subsequent split applies to the left child of the previous one.
    ``blocked`` lists the nodes that have a non-constant feature, but no split that meets the
    minimum size on both sides.
    """

    node: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    right: np.ndarray
    blocked: np.ndarray

    @classmethod
    def stack(cls, parts: list[Splits]) -> Splits:
        empty_ids = np.zeros(0, np.int64)
        empty = cls(
            empty_ids, empty_ids, np.zeros(0), np.zeros((0, N_CLASSES)), empty_ids
        )
        return cls(*map(np.concatenate, zip(empty, *parts)))

    def renumbered(self, node_ids: np.ndarray) -> Splits:
        return self._replace(node=node_ids[self.node], blocked=node_ids[self.blocked])

    def in_order(self) -> Splits:
        order = np.argsort(self.node, kind="stable")
        return Splits(*(field[order] for field in self[:-1]), self.blocked)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def union_cells(*cells: np.ndarray) -> np.ndarray:
    sorted_cells = np.sort(np.concatenate(cells))
    return sorted_cells[find_runs(sorted_cells)[0]]


def sums_by_cell(
    columns: np.ndarray, value_arrays: Sequence[np.ndarray], n_cells: int
) -> np.ndarray:
    """Sum each array of per-row values by cell in each column, with shape (columns, arrays, cells).

    Arrays are paired as the real and imaginary parts of complex numbers, so that two are summed
    at about the cost of one.
    """
    pairs = np.zeros(((len(value_arrays) + 1) // 2, columns.shape[1]), complex)
    for i, values in enumerate(value_arrays):
        (pairs.imag if i % 2 else pairs.real)[i // 2] = values
    sums = np.zeros((len(columns), len(pairs), n_cells), complex)
    for column, column_sums in zip(columns, sums):
        cells = column.astype(np.intp)
        for pair_sums, pair in zip(column_sums, pairs):
            np.add.at(pair_sums, cells, pair)
    unpacked = np.stack([sums.real, sums.imag], axis=2)
    return unpacked.reshape(len(columns), 2 * len(pairs), n_cells)[
        :, : len(value_arrays)
    ]


def score_splits(
    histogram: Histogram,
    totals: np.ndarray,
    n_features: int,
    levels: int,
    min_side: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score a candidate split just below each cell.

    Returns the right child's class weights, the left child's size, and the split's purity.
    """
    cells, weights = histogram
    column = cells // levels
    starts, lengths = find_runs(column)
    prefix_sums = np.zeros((N_CLASSES, len(cells) + 1))
    np.cumsum(weights, axis=1, out=prefix_sums[:, 1:])
    right = np.repeat(prefix_sums.take(starts + lengths, axis=1), lengths, axis=1)
    right -= prefix_sums[:, :-1]
    left = np.repeat(totals.take(column[starts] // n_features, axis=1), lengths, axis=1)
    left -= right

    left_size = left.sum(axis=0)
    right_size = right.sum(axis=0)
    purity = np.einsum("ij,ij->j", left, left) / np.maximum(left_size, min_side)
    purity += np.einsum("ij,ij->j", right, right) / np.maximum(right_size, min_side)
    purity *= np.minimum(left_size, right_size) >= min_side
    return right, left_size, purity


def best_splits(
    histogram: Histogram,
    totals: np.ndarray,
    n_features: int,
    levels: int,
    min_side: float,
) -> Splits:
    """Return the split with the lowest weighted Gini impurity for each splittable node.

    ``totals`` holds the nodes' class weights, one row per class. Weight missing from a feature's
    cells is assigned to bin 0. Thresholds lie midway between neighbouring bin codes, and ties are
    broken by the lowest feature and then the lowest threshold.
    """
    cells, weights = histogram
    if not len(cells):
        return Splits.stack([])
    right, left_size, purity = score_splits(
        histogram, totals, n_features, levels, min_side
    )
    column = cells // levels
    node = column // n_features
    node_starts, node_lengths = find_runs(node)

    best_purity = np.maximum.reduceat(purity, node_starts)
    tie_cutoff = np.where(
        best_purity > 0,
        best_purity - TIE_TOLERANCE * totals.sum(axis=0)[node[node_starts]],
        np.inf,
    )
    tied = np.flatnonzero(purity >= np.repeat(tie_cutoff, node_lengths))
    best_idx = tied[find_runs(node[tied])[0]]

    has_lower_bin = (best_idx > 0) & (column[best_idx - 1] == column[best_idx])
    threshold = (
        cells[best_idx] % levels + has_lower_bin * (cells[best_idx - 1] % levels)
    ) / 2
    blocked = node[
        node_starts[
            (best_purity == 0) & (np.maximum.reduceat(left_size, node_starts) > 0)
        ]
    ]
    return Splits(
        node[best_idx],
        column[best_idx] % n_features,
        threshold,
        right[:, best_idx].T,
        blocked,
    )


def weight_type(totals: np.ndarray) -> type:
    """Return the smallest dtype that exactly represents the squares of the integer node sizes."""
    max_size = totals.sum(axis=0).max()
    return (
        np.uint16 if max_size < 256 else np.float32 if max_size < 4096 else np.float64
    )


def best_splits_of_table(
    table: np.ndarray, totals: np.ndarray, min_side: int
) -> Splits:
    """Find splits like :func:`best_splits`, from a dense table of integer weights.

    ``table`` has shape (levels, classes, nodes, features). With few bins, scoring the empty cells
    is cheaper than skipping them.
    """
    left = table.reshape(len(table), N_CLASSES, -1).astype(weight_type(totals))
    for lower, upper in pairwise(left):
        upper += lower
    codes = np.broadcast_to(np.arange(len(table))[:, None], left[:, 0].shape)
    return _best_splits_from_left_counts(codes, left, totals, min_side)


def best_splits_from_samples(
    codes: np.ndarray, weights: np.ndarray, totals: np.ndarray, min_side: int
) -> Splits:
    """Find splits like :func:`best_splits`, with one candidate threshold per sample.

    Intended for nodes with fewer samples than bins. ``codes`` has shape (samples, nodes, features)
    and ``weights`` has shape (samples, classes, nodes).
    """
    count_dtype = np.min_scalar_type(int(totals.max()))
    weights = weights.astype(count_dtype).repeat(codes.shape[2], axis=2)
    codes = codes.reshape(len(codes), -1)
    left = np.zeros_like(weights)
    for sample_codes, sample_weights in zip(codes, weights):
        left += (sample_codes <= codes).view(np.uint8)[:, None] * sample_weights
    return _best_splits_from_left_counts(
        codes, left.astype(weight_type(totals)), totals, min_side
    )


def _best_splits_from_left_counts(
    codes: np.ndarray, left: np.ndarray, totals: np.ndarray, min_side: int
) -> Splits:
    """Select the best splits among the candidate thresholds just above ``codes``.

    ``left`` holds the left-child counts with shape (thresholds, classes, columns), where a column
    is one feature of one node. A single-precision pass shortlists the few columns that could hold
    a node's best split, and only those are scored in double precision.
    """
    sizes = totals.sum(axis=0)
    n_features = left.shape[2] // totals.shape[1]
    right = totals.astype(left.dtype).repeat(n_features, axis=1) - left
    left_size, right_size = (
        side.sum(axis=1, dtype=side.dtype) for side in (left, right)
    )
    smaller_side = np.minimum(left_size, right_size)
    is_valid = (smaller_side >= min_side).astype(left.dtype)
    ratios = [
        (
            np.square(side).sum(axis=1, dtype=side.dtype) * is_valid,
            size + (1 - is_valid),
        )
        for side, size in ((left, left_size), (right, right_size))
    ]
    approx_purity = (
        np.add(*(np.divide(*ratio) for ratio in ratios))
        .max(axis=0)
        .reshape(-1, n_features)
    )
    best_purity = approx_purity.max(axis=1, keepdims=True)
    candidates = np.flatnonzero(approx_purity > best_purity * (1 - _ROUNDING_TOLERANCE))

    ratios = [[term.take(candidates, axis=1) for term in ratio] for ratio in ratios]
    purity = np.add(*(np.divide(*ratio, dtype=float) for ratio in ratios))
    column_purity, (starts, lengths) = purity.max(axis=0), find_runs(
        candidates // n_features
    )
    node = candidates[starts] // n_features
    tie_cutoff = (
        np.maximum.reduceat(column_purity, starts) - TIE_TOLERANCE * sizes[node]
    )
    tied = np.flatnonzero(column_purity >= tie_cutoff.repeat(lengths))
    best_idx = tied[np.searchsorted(tied, starts)]
    column = candidates[best_idx]

    codes, left_size, split_idx = (
        codes[:, column],
        left_size[:, column],
        np.arange(len(node)),
    )
    last_left = np.where(purity[:, best_idx] >= tie_cutoff, codes, np.inf).argmin(
        axis=0
    )
    next_code = np.where(
        left_size > left_size[last_left, split_idx], codes, np.inf
    ).min(axis=0)
    threshold = (codes[last_left, split_idx] + next_code) / 2
    right_weights = right[last_left, :, column]
    has_varying_feature = smaller_side.max(axis=0).reshape(-1, n_features).any(axis=1)
    blocked = np.flatnonzero(has_varying_feature & (best_purity[:, 0] == 0))
    return Splits(
        node, column % n_features, threshold, right_weights.astype(float), blocked
    )
