"""Discretise feature values into integer bins, whose boundaries are candidate split thresholds."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from moodmill.linalg.blocks import Block, DistributedBlocks
from moodmill.linalg.rows import DenseRows
from moodmill.models.examples import Examples, FeatureKind

DENSE_LEVELS = 32
WEIGHT_LEVELS = 10
# Dense values are compared with all bin edges in batches that fit in the CPU cache.
_BATCH_VALUES = 1 << 16


@dataclass(frozen=True)
class UniformBins:
    """Bins for sparse values. The bin index is ``ceil(value * scale)``, so 0 stays 0."""

    levels: int
    scale: int

    def encode(self, block: Block) -> Block:
        bin_indices = np.minimum(
            np.ceil(block.features.values * self.scale), self.levels - 1
        )
        compact_indices = bin_indices.astype(np.min_scalar_type(self.levels))
        return block._replace(features=replace(block.features, values=compact_indices))

    def threshold(self, feature: int, bin_threshold: float) -> float:
        """Convert a threshold on bin indices to the equivalent feature value."""
        return bin_threshold if self.scale == 1 else int(bin_threshold) / self.scale


@dataclass(frozen=True)
class QuantileBins:
    """Bins for dense values. The bin index counts the feature's ``edges`` below the value."""

    edges: np.ndarray
    levels: int = DENSE_LEVELS

    def encode(self, block: Block) -> Block:
        values = block.features.values
        edges_by_bin = np.ascontiguousarray(self.edges.T)
        bin_indices = np.full(values.shape, len(edges_by_bin), np.uint8)
        n_batches = 1 + values.size // _BATCH_VALUES
        for batch_values, batch_bins in zip(
            np.array_split(values, n_batches), np.array_split(bin_indices, n_batches)
        ):
            for edges in edges_by_bin:
                batch_bins -= (batch_values <= edges).view(np.uint8)
        return block._replace(features=DenseRows(bin_indices))

    def threshold(self, feature: int, bin_threshold: float) -> float:
        """Convert a threshold on bin indices to the equivalent feature value."""
        return float(self.edges[feature, int(bin_threshold)])


Bins = UniformBins | QuantileBins


def fit_bins(examples: Examples, blocks: DistributedBlocks) -> dict[int, Bins]:
    """Fit bins for each fold from the ``blocks`` of its training rows.

    Counts are used directly as bin indices, so trees on counts are exact. Dense edges are the
    size-weighted mean of per-block quantiles, which is valid because rows are hash-partitioned.
    """
    if examples.kind is FeatureKind.WEIGHTS:
        return dict.fromkeys(
            examples.class_sizes, UniformBins(WEIGHT_LEVELS + 1, WEIGHT_LEVELS)
        )
    if examples.kind is FeatureKind.COUNTS:
        max_counts = blocks.total(
            lambda block: block.features.values.max(initial=0), max
        )
        return {
            fold: UniformBins(int(count) + 1, 1) for fold, count in max_counts.items()
        }

    weighted_sums = blocks.total(
        lambda block: len(block.row_ids) * _quantiles(block.features.values)
    )
    return {
        fold: QuantileBins(weighted_sums[fold] / examples.class_sizes[fold].sum())
        for fold in weighted_sums
    }


def _quantiles(values: np.ndarray) -> np.ndarray:
    """Compute each feature's bin edges. Sorting first is much faster for this many quantiles."""
    by_feature = np.array(values.T, order="C")
    by_feature.sort()
    probabilities = np.arange(1, DENSE_LEVELS) / DENSE_LEVELS
    return np.quantile(by_feature, probabilities, axis=1, overwrite_input=True).T
