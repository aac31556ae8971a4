"""Sparse rows in sliced ELLPACK format, for repeated multiplication by a few vectors at a time."""

from __future__ import annotations

import math

import numpy as np

from moodmill.linalg.rows import SparseRows

# Rows are padded to the next power of this value to limit the number of distinct lengths.
_LENGTH_STEP = 1.15
_SLAB_ENTRIES = 1 << 14


class _Slabs:
    """Rows of similar length padded into rectangular slices, with one batched matmul per slice."""

    def __init__(self, rows: SparseRows):
        lengths = np.diff(rows.offsets)
        self.n_lines = len(rows)
        self.slabs = []
        exponents = np.ceil(np.log(np.maximum(lengths, 1)) / math.log(_LENGTH_STEP))
        padded_lengths = np.maximum(
            (_LENGTH_STEP**exponents).astype(int), lengths
        ) * (lengths > 0)
        indices = rows.indices.astype(np.min_scalar_type(rows.indices.max(initial=0)))
        for length in np.unique(padded_lengths[padded_lengths > 0]):
            bucket_rows = np.flatnonzero(padded_lengths == length)
            n_slabs = min(
                math.ceil(len(bucket_rows) * length / _SLAB_ENTRIES), len(bucket_rows)
            )
            for row_indices in np.array_split(bucket_rows.astype(np.int32), n_slabs):
                valid_mask = np.arange(length) < lengths[row_indices, None]
                entries = (
                    rows.offsets[row_indices, None] + np.arange(length)
                ) * valid_mask
                values = (rows.values[entries] * valid_mask).astype(np.float32)
                self.slabs.append((row_indices, indices[entries], values[:, None]))

    def times(self, vectors: np.ndarray, power: int = 1) -> np.ndarray:
        vectors_t = np.ascontiguousarray(vectors.T, np.float32)
        product = np.zeros((self.n_lines, len(vectors)), np.float32)
        for row_indices, indices, values in self.slabs:
            product[row_indices] = (values**power @ vectors_t.take(indices, axis=0))[
                :, 0
            ]
        return np.ascontiguousarray(product.T, float)


class SlabRows:
    """Both ``SparseRows`` matrix products in float32, reading each entry once per product."""

    def __init__(self, rows: SparseRows, width: int):
        self._by_row = _Slabs(rows)
        self._by_feature = _Slabs(rows.transposed(width))

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the dot product of each vector with each row: (k, width) -> (k, rows)."""
        return self._by_row.times(vectors)

    def weighted_sums(
        self, weights: np.ndarray, width: int, power: int = 1
    ) -> np.ndarray:
        """Compute weighted sums of the rows raised to ``power``: (k, rows) -> (k, width)."""
        return self._by_feature.times(weights, power)
