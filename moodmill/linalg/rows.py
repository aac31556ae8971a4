"""Dense and sparse row batches with a common interface, read from Arrow without per-row Python."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start .. start + length - 1`` of all spans."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())


@dataclass(frozen=True)
class DenseRows:
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.values)

    @classmethod
    def stack(cls, parts: Sequence[DenseRows]) -> DenseRows:
        return cls(np.concatenate([part.values for part in parts]))

    def take(self, row_indices: np.ndarray) -> DenseRows:
        return DenseRows(self.values[row_indices])

    def to_arrow(self) -> dict[str, pa.Array]:
        return {"values": to_list_array(self.values)}

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the dot product of each vector with each row: (k, width) -> (k, rows)."""
        return vectors @ self.values.T

    def weighted_sums(self, weights: np.ndarray, width: int) -> np.ndarray:
        """Compute a weighted sum of the rows for each weight vector: (k, rows) -> (k, width)."""
        return weights @ self.values


@dataclass(frozen=True)
class SparseRows:
    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @classmethod
    def stack(cls, parts: Sequence[SparseRows]) -> SparseRows:
        return cls(
            lengths_to_offsets(
                np.concatenate([np.diff(part.offsets) for part in parts])
            ),
            np.concatenate([part.indices for part in parts]),
            np.concatenate([part.values for part in parts]),
        )

    def row_of_entry(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = spans(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.indices[entries], self.values[entries]
        )

    def to_arrow(self) -> dict[str, pa.Array]:
        return {
            "indices": pa.ListArray.from_arrays(self.offsets, self.indices),
            "values": pa.ListArray.from_arrays(self.offsets, self.values),
        }

    def transposed(self, width: int) -> SparseRows:
        order = np.argsort(self.indices, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self.indices, minlength=width))
        return SparseRows(offsets, self.row_of_entry()[order], self.values[order])

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Compute the dot product of each vector with each row: (k, width) -> (k, rows)."""
        return self._product(vectors, self.indices, self.row_of_entry(), len(self))

    def weighted_sums(self, weights: np.ndarray, width: int) -> np.ndarray:
        """Compute a weighted sum of the rows for each weight vector: (k, rows) -> (k, width)."""
        return self._product(weights, self.row_of_entry(), self.indices, width)

    def _product(
        self,
        vectors: np.ndarray,
        src_idx: np.ndarray,
        dst_idx: np.ndarray,
        out_size: int,
    ) -> np.ndarray:
        src_idx = src_idx.astype(np.intp, copy=False)
        dst_idx = dst_idx.astype(np.intp, copy=False)
        product = np.empty((len(vectors), out_size))
        for out_row, vector in zip(product, np.ascontiguousarray(vectors)):
            out_row[:] = np.bincount(
                dst_idx, vector.take(src_idx) * self.values, out_size
            )
        return product


Rows = DenseRows | SparseRows


def rows_from_arrow(table: pa.Table | pa.RecordBatch) -> Rows:
    """Read ``values`` from a non-empty Arrow table, as sparse rows if it also has ``indices``."""
    values = pc.list_flatten(table["values"]).to_numpy()
    if "indices" not in table.column_names:
        return DenseRows(values.reshape(len(table), len(values) // len(table)))
    lengths = pc.list_value_length(table["values"]).to_numpy()
    return SparseRows(
        lengths_to_offsets(lengths),
        pc.list_flatten(table["indices"]).to_numpy(),
        values,
    )
