"""Feature vector datasets for training multiple models at once."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum
from functools import cached_property, reduce
from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from moodmill.cluster import checkpointed
from moodmill.config import N_CLASSES, SEED, TEST_FOLD
from moodmill.linalg.blocks import DistributedBlocks
from moodmill.operators.splits import expand_folds

# Index of the constant feature (always 1) used for class priors and intercepts.
INTERCEPT = -1

# Approximate cost of processing a typical sparse row, measured in dense values.
_SPARSE_ROW_COST = 64


class FeatureKind(Enum):
    """The type of values in a feature vector."""

    COUNTS = "sparse whole numbers"
    WEIGHTS = "sparse numbers above 0 and at most 1"
    DENSE = "numbers of either sign"


class _SharedFoldVectors(NamedTuple):
    """Source vectors with their assigned fold, and the example rows replicated for each fold."""

    vectors: DataFrame
    rows: DataFrame


class Projection(NamedTuple):
    """Source examples, an orthonormal basis, and the example rows projected onto that basis."""

    source: Examples
    directions: Broadcast
    rows: DataFrame


@dataclass(frozen=True)
class Examples:
    """The input rows for several independent fits, usually one per held-out fold.

    ``rows`` has the columns ``fold`` (identifies the fit), ``held_out`` (used for prediction rather
    than training), ``row_id``, ``class_id``, ``values`` and, for sparse features, ``indices``.
    ``widths`` maps each fold to its number of features, and ``seed`` is the training random seed.
    """

    rows: DataFrame
    widths: dict[int, int]
    kind: FeatureKind
    seed: int = SEED
    rotation: _SharedFoldVectors | None = None
    projection: Projection | None = None

    @classmethod
    def in_rotation(
        cls,
        vectors: DataFrame,
        widths: dict[int, int],
        kind: FeatureKind,
        seed: int = SEED,
    ) -> Examples:
        """Build examples from vectors shared by all folds; training shuffles them only once."""
        rows = expand_folds(vectors, list(widths))
        return cls(rows, widths, kind, seed, _SharedFoldVectors(vectors, rows))

    @staticmethod
    def side_by_side(variants: Sequence[Examples]) -> Examples:
        """Union single-fold variants of the same kind as folds 0, 1, ... to fit them together."""
        rows = [
            variant.rows.withColumn("fold", lit(i))
            for i, variant in enumerate(variants)
        ]
        widths = {i: variant.width for i, variant in enumerate(variants)}
        return replace(
            variants[0], rows=reduce(DataFrame.unionByName, rows), widths=widths
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def is_dense(self) -> bool:
        return self.kind is FeatureKind.DENSE

    @property
    def shares_vectors(self) -> bool:
        """Whether ``rows`` is still the DataFrame created by ``in_rotation``."""
        return self.rotation is not None and self.rotation.rows is self.rows

    @property
    def is_projected(self) -> bool:
        """Whether ``rows`` is still the DataFrame stored in ``projection``."""
        return self.projection is not None and self.projection.rows is self.rows

    @property
    def width(self) -> int:
        return max(self.widths.values())

    @property
    def fitting(self) -> DataFrame:
        return self.rows.filter("NOT held_out")

    @property
    def held_out(self) -> DataFrame:
        return self.rows.filter("held_out")

    @cached_property
    def class_sizes(self) -> dict[int, np.ndarray]:
        """Training row counts per class, for each fold that has training rows."""
        if self.is_projected:
            return self.projection.source.class_sizes
        sizes = {}
        for fold, class_id, size in sorted(
            self.fitting.groupBy("fold", "class_id").count().collect()
        ):
            sizes.setdefault(fold, np.zeros(N_CLASSES, np.int64))[class_id] = size
        return sizes

    def n_fitting(self, fold: int) -> int:
        return int(np.sum(self.class_sizes.get(fold, 0)))

    def checkpointed(self) -> Examples:
        return replace(self, rows=checkpointed(self.rows))

    def only(self, *folds: int) -> Examples:
        widths = {fold: self.widths[fold] for fold in folds}
        if self.shares_vectors:
            return self.in_rotation(self.rotation.vectors, widths, self.kind, self.seed)
        return replace(
            self, rows=self.rows.filter(col("fold").isin(*folds)), widths=widths
        )

    @cached_property
    def fitting_blocks(self) -> DistributedBlocks:
        """The training rows, shuffled into blocks once and reused by all estimators."""
        return self.blocks()

    def blocks(
        self, rows: DataFrame | None = None, work_per_value: int = 1
    ) -> DistributedBlocks:
        """Convert rows (default: training rows) to NumPy blocks; heavier work gets more tasks."""
        max_fold_rows = max(map(self.n_fitting, self.widths))
        row_cost = self.width if self.is_dense else _SPARSE_ROW_COST
        layout_args = list(self.widths), max_fold_rows, row_cost * work_per_value
        if rows is None and self.shares_vectors and len(self.widths) > 1:
            return DistributedBlocks.shared(
                self.rotation.vectors.filter(f"fold != {TEST_FOLD}"), *layout_args
            )
        return DistributedBlocks.of(
            self.fitting if rows is None else rows, *layout_args
        )

    def entries(self, rows: DataFrame, *keep_cols: str) -> DataFrame:
        """Explode ``rows`` to one row per stored ``feature`` and ``value``, plus the intercept."""
        values = "array_prepend(values, 1D)"
        if self.is_dense:
            exploded = rows.selectExpr(
                *keep_cols, f"posexplode({values}) AS (place, value)"
            )
            return exploded.selectExpr(
                *keep_cols, f"place + {INTERCEPT} AS feature", "value"
            )
        pairs = f"arrays_zip(array_prepend(indices, {INTERCEPT}), {values})"
        return rows.selectExpr(*keep_cols, f"inline({pairs}) AS (feature, value)")
