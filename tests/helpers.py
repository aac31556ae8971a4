"""Helpers for converting small matrices to and from Spark DataFrames."""

import numpy as np
from pyspark.sql import DataFrame

from moodmill.cluster import create_small_df
from moodmill.config import TEST_FOLD
from moodmill.models.examples import Examples, FeatureKind


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def collect_column(df: DataFrame, column: str) -> np.ndarray:
    return np.array([row[1] for row in sorted(df.select("row_id", column).collect())])


def make_examples(
    spark, matrix, classes, kind: FeatureKind, n_held_out: int = 0
) -> Examples:
    """Build single-fold examples with row indices as ids, holding out the last ``n_held_out``."""
    rows = []
    for i, (features, class_id) in enumerate(zip(np.asarray(matrix, float), classes)):
        cols = (
            np.arange(len(features))
            if kind is FeatureKind.DENSE
            else np.flatnonzero(features)
        )
        held_out = i >= len(classes) - n_held_out
        rows.append(
            (
                TEST_FOLD,
                held_out,
                i,
                int(class_id),
                cols.tolist(),
                features[cols].tolist(),
            )
        )
    base_schema = "fold int, held_out boolean, row_id bigint, class_id int"
    df = create_small_df(
        spark, rows, f"{base_schema}, indices array<int>, values array<double>"
    )
    df = df.drop("indices") if kind is FeatureKind.DENSE else df
    return Examples(df, {TEST_FOLD: np.shape(matrix)[1]}, kind)


def word_counts(
    n_rows: int, width: int, seed: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Generate noisy counts with all-zero rows, an outlier and duplicate rows across classes."""
    rng = np.random.default_rng(seed)
    classes = rng.choice(3, n_rows, p=[0.3, 0.15, 0.55])
    counts = rng.poisson(rng.gamma(0.6, 0.5, (3, width))[classes]).astype(float)
    counts[:6], counts[6:12], counts[12, 0] = 0, counts[6], 400
    return counts, classes


def clusters(n_rows: int, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate overlapping dense clusters with a constant feature and some duplicate rows."""
    rng = np.random.default_rng(seed)
    classes = rng.choice(3, n_rows, p=[0.3, 0.15, 0.55])
    points = rng.normal(size=(3, width))[classes] + rng.normal(size=(n_rows, width))
    points[: n_rows // 10], points[:, -1] = 0, 2.5
    return points, classes


def l2_normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
