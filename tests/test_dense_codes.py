import numpy as np

from moodmill.linalg.blocks import Block
from moodmill.linalg.rows import DenseRows
from moodmill.models.trees import bins
from tests.helpers import clusters

POINTS, CLASSES = clusters(500, 6)
BIN_EDGES = np.quantile(POINTS, np.arange(1, 32) / 32, axis=0).T


def _make_block(points: np.ndarray) -> Block:
    return Block(0, np.arange(len(points)), CLASSES, DenseRows(points))


def test_bin_edges_match_quantiles_without_mutating_input():
    points = np.asfortranarray(POINTS)
    np.testing.assert_array_equal(bins._quantiles(points), BIN_EDGES)
    np.testing.assert_array_equal(points, POINTS)


def test_bin_indices_match_searchsorted(monkeypatch):
    points = POINTS.copy()
    points[:31], points[31], points[32], points[33] = (
        BIN_EDGES.T,
        np.nan,
        np.inf,
        -np.inf,
    )
    expected = np.transpose([*map(np.searchsorted, BIN_EDGES, points.T)])
    monkeypatch.setattr(bins, "_BATCH_VALUES", 100)
    actual = bins.QuantileBins(BIN_EDGES).encode(_make_block(points)).features.values
    np.testing.assert_array_equal(actual, expected)
