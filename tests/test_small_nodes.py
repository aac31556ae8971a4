import math

import numpy as np
import pytest

from moodmill.linalg.rows import DenseRows
from moodmill.models.trees import grove, splitters
from moodmill.models.trees.grove import ForestBuilder, TreeParams
from moodmill.models.trees.nodes import NONE, NodeAssignments, to_columnar, make_roots


def _grow_tree(params: TreeParams, n_rows: int, max_weight: int = 1) -> np.ndarray:
    """Grow one tree on random data that includes duplicate rows with conflicting labels."""
    rng = np.random.default_rng(0)
    tree_ids = np.arange(1)
    bins = rng.integers(0, params.levels, (n_rows, params.width), np.uint8)
    classes = rng.choice(3, n_rows)
    weights = rng.integers(1, max_weight + 1, n_rows)
    bins[:9] = bins[9]
    builder = ForestBuilder(
        params, tree_ids, make_roots(tree_ids, weights @ np.eye(3)[classes])
    )
    assignments = NodeAssignments(
        to_columnar(DenseRows(bins), params.width), np.zeros(n_rows), 2 * n_rows
    )
    return builder.finish(assignments, classes, weights)


@pytest.mark.parametrize("randomised", [False, True])
@pytest.mark.parametrize("levels", [2, 32])
@pytest.mark.parametrize("min_leaf, heaviest", [(1, 1), (3, 1), (1, 15), (20, 15)])
def test_small_node_splits_match_histogram_splits(
    monkeypatch, min_leaf, heaviest, levels, randomised
):
    params = TreeParams(30, levels, min_leaf, math.inf, randomised)
    actual = _grow_tree(params, 5000, heaviest)
    monkeypatch.setattr(grove, "splitter_for", lambda *_: splitters.Splitter)
    assert (
        len(actual) > 1000
        and actual.tobytes() == _grow_tree(params, 5000, heaviest).tobytes()
    )


def test_most_nodes_of_fully_grown_tree_split_without_histogram(monkeypatch):
    histogram_node_counts = []
    original_best_splits = splitters.best_splits_of_table

    def spy_best_splits(histogram: np.ndarray, totals: np.ndarray, min_side: int):
        histogram_node_counts.append(totals.shape[1])
        return original_best_splits(histogram, totals, min_side)

    monkeypatch.setattr(splitters, "best_splits_of_table", spy_best_splits)
    nodes = _grow_tree(TreeParams(100, 32, 1, math.inf, randomised=True), 20_000)
    assert sum(histogram_node_counts) < np.count_nonzero(nodes["left"] != NONE) / 2
