import math
import tracemalloc

import numpy as np
import pytest

from moodmill.linalg.rows import DenseRows
from moodmill.models.trees import grove
from moodmill.models.trees.grove import ForestBuilder, TreeParams
from moodmill.models.trees.nodes import NONE, NodeAssignments, to_columnar, make_roots
from moodmill.models.trees.splitters import Splitter
from tests.helpers import clusters


def _codes(n_rows: int, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    points, classes = clusters(n_rows, n_features)
    return np.clip(4 * points + 16, 0, 31).astype(np.uint8), classes.astype(np.int8)


def _grow_trees(
    binned_features: np.ndarray, classes: np.ndarray, params: TreeParams
) -> np.ndarray:
    tree_ids = np.arange(3 if params.randomised else 1)
    weights = params.row_weights(tree_ids, np.arange(len(binned_features)))
    builder = ForestBuilder(
        params, tree_ids, make_roots(tree_ids, weights @ np.eye(3)[classes])
    )
    initial_nodes = np.where(weights > 0, tree_ids[:, None], NONE)
    assignments = NodeAssignments(
        to_columnar(DenseRows(binned_features), params.width),
        initial_nodes,
        2 * initial_nodes.size,
    )
    return builder.finish(assignments, np.tile(classes, len(tree_ids)), weights.ravel())


@pytest.mark.parametrize("randomised", [False, True])
@pytest.mark.parametrize("min_leaf", [1, 5])
def test_batched_and_unbatched_histograms_produce_identical_trees(
    monkeypatch, min_leaf, randomised
):
    (binned_features, classes), params = _codes(12_000, 5), TreeParams(
        5, 32, min_leaf, math.inf, randomised
    )
    actual = _grow_trees(binned_features, classes, params)
    monkeypatch.setattr(grove, "splitter_for", lambda *_: Splitter)
    assert (
        len(actual) > 500
        and actual.tobytes() == _grow_trees(binned_features, classes, params).tobytes()
    )


def test_dense_tree_peak_memory_is_bounded_relative_to_input_size():
    binned_features, classes = _codes(40_000, 100)
    tracemalloc.start()
    try:
        _grow_trees(
            binned_features, classes, TreeParams(100, 32, 1, 6, randomised=False)
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 6 * binned_features.nbytes
