import math
from dataclasses import replace

import numpy as np
import pytest

from moodmill.linalg.rows import DenseRows, SparseRows, lengths_to_offsets, spans
from moodmill.models.trees import nodes, postings
from moodmill.models.trees.grove import ForestBuilder, TreeParams
from moodmill.models.trees.nodes import NONE, NodeAssignments, to_columnar, make_roots

N_ROWS, WIDTH, TREES = 6000, 2500, np.arange(2)


def _make_sparse_counts() -> tuple[np.ndarray, np.ndarray]:
    """Generate counts with empty rows, duplicate rows with different labels, and one very frequent term."""
    rng = np.random.default_rng(0)
    shape = (N_ROWS, WIDTH)
    codes = rng.integers(1, 4, shape) * (rng.random(shape) < 4 / WIDTH)
    codes[::2, 0] = 1
    codes[:40], codes[40:80] = 0, codes[80]
    return codes.astype(np.uint8), rng.choice(3, N_ROWS)


CODES, CLASSES = _make_sparse_counts()
SPARSE_ROWS = SparseRows(
    lengths_to_offsets((CODES > 0).sum(axis=1)), CODES.nonzero()[1], CODES[CODES > 0]
)


def _texts(n_rows: int) -> tuple[SparseRows, np.ndarray]:
    """Generate term counts and labels for documents of up to twelve Zipf-distributed terms."""
    rng = np.random.default_rng(0)
    term_ids = (WIDTH ** rng.random((n_rows, 12))).astype(int)
    cells, counts = np.unique(
        np.arange(n_rows)[:, None] * WIDTH + term_ids, return_counts=True
    )
    offsets = lengths_to_offsets(np.bincount(cells // WIDTH))
    return SparseRows(offsets, cells % WIDTH, np.minimum(counts, 3)), rng.choice(
        3, n_rows
    )


def _grow_trees(
    columns, *min_leaf_sizes: int, classes: np.ndarray = CLASSES
) -> list[np.ndarray]:
    params = TreeParams(WIDTH, 4, 1, math.inf, randomised=True)
    weights = params.row_weights(TREES, np.arange(len(classes)))
    forests = []
    builder = ForestBuilder(
        params, TREES, make_roots(TREES, weights @ np.eye(3)[classes])
    )
    assignments = NodeAssignments(
        columns, np.where(weights > 0, TREES[:, None], NONE), 2 * weights.size
    )
    for min_leaf in min_leaf_sizes:
        if min_leaf > 1:
            builder.tighten(replace(params, min_leaf=min_leaf), assignments)
        forests.append(
            builder.finish(assignments, np.tile(classes, len(TREES)), weights.ravel())
        )
    return forests


@pytest.fixture
def entries_read(monkeypatch) -> list[int]:
    read_counts = []

    def spy_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        read_counts.append(int(lengths.sum()))
        return spans(starts, lengths)

    monkeypatch.setattr(nodes, "spans", spy_spans)
    monkeypatch.setattr(postings, "spans", spy_spans)
    return read_counts


@pytest.mark.parametrize("room, filed_at_once", [(1, 64), (100, 1 << 20)])
def test_indexed_sparse_trees_match_dense_trees(monkeypatch, room, filed_at_once):
    monkeypatch.setattr(postings, "_ROOM", room)
    monkeypatch.setattr(postings, "_FILED_AT_ONCE", filed_at_once)
    expected = _grow_trees(to_columnar(DenseRows(CODES), WIDTH), 1, 2)
    actual = _grow_trees(to_columnar(SPARSE_ROWS, WIDTH), 1, 2)
    assert [forest.tobytes() for forest in actual] == [
        forest.tobytes() for forest in expected
    ]


def test_index_reduces_entries_read_for_deep_trees(entries_read):
    rows, classes = _texts(60_000)
    unindexed = to_columnar(rows, WIDTH)
    unindexed.postings = None
    (expected,), n_unindexed_reads = _grow_trees(unindexed, 1, classes=classes), sum(
        entries_read
    )
    entries_read.clear()
    (actual,) = _grow_trees(to_columnar(rows, WIDTH), 1, classes=classes)
    assert actual["depth"].max() > 100 and actual.tobytes() == expected.tobytes()
    assert sum(entries_read) < n_unindexed_reads / 3


def test_sparse_fast_path_reaches_same_leaves_as_dense_traversal(monkeypatch):
    (forest,), roots = _grow_trees(to_columnar(SPARSE_ROWS, WIDTH), 1), TREES.repeat(
        N_ROWS
    )
    roots[::7] = NONE
    unseen_codes = np.where(CODES == 3, 255, CODES)
    expected = NodeAssignments(
        to_columnar(DenseRows(unseen_codes), WIDTH), roots, len(forest)
    ).descend(forest)
    monkeypatch.setattr(nodes, "_LEAP_READS", 0)
    monkeypatch.setattr(NodeAssignments, "catch_up", None)
    columns = to_columnar(
        replace(SPARSE_ROWS, values=unseen_codes[unseen_codes > 0]), WIDTH
    )
    assert (
        NodeAssignments(columns, roots, len(forest)).descend(forest).tolist()
        == expected.tolist()
    )
