import math

import numpy as np
import pytest
from moodmill.linalg import blocks
from moodmill.linalg.rows import DenseRows, SparseRows, lengths_to_offsets
from moodmill.models.examples import Examples, FeatureKind
from moodmill.models.family import build_param_grid
from moodmill.models.trees import crowns, fitted, growth
from moodmill.models.trees.families import DecisionTree, RandomForest, node_table
from moodmill.models.trees.grove import ForestBuilder, TreeParams
from moodmill.models.trees.histograms import Splits
from moodmill.models.trees.nodes import NONE, NodeAssignments, to_columnar, make_roots
from moodmill.models.trees.pruning import pruning_path
from tests import brute_force
from tests.helpers import (
    clusters,
    collect_column,
    make_examples,
    collect_sorted_rows,
    l2_normalise_rows,
    word_counts,
)

COUNTS, CLASSES = word_counts(320, 9)
TRAIN, TEST = slice(240), slice(240, None)


@pytest.fixture(autouse=True)
def few_spare_nodes(monkeypatch):
    """Force most small nodes into task-local subtrees, as happens on large datasets."""
    monkeypatch.setattr(crowns, "_SPARE_NODES", 6)


@pytest.fixture(scope="module")
def counts(spark):
    return make_examples(spark, COUNTS, CLASSES, FeatureKind.COUNTS, n_held_out=80)


@pytest.mark.parametrize(
    "task_rows, spare_nodes", [(1, 0), (30, 0), (10_000, 0), (10_000, 1000)]
)
def test_distributed_and_local_splits_match_brute_force(
    counts, monkeypatch, task_rows, spare_nodes
):
    monkeypatch.setattr(crowns, "_SPARE_NODES", spare_nodes)
    tree = DecisionTree({"max_depth": 6, "min_samples_leaf": 3}, task_rows=task_rows)
    expected = [
        (name, *(node.split or (None, None)), node.counts.tolist())
        for name, node in brute_force.grow(COUNTS[TRAIN], CLASSES[TRAIN], 6, 3).walk()
    ]
    actual = (
        node_table(tree.fit(counts))
        .select("node", "feature", "threshold", "counts")
        .collect()
    )
    assert sorted(map(tuple, actual)) == sorted(expected)


def _make_sparse_counts(n_rows: int, n_features: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 4, (n_rows, n_features)) * (
        rng.random((n_rows, n_features)) < 2 / n_features
    )
    return counts.astype(float), rng.choice(3, n_rows)


@pytest.mark.parametrize("task_rows", [60, 400])
def test_deep_sparse_tree_takes_few_passes(spark, monkeypatch, task_rows):
    (matrix, classes), splits_per_pass, original_advance = (
        _make_sparse_counts(800, 50),
        [],
        ForestBuilder.advance,
    )

    def spy_advance(builder: ForestBuilder, splits: Splits) -> np.ndarray:
        splits_per_pass.append(len(splits.node))
        return original_advance(builder, splits)

    monkeypatch.setattr(ForestBuilder, "advance", spy_advance)
    tree = DecisionTree({"min_samples_leaf": 2}, task_rows=task_rows)
    nodes_df = node_table(
        tree.fit(make_examples(spark, matrix, classes, FeatureKind.COUNTS))
    )
    expected = [
        (name, *(node.split or (None, None)), node.counts.tolist())
        for name, node in brute_force.grow(matrix, classes, math.inf, 2).walk()
    ]
    assert collect_sorted_rows(
        nodes_df, "node", "feature", "threshold", "counts"
    ) == sorted(expected, key=repr)
    assert sum(splits_per_pass) > 2 * len(splits_per_pass)


def test_depth_is_not_limited_to_thirty(spark):
    examples = make_examples(spark, np.eye(90), [0, 2] * 45, FeatureKind.WEIGHTS)
    depths = collect_sorted_rows(
        node_table(DecisionTree({"min_samples_leaf": 1}).fit(examples)), "depth"
    )
    assert max(depths) == (45,)


@pytest.mark.parametrize("task_rows", [25, 10_000])
def test_pruning_path_matches_iterative_pruning(counts, task_rows):
    tree = brute_force.grow(COUNTS[TRAIN], CLASSES[TRAIN])
    expected = []
    alpha = 0.0
    while alpha is not None:
        correct = np.array([tree.predict(sample) for sample in COUNTS]) == CLASSES
        expected.append(
            (
                alpha,
                tree.size(),
                sum(tree.leaf_costs()) / 240,
                correct[TRAIN].mean(),
                correct[TEST].mean(),
            )
        )
        alpha = tree.prune_weakest()
    model = DecisionTree({"min_samples_leaf": 1}, task_rows=task_rows).fit(counts)
    actual = sorted(pruning_path(model, counts).collect())
    np.testing.assert_allclose([row[2:] for row in actual], expected, atol=1e-12)


def test_candidates_from_shared_tree_match_independently_fitted_trees(counts):
    candidates = build_param_grid(
        ccp_alpha=(0.0, 0.004, 0.02), max_depth=(None, 2, 5), min_samples_leaf=(1, 4)
    )
    family = DecisionTree(*candidates, task_rows=40)
    model = family.fit(counts)
    prediction_rows = family.predict(model, counts).collect()
    sizes = family.mean_nodes(model)
    for i, (alpha, depth, min_leaf) in enumerate(map(dict.values, candidates)):
        tree = brute_force.grow(
            COUNTS[TRAIN], CLASSES[TRAIN], depth or math.inf, min_leaf
        )
        while alpha and tree.prune_weakest(alpha) is not None:
            pass
        predicted = [
            row.predicted for row in sorted(prediction_rows) if row.candidate == i
        ]
        assert (sizes[i], predicted) == (
            tree.size(),
            [tree.predict(sample) for sample in COUNTS[TEST]],
        )


@pytest.mark.parametrize("kind", [FeatureKind.WEIGHTS, FeatureKind.DENSE])
def test_forest_is_accurate_and_independent_of_task_size(spark, kind, monkeypatch):
    matrix, classes = (clusters if kind is FeatureKind.DENSE else word_counts)(400, 16)
    examples = make_examples(
        spark,
        matrix if kind is FeatureKind.DENSE else l2_normalise_rows(matrix),
        classes,
        kind,
        100,
    )

    def fit_predict_proba(task_rows: int) -> np.ndarray:
        forest = RandomForest(
            {"n_estimators": 60, "min_samples_leaf": 2}, task_rows=task_rows
        )
        return collect_column(
            forest.predict(forest.fit(examples), examples), "probabilities"
        )

    task_local_probs = fit_predict_proba(10_000)
    monkeypatch.setattr(crowns, "_FAN_IN", 1)
    monkeypatch.setattr(crowns, "_REFRESH_EVERY", 3)
    monkeypatch.setattr(crowns, "_REFRESHES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(crowns, "_SPARE_NODES", 1000)
    np.testing.assert_array_equal(fit_predict_proba(80), task_local_probs)
    np.testing.assert_allclose(task_local_probs.sum(axis=1), 1)
    assert np.mean(task_local_probs.argmax(axis=1) == classes[300:]) > 0.8


@pytest.mark.parametrize(
    "family",
    [
        RandomForest({"n_estimators": 4, "min_samples_leaf": 2}, task_rows=120),
        DecisionTree({"ccp_alpha": 0.004, "min_samples_leaf": 2}, task_rows=30),
    ],
    ids=["fewer trees at a time", "larger patches"],
)
def test_predictions_are_unchanged_when_trees_exceed_broadcast_limit(
    counts, monkeypatch, family
):
    two_folds = Examples.side_by_side([counts, counts])
    max_nodes = 20

    def get_top_tree_sizes(model) -> list[int]:
        return [
            len(top_tree.nodes)
            for top_tree in fitted.FittedTrees(model).crowns.values()
        ]

    baseline_model = family.fit(two_folds)
    expected = collect_sorted_rows(family.predict(baseline_model, two_folds))
    monkeypatch.setattr(crowns, "MAX_CROWN_NODES", max_nodes)
    monkeypatch.setattr(fitted, "MAX_CROWN_BYTES", 64 * max_nodes)
    batched_model = family.fit(two_folds)
    assert (
        max(get_top_tree_sizes(batched_model))
        <= max_nodes
        < max(get_top_tree_sizes(baseline_model))
    )
    assert collect_sorted_rows(family.predict(batched_model, two_folds)) == expected


def test_dense_trees_with_identical_top_levels_shuffle_each_row_once(
    spark, monkeypatch
):
    examples = make_examples(
        spark, *clusters(400, 6), FeatureKind.DENSE, n_held_out=100
    )
    candidates = build_param_grid(min_samples_leaf=(1, 2, 3))
    routed_dfs = []

    def spy_routing(*args):
        routed_dfs.append(fitted.send_to_patches(*args))
        return routed_dfs[-1]

    monkeypatch.setattr(growth, "send_to_patches", spy_routing)
    model = DecisionTree(*candidates).fit(examples)
    row_ids = collect_sorted_rows(routed_dfs[0], "row_id")
    assert len(row_ids) == len(set(row_ids)) > 0
    expected_df = node_table(DecisionTree(candidates[2], task_rows=20).fit(examples))
    assert collect_sorted_rows(
        node_table(model.filter("min_leaf = 3"))
    ) == collect_sorted_rows(expected_df)


def test_deferred_trees_resume_without_repeating_splits(counts, monkeypatch):
    forest = RandomForest({"n_estimators": 4, "min_samples_leaf": 2}, task_rows=120)
    splits_per_pass = []
    original_advance = ForestBuilder.advance

    def spy_advance(builder: ForestBuilder, splits: Splits) -> np.ndarray:
        splits_per_pass.append(len(splits.node))
        return original_advance(builder, splits)

    def fit_and_count_splits() -> tuple[list[np.ndarray], int]:
        splits_per_pass.clear()
        top_trees = fitted.FittedTrees(forest.fit(counts)).crowns.values()
        return [top_tree.nodes for top_tree in top_trees], sum(splits_per_pass)

    monkeypatch.setattr(ForestBuilder, "advance", spy_advance)
    monkeypatch.setattr(crowns, "_SPARE_NODES", 0)
    (nodes,), n_splits = fit_and_count_splits()
    monkeypatch.setattr(
        crowns, "MAX_CROWN_NODES", int(np.bincount(nodes["tree"]).max())
    )
    monkeypatch.setattr(
        crowns, "_first_trees", lambda tree_groups, n_trees: (tree_groups, [])
    )
    node_batches, n_batched_splits = fit_and_count_splits()
    assert len(node_batches) > 1 and n_batched_splits == n_splits > 0
    structure_fields = ["path", "feature", "cut"]
    assert sorted(np.concatenate(node_batches)[structure_fields].tolist()) == sorted(
        nodes[structure_fields].tolist()
    )


def test_shallow_sparse_forest_needs_no_local_subtrees(spark, monkeypatch):
    """Every impure node is splittable here; an unsplittable one would still go to a task-local subtree."""
    random_counts = np.random.default_rng(0).integers(0, 30, COUNTS.shape)
    examples = make_examples(
        spark, random_counts, CLASSES, FeatureKind.COUNTS, n_held_out=80
    )
    forest = RandomForest(
        {"n_estimators": 6, "max_depth": 4, "min_samples_leaf": 1}, task_rows=30
    )
    expected = collect_sorted_rows(forest.predict(forest.fit(examples), examples))
    monkeypatch.setattr(crowns, "_SPARE_NODES", 32)
    monkeypatch.setattr(crowns, "_SPLITS_PER_REFRESH", 10)
    model = forest.fit(examples)
    assert model.filter("NOT is_crown").isEmpty()
    assert collect_sorted_rows(forest.predict(model, examples)) == expected


def test_features_are_sampled_independently_per_node():
    tree_ids = np.arange(200)
    params = TreeParams(400, 2, 1, math.inf, randomised=True)
    builder = ForestBuilder(params, tree_ids, make_roots(tree_ids, [[8, 8, 8]] * 200))
    parents = builder.frontier.draws.features(tree_ids)
    builder.advance(
        Splits(
            tree_ids, tree_ids * 0, tree_ids * 0.0, np.full((200, 3), 4), tree_ids[:0]
        )
    )
    left, right = (
        builder.frontier.draws.features(np.arange(400))
        .reshape(200, 2, 20)
        .swapaxes(0, 1)
    )
    for subsets_a, subsets_b in ((left, right), (left, parents)):
        overlaps = [len(set(a) & set(b)) for a, b in zip(subsets_a, subsets_b)]
        assert max(overlaps) < 20 and np.mean(overlaps) == pytest.approx(
            20 * 20 / 400, abs=0.3
        )
    assert (
        all(len(set(subset)) == 20 for subset in left)
        and len(np.unique([left, right])) == 400
    )


def test_forest_is_the_same_on_sparse_and_dense_codes():
    codes, classes = word_counts(300, 50)
    codes = np.minimum(codes, 3).astype(np.int32)
    tree_ids = np.arange(5)
    params = TreeParams(50, 4, 1, math.inf, randomised=True)
    weights = params.row_weights(tree_ids, np.arange(300))
    sparse = SparseRows(
        lengths_to_offsets((codes > 0).sum(axis=1)),
        codes.nonzero()[1],
        codes[codes > 0],
    )
    forests = []
    for rows in (DenseRows(codes), sparse):
        builder = ForestBuilder(
            params, tree_ids, make_roots(tree_ids, weights @ np.eye(3)[classes])
        )
        assignments = NodeAssignments(
            to_columnar(rows, 50), np.where(weights > 0, tree_ids[:, None], NONE), 3000
        )
        forests.append(
            builder.finish(assignments, np.tile(classes, 5), weights.ravel())
        )
    assert len(forests[0]) > 200 and forests[0].tobytes() == forests[1].tobytes()
