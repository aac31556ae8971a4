import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from moodmill.linalg.rows import DenseRows
from moodmill.models.examples import Examples, FeatureKind
from moodmill.models.family import build_param_grid
from moodmill.models.selection import cross_validate
from moodmill.models.trees import growth, parcels
from moodmill.models.trees.families import RandomForest
from moodmill.models.trees.grove import ForestBuilder, TreeParams
from moodmill.models.trees.nodes import NONE, NodeAssignments, to_columnar, make_roots
from tests.helpers import clusters, make_examples, collect_sorted_rows, word_counts

PARAM_GRID = build_param_grid(
    max_depth=(None, 1, 3), min_samples_leaf=(1, 3), n_estimators=(3,)
)


@pytest.mark.parametrize("kind", [FeatureKind.DENSE, FeatureKind.COUNTS])
def test_fit_predict_matches_fit_then_predict(spark, kind):
    matrix, classes = (clusters if kind is FeatureKind.DENSE else word_counts)(300, 9)
    examples = make_examples(spark, matrix, classes, kind, n_held_out=80)
    forest = RandomForest(*PARAM_GRID)
    expected = collect_sorted_rows(forest.predict(forest.fit(examples), examples))
    assert len(expected) == 80 * len(PARAM_GRID)
    assert collect_sorted_rows(forest.fit_predict(examples)) == expected
    assert (
        collect_sorted_rows(
            RandomForest(*PARAM_GRID, task_rows=120).fit_predict(examples)
        )
        == expected
    )


def test_forest_cross_validation_retains_no_trees_or_shuffle_files(spark, monkeypatch):
    examples = make_examples(spark, *clusters(300, 9), FeatureKind.DENSE, n_held_out=80)
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    new_files = []
    original_checkpointed = parcels.checkpointed

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for path in local_dirs
            for file in Path(str(path)).glob("*/shuffle_*.data")
        }

    def spy_checkpointed(df):
        existing_files = list_shuffle_files()
        checkpointed_df = original_checkpointed(df)
        new_files.append(list_shuffle_files() - existing_files)
        assert not any(files & existing_files for files in new_files)
        return checkpointed_df

    monkeypatch.setattr(growth, "_MOST_TREES", 1)
    monkeypatch.setattr(growth, "_SHIFT_COPIES", 1)
    monkeypatch.setattr(parcels, "checkpointed", spy_checkpointed)
    monkeypatch.setattr(RandomForest, "fit", None)
    forest = RandomForest({"n_estimators": 5, "min_samples_leaf": 1})
    (result,) = cross_validate(
        forest, Examples.side_by_side([examples, examples]).checkpointed()
    )
    assert [fold.n_held_out for fold in result.folds] == [80, 80]
    assert (
        len(new_files) > 1
        and all(new_files)
        and not new_files[-1] & list_shuffle_files()
    )


def test_increasing_min_leaf_matches_training_from_scratch():
    (counts, classes), tree_ids = word_counts(400, 30), np.arange(5)
    columns = to_columnar(DenseRows(np.minimum(counts, 3).astype(np.int32)), 30)
    min_leaf_1 = TreeParams(30, 4, 1, math.inf, randomised=True)
    weights = min_leaf_1.row_weights(tree_ids, np.arange(400))

    def grow_forest(
        initial_params: TreeParams, *stricter_params: TreeParams
    ) -> list[tuple]:
        builder = ForestBuilder(
            initial_params, tree_ids, make_roots(tree_ids, weights @ np.eye(3)[classes])
        )
        assignments = NodeAssignments(
            columns, np.where(weights > 0, tree_ids[:, None], NONE), 4000
        )
        nodes = builder.finish(assignments, np.tile(classes, 5), weights.ravel())
        for params in stricter_params:
            builder.tighten(params, assignments)
            nodes = builder.finish(assignments, np.tile(classes, 5), weights.ravel())
        structure = nodes[["tree", "depth", "path", "feature", "cut"]].tolist()
        return sorted(zip(structure, nodes["counts"].tolist()))

    min_leaf_2 = replace(min_leaf_1, min_leaf=2)
    min_leaf_5 = replace(min_leaf_1, min_leaf=5)
    assert (
        grow_forest(min_leaf_1, min_leaf_2)
        == grow_forest(min_leaf_2)
        != grow_forest(min_leaf_1)
    )
    assert grow_forest(min_leaf_1, min_leaf_2, min_leaf_5) == grow_forest(min_leaf_5)
