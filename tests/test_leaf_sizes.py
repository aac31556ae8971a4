import numpy as np
import pytest

from moodmill.models.examples import FeatureKind
from moodmill.models.family import build_param_grid
from moodmill.models.trees.families import DecisionTree, node_table
from moodmill.models.trees.fitted import deserialise_arrays
from moodmill.models.trees.nodes import NONE
from tests.helpers import clusters, make_examples, collect_sorted_rows, word_counts

PARAM_GRID = build_param_grid(min_samples_leaf=(1, 3, 5))


@pytest.mark.parametrize("kind", [FeatureKind.DENSE, FeatureKind.COUNTS])
def test_larger_min_leaf_warm_starts_from_smaller_min_leaf_tree(spark, kind):
    matrix, classes = (clusters if kind is FeatureKind.DENSE else word_counts)(900, 6)
    examples = make_examples(spark, matrix, classes, kind)
    model = DecisionTree(*PARAM_GRID).fit(examples)
    standalone_tree = DecisionTree(PARAM_GRID[2])

    def get_last_split_step(min_leaf: int) -> int:
        subtrees = collect_sorted_rows(
            model.filter(f"min_leaf = {min_leaf} AND NOT is_crown"), "arrays"
        )
        nodes = np.concatenate(
            [deserialise_arrays(arrays)["nodes"] for (arrays,) in subtrees]
        )
        return nodes["step"][nodes["left"] != NONE].max()

    assert get_last_split_step(5) > get_last_split_step(1)
    expected = collect_sorted_rows(node_table(standalone_tree.fit(examples)))
    assert collect_sorted_rows(node_table(model.filter("min_leaf = 5"))) == expected
