from moodmill.models.examples import FeatureKind
from moodmill.models.trees import fitted
from moodmill.models.trees.families import RandomForest
from tests.helpers import clusters, make_examples, collect_sorted_rows


def test_low_dimensional_rows_share_one_copy_of_subtrees(spark, monkeypatch):
    examples = make_examples(spark, *clusters(200, 4), FeatureKind.DENSE, n_held_out=80)
    model = RandomForest({"n_estimators": 4, "min_samples_leaf": 1}).fit(examples)
    monkeypatch.setattr(fitted, "TASK_ROWS", 10)
    batch_sizes_df = fitted.FittedTrees(model).visit(
        examples, lambda batch, subtrees: {"n_rows": [len(batch.row_ids)]}, "n_rows int"
    )
    assert collect_sorted_rows(batch_sizes_df) == [(80,)]
