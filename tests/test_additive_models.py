from dataclasses import replace

import numpy as np
import pytest

from moodmill.config import ALL_FOLDS, TEST_FOLD
from moodmill.models.examples import Examples, FeatureKind
from moodmill.models.logistic import LogisticRegression
from moodmill.models.naive_bayes import GaussianNaiveBayes, MultinomialNaiveBayes
from moodmill.models.selection import get_classifier_families
from tests.brute_force import logistic_minimiser, softmax
from tests.helpers import clusters, collect_column, make_examples, word_counts


def fit_predict_probabilities(family, examples) -> np.ndarray:
    return collect_column(
        family.predict(family.fit(examples), examples), "probabilities"
    )


def test_naive_bayes_variant_and_grid_sizes_match_feature_kind():
    assert isinstance(get_classifier_families(FeatureKind.DENSE)[0], GaussianNaiveBayes)
    assert isinstance(
        get_classifier_families(FeatureKind.WEIGHTS)[0], MultinomialNaiveBayes
    )
    assert [
        len(family.candidates) for family in get_classifier_families(FeatureKind.COUNTS)
    ] == [3, 36, 4, 4, 3]


def test_naive_bayes_priors_are_unsmoothed_and_zero_for_absent_classes(spark):
    examples = make_examples(
        spark,
        [[2, 0, 0], [0, 1, 0], [1, 1, 0], [0, 0, 0], [0, 0, 1]],
        [0, 2, 2, 1, 1],
        FeatureKind.COUNTS,
        2,
    )
    actual = fit_predict_probabilities(MultinomialNaiveBayes({"alpha": 1.0}), examples)
    np.testing.assert_allclose(actual, [[1 / 3, 0, 2 / 3], [3 / 8, 0, 5 / 8]])


def test_gaussian_naive_bayes_falls_back_to_priors_for_constant_features(spark):
    examples = make_examples(
        spark, [[0.1, 0.7]] * 4 + [[9, 9]], [0, 1, 1, 1, 0], FeatureKind.DENSE, 1
    )
    actual = fit_predict_probabilities(
        GaussianNaiveBayes({"var_smoothing": 1e-9}), examples
    )
    np.testing.assert_allclose(actual, [[0.25, 0.75, 0]])


def test_folds_share_one_cached_copy_of_vectors(spark):
    input_df = make_examples(spark, *clusters(120, 4), FeatureKind.DENSE).rows
    fold_expr = f"int(if(row_id < 100, row_id % 5, {TEST_FOLD})) AS fold"
    vectors_df = input_df.selectExpr("row_id", "class_id", "values", fold_expr)
    examples = Examples.in_rotation(
        vectors_df, dict.fromkeys(ALL_FOLDS, 4), FeatureKind.DENSE
    )
    expected = {
        fold: [row_id for row_id in range(100) if row_id % 5 != fold]
        for fold in ALL_FOLDS
    }

    def collect_row_ids_by_fold(blocks) -> dict[int, list[int]]:
        ids_by_fold = blocks.total(lambda block: block.row_ids.tolist())
        return {fold: sorted(row_ids) for fold, row_ids in ids_by_fold.items()}

    with examples.fitting_blocks.cached() as blocks:
        assert collect_row_ids_by_fold(blocks) == expected
        assert blocks._stored.map(lambda block: len(block.row_ids)).sum() == 100
    with examples.only(1, 3).fitting_blocks.cached(lambda block: block) as blocks:
        assert collect_row_ids_by_fold(blocks) == {1: expected[1], 3: expected[3]}
    filtered_examples = replace(examples, rows=examples.rows.filter("row_id = 0"))
    assert collect_row_ids_by_fold(filtered_examples.fitting_blocks) == {
        fold: [0] for fold in ALL_FOLDS if fold != 0
    }


@pytest.mark.parametrize("kind", [FeatureKind.COUNTS, FeatureKind.DENSE])
def test_logistic_regression_converges_to_reference_solution(spark, kind):
    matrix, classes = (word_counts if kind is FeatureKind.COUNTS else clusters)(260, 12)
    examples = make_examples(spark, matrix, classes, kind, n_held_out=60)
    family = LogisticRegression(
        {"C": 0.1}, {"C": 10.0}, {"C": 1.0, "class_weight": "balanced"}
    )
    model_df = family.fit(examples)
    predictions_df = family.predict(model_df, examples)

    balanced_weights = 200 / (3 * np.bincount(classes[:200]))[classes[:200]]
    for candidate_id, sample_weights in enumerate(
        [np.full(200, 0.1), np.full(200, 10.0), balanced_weights]
    ):
        expected_coefs = logistic_minimiser(matrix[:200], classes[:200], sample_weights)
        coef_rows = sorted(
            model_df.filter(f"candidate = {candidate_id}")
            .select("feature", "class_id", "coefficient")
            .collect()
        )
        np.testing.assert_allclose(
            [row.coefficient for row in coef_rows], expected_coefs.ravel(), atol=0.02
        )
        actual = collect_column(
            predictions_df.filter(f"candidate = {candidate_id}"), "probabilities"
        )
        np.testing.assert_allclose(
            actual,
            softmax(expected_coefs[0] + matrix[200:] @ expected_coefs[1:]),
            rtol=0.02,
        )


@pytest.mark.parametrize(
    "classes, expected",
    [([0, 2, 0, 2, 1], [0.5, 0, 0.5]), ([1, 1, 1, 1, 0], [0, 1, 0])],
)
def test_logistic_regression_excludes_absent_classes(spark, classes, expected):
    examples = make_examples(
        spark, [[1], [-1], [2], [-2], [0]], classes, FeatureKind.DENSE, 1
    )
    np.testing.assert_allclose(
        fit_predict_probabilities(LogisticRegression({"C": 1.0}), examples),
        [expected],
        atol=1e-6,
    )
