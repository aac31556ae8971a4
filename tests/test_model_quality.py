"""Check minimum model quality and error bounds on supplied tables with over 1,000 test reviews."""

from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from moodmill.config import CLASSES, TEST_FOLD
from moodmill.models.representations import TFIDF, Representation
from moodmill.models.selection import evaluate
from moodmill.plans import balancing, classifiers, evaluation, features
from moodmill.plans.workspace import Workspace
from tests.brute_force import softmax
from tests.helpers import collect_sorted_rows, l2_normalise_rows


@pytest.fixture(scope="module")
def workspace(spark, medium_dir):
    return Workspace(spark, medium_dir)


def macro_f1(confusion) -> np.ndarray:
    matrix = np.reshape(confusion, (*np.shape(confusion)[:-1], 3, 3))
    marginal_sums = matrix.sum(-1) + matrix.sum(-2)
    per_class_f1 = 2 * matrix.diagonal(0, -2, -1) / np.maximum(marginal_sums, 1)
    return per_class_f1.sum(-1) / (marginal_sums > 0).sum(-1)


def compute_confusion_matrix(y_true: np.ndarray, y_pred: np.ndarray) -> np.ndarray:
    return np.bincount(3 * y_true + y_pred, minlength=9)


def to_numpy_arrays(rows: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse example rows to a dense feature matrix, class IDs and a held-out mask."""
    matrix = np.zeros((len(rows), 5000), np.float32)
    for dense_row, row in zip(matrix, rows):
        dense_row[row.indices] = row["values"]
    return matrix, *(
        np.array([row[name] for row in rows]) for name in ("class_id", "held_out")
    )


def compute_reference_probabilities(
    matrix, classes, held_out, c: float = 1.0
) -> np.ndarray:
    """Fit logistic regression with Newton-CG and return class probabilities for held-out rows."""
    design = np.column_stack([matrix, np.ones(len(matrix))])
    rows, cols = np.nonzero(design[~held_out])
    values = design[~held_out][rows, cols]
    one_hot = np.eye(3)[classes[~held_out]]
    penalty = np.append(np.ones(matrix.shape[1]), 1e-9)[:, None] / c

    def sparse_matmul(
        dense: np.ndarray, src_idx: np.ndarray, dst_idx: np.ndarray
    ) -> np.ndarray:
        return np.column_stack(
            [np.bincount(dst_idx, values * col[src_idx]) for col in dense.T]
        )

    solution = np.zeros((design.shape[1], 3))
    for _ in range(30):
        p = softmax(sparse_matmul(solution, cols, rows))
        residual = sparse_matmul(one_hot - p, rows, cols) - penalty * solution
        if np.abs(residual).max() < 1e-4:
            return softmax(design[held_out] @ solution)
        direction = residual
        tolerance = 1e-2 * (residual**2).sum()
        while (residual_sq_norm := (residual**2).sum()) > tolerance:
            weighted_delta = p * sparse_matmul(direction, cols, rows)
            hessian_product = (
                sparse_matmul(
                    weighted_delta - p * weighted_delta.sum(1, keepdims=True),
                    rows,
                    cols,
                )
                + penalty * direction
            )
            step = residual_sq_norm / (direction * hessian_product).sum()
            solution = solution + step * direction
            residual = residual - step * hessian_product
            direction = residual + (residual**2).sum() / residual_sq_norm * direction
    raise AssertionError("The exact minimiser was not found")


def test_trained_vectors_cluster_related_words_and_separate_classes(workspace):
    representation = Representation.trained(workspace.prepared, [TEST_FOLD])
    vectors = dict(collect_sorted_rows(representation.table, "word", "embedding"))
    groups = ("good", "great", "nice", "excellent"), ("crash", "freeze", "lag", "hang")
    positive, negative = (
        l2_normalise_rows(np.array([vectors[word] for word in group]))
        for group in groups
    )
    within_group = [
        a @ b for group in (positive, negative) for a, b in combinations(group, 2)
    ]
    assert (
        np.mean(within_group)
        >= np.mean([a @ b for a, b in product(positive, negative)]) + 0.1
    )
    examples = representation.examples(workspace.prepared, [TEST_FOLD], reused=True)
    assert macro_f1(evaluate(classifiers.BASELINE, examples)[TEST_FOLD]) > 0.42


def test_forest_beats_majority_class_baseline(spark, medium_dir):
    label_pairs = collect_sorted_rows(
        classifiers.random_forest_predictions(spark, medium_dir), "label", "predicted"
    )
    y_true, y_pred = np.searchsorted(CLASSES, label_pairs).T
    assert len(y_true) >= 1000 and np.sum(y_true == y_pred) > np.bincount(y_true).max()
    assert macro_f1(compute_confusion_matrix(y_true, y_pred)) > 0.3


def test_approximate_smote_mostly_selects_exact_neighbours(
    spark, medium_dir, workspace
):
    rows = workspace.final_examples(TFIDF).fitting.collect()
    synthetic = balancing.approx_smote_tfidf(spark, medium_dir).collect()
    class_sizes = Counter(row.class_id for row in rows)
    for class_id, label in enumerate(CLASSES[:2]):
        class_rows = sorted(
            (row for row in rows if row.class_id == class_id),
            key=lambda row: row.row_id,
        )
        matrix = to_numpy_arrays(class_rows)[0].astype(float)
        sq_distances = np.add.outer(*[(matrix**2).sum(1)] * 2) - 2 * matrix @ matrix.T
        np.fill_diagonal(sq_distances, np.inf)
        pairs = [
            (row.base_id, row.neighbour_id) for row in synthetic if row.label == label
        ]
        base_idx, neighbour_idx = np.searchsorted(
            [row.row_id for row in class_rows], pairs
        ).T
        kth_sq_distance = np.sort(sq_distances)[base_idx, 4]
        hits = sq_distances[base_idx, neighbour_idx] <= kth_sq_distance + 1e-6
        assert len(pairs) == max(class_sizes.values()) - class_sizes[class_id]
        assert all(
            subset.mean() >= 0.9
            for subset in (hits, hits[kth_sq_distance < 0.99**2])
            if len(subset)
        )


def test_approximate_neighbours_have_high_recall(spark, medium_dir):
    exact, approximate = (
        job(spark, medium_dir).collect()
        for job in (balancing.class_neighbours, balancing.approx_class_neighbours)
    )
    kth_distances = {row.vec_id: row.distance for row in sorted(exact)}
    assert sorted(row[:2] for row in approximate) == sorted(row[:2] for row in exact)
    for label in CLASSES[:2]:
        hits = [
            row.distance <= kth_distances[row.vec_id]
            for row in approximate
            if row.label == label
        ]
        assert np.mean(hits) >= 0.9


def test_standard_errors_match_reference_bootstrap(spark, medium_dir):
    actual = (
        evaluation.ranking_uncertainty(spark, medium_dir).orderBy("place").collect()
    )
    leaderboard_df = evaluation.model_leaderboard(spark, medium_dir)
    shared_columns = "vectorizer", "model", "place", "f1_macro"
    assert {row[:4] for row in actual} == set(
        collect_sorted_rows(leaderboard_df, *shared_columns)
    )

    log = pq.read_table(f"{medium_dir}/prediction_log.parquet").to_pandas()
    log = log.drop_duplicates("entry_id")
    log = log[
        (log.split == "test") & log.label.isin(CLASSES) & log.predicted.isin(CLASSES)
    ]
    cases, case_idx = np.unique(log.case_id, return_inverse=True)
    index_by_model = {row[:2]: i for i, row in enumerate(actual)}
    cell_idx = 3 * np.searchsorted(CLASSES, log.label) + np.searchsorted(
        CLASSES, log.predicted
    )
    counts = np.zeros((len(actual), len(cases), 9))
    np.add.at(
        counts,
        (
            [*map(index_by_model.get, zip(log.vectorizer, log.model))],
            case_idx,
            cell_idx,
        ),
        1,
    )
    bootstrap_weights = np.random.default_rng(0).multinomial(
        len(cases), [1 / len(cases)] * len(cases), 5000
    )
    scores = macro_f1(bootstrap_weights @ counts)
    for row, model_scores in zip(actual, scores):
        assert row.gap == actual[0].f1_macro - row.f1_macro
        assert row.f1_error == pytest.approx(model_scores.std(), rel=0.1)
        assert row.gap_error == pytest.approx((scores[0] - model_scores).std(), rel=0.1)
        assert row.clearly_behind == (row.gap > 1.96 * row.gap_error)


def test_supplied_transformer_encodes_every_review(spark, data_dir):
    reviews = pq.read_table(f"{data_dir}/reviews.parquet").sort_by("row_id").to_pydict()
    actual = sorted(features.contextual_document_vectors(spark, data_dir).collect())
    assert [row.row_id for row in actual] == reviews["row_id"]
    vectors = np.array([row.embedding for row in actual])
    embedding_by_text = {}
    assert vectors.shape[1] == 32 and np.isfinite(vectors).all()
    assert max(row.n_tokens for row in actual) > 128
    for text, row in zip(reviews["content"], actual):
        assert embedding_by_text.setdefault(text, row.embedding) == row.embedding
