"""Check jobs with no SQL equivalent against NumPy references on the edge-case tables."""

from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from moodmill.config import CLASSES
from moodmill.plans import balancing, classifiers, corpus, features
from moodmill.plans.workspace import Workspace
from tests import brute_force
from tests.helpers import collect_column


@pytest.fixture(scope="module")
def run(spark, odd_dir):
    return lambda job: sorted(job(spark, odd_dir).collect())


@pytest.fixture(scope="module")
def data(spark, odd_dir, run):
    """Return the prepared reviews sorted by row ID, with dense count and TF-IDF matrices."""
    reviews = sorted(Workspace(spark, odd_dir).prepared.collect())
    terms = [row.term for row in run(features.train_vocabulary)]
    index_by_row_id = {row.row_id: i for i, row in enumerate(reviews)}
    counts, weights = np.zeros((2, len(reviews), len(terms)))
    for matrix, job in (
        (counts, features.bow_features),
        (weights, features.tfidf_features),
    ):
        for row in run(job):
            matrix[index_by_row_id[row.row_id], row.term_id] = row[-1]
    return SimpleNamespace(
        reviews=reviews,
        terms=terms,
        line_of=index_by_row_id,
        counts=counts,
        weights=weights,
        classes=np.array([CLASSES.index(row.label) for row in reviews]),
        train=np.array([row.split == "train" for row in reviews]),
    )


def test_sketches_are_exact_on_small_inputs(spark, odd_dir, run):
    estimates = {
        row.term: row.estimated_total for row in run(features.approx_vocabulary)
    }
    assert all(
        estimates[row.term] == row.n_total for row in run(features.train_vocabulary)
    )
    workspace = Workspace(spark, odd_dir)
    overall = run(corpus.approx_corpus_profile)[0]
    assert overall.n_rows == workspace.rated_texts().count()
    assert overall.distinct_texts == workspace.labelled_corpus.count()


def test_trained_document_vectors_are_means_of_word_vectors(run, data):
    vectors = {row.word: row.embedding for row in run(features.train_word_embeddings)}
    word_counts = Counter(
        word
        for row in data.reviews
        if row.split == "train"
        for word in row.clean.split()
    )
    assert set(vectors) == {word for word in word_counts if word_counts[word] > 1}
    for review, row in zip(
        data.reviews, run(features.trained_document_vectors), strict=True
    ):
        known_vectors = [
            vectors[word] for word in review.clean.split() if word in vectors
        ]
        assert row.n_known == len(known_vectors)
        np.testing.assert_allclose(
            row.embedding, np.mean(known_vectors or [np.zeros(100)], axis=0), atol=1e-9
        )


def test_svd_jobs_match_exact_decomposition(run, data):
    expected = np.linalg.svd(data.weights[data.train], compute_uv=False)
    actual = [row.singular_value for row in run(features.svd_explained_variance)]
    np.testing.assert_allclose(actual[:100], expected[:100], atol=1e-6)

    components = np.reshape(
        [row.loading for row in run(features.svd_components)], (100, -1)
    )
    coordinates = np.array([row.coordinates for row in run(features.svd_projection)])
    np.testing.assert_allclose(coordinates, data.weights @ components.T, atol=1e-9)
    energies = (coordinates[data.train] ** 2).sum(axis=0)
    np.testing.assert_allclose(
        energies.cumsum(), (expected[:100] ** 2).cumsum(), rtol=0.005
    )


def test_smote_tfidf_interpolates_between_nearest_train_neighbours(run, data):
    synthetic = run(balancing.smote_tfidf)
    class_sizes = np.bincount(data.classes[data.train])
    assert len(synthetic) == 3 * class_sizes.max() - class_sizes.sum()
    for row in synthetic:
        base, neighbour = (
            data.weights[data.line_of[row_id]]
            for row_id in (row.base_id, row.neighbour_id)
        )
        class_vectors = data.weights[
            data.train & (data.classes == CLASSES.index(row.label))
        ]
        kth_distance = np.sort(np.linalg.norm(class_vectors - base, axis=1))[5]
        assert np.linalg.norm(neighbour - base) <= kth_distance + 1e-7
        assert row.weights == pytest.approx(
            (base + row.gap * (neighbour - base))[row.term_ids]
        )


def test_dense_smote_and_approximate_neighbours_agree_with_exact_neighbours(run):
    exact = {(row.vec_id, row.neighbour_id) for row in run(balancing.class_neighbours)}
    assert {
        (row.base_id, row.neighbour_id) for row in run(balancing.smote_dense)
    } <= exact
    approximate = {
        (row.vec_id, row.neighbour_id) for row in run(balancing.approx_class_neighbours)
    }
    assert len(approximate) == len(exact) and len(approximate & exact) >= 0.9 * len(
        exact
    )


def test_logistic_jobs_converge_to_reference_solution(run, data):
    train_features = data.weights[data.train]
    classes = data.classes[data.train]
    balanced_weights = len(classes) / (3 * np.bincount(classes))[classes]
    for job, sample_weights in (
        (classifiers.class_weighted_predictions, balanced_weights),
        (classifiers.logistic_predictions, np.ones(len(classes))),
    ):
        solution = brute_force.logistic_minimiser(
            train_features, classes, sample_weights
        )
        expected = brute_force.softmax(
            solution[0] + data.weights[~data.train] @ solution[1:]
        )
        np.testing.assert_allclose([row[3:] for row in run(job)], expected, rtol=0.01)
    coefficients = [
        row.coefficient for row in run(classifiers.logistic_coefficients) if row.c == 1
    ]
    np.testing.assert_allclose(coefficients, solution.T.ravel(), atol=0.005)


def test_tree_jobs_match_reference_implementation(run, data):
    tree = brute_force.grow(data.counts[data.train], data.classes[data.train], 10, 5)
    expected = [
        (name, node.split and data.terms[node.split[0]]) for name, node in tree.walk()
    ]
    assert [
        (row.node, row.term) for row in run(classifiers.decision_tree_nodes)
    ] == expected
    node_counts = [tree.size()]
    while tree.prune_weakest() is not None:
        node_counts.append(tree.size())
    assert [row.n_nodes for row in run(classifiers.cost_complexity_path)] == node_counts


def test_adaboost_job_matches_reference_implementation(run, data):
    stumps = brute_force.adaboost(
        data.counts[data.train], data.classes[data.train], 200, 1.0
    )
    expected = [
        (data.terms[stump[0]], stump[1], pytest.approx(stump[-1])) for stump in stumps
    ]
    assert [
        (row.term, row.threshold, row.vote) for row in run(classifiers.adaboost_rounds)
    ] == expected


def test_forest_beats_majority_class_baseline_on_held_out_rows(spark, odd_dir, data):
    predicted = collect_column(
        classifiers.random_forest_predictions(spark, odd_dir), "predicted"
    )
    true_classes = data.classes[~data.train]
    assert (
        np.sum(predicted == np.take(CLASSES, true_classes))
        > np.bincount(true_classes).max()
    )
