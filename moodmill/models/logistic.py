"""Multinomial logistic regression with an L2 penalty on unscaled features.

The loss is ``C`` times the summed log loss plus half the squared coefficients; intercepts are not
regularised. MLlib's estimator can minimise the same loss, but it rescales features internally,
which makes this penalty ill-conditioned, and it rereads the data for each fold and each ``C``. Here
a single distributed gradient aggregation updates every fold and candidate.

As the row count grows, the penalty does less to equalise the loss's curvature across features and
classes. Large sparse fits therefore recompute the curvature periodically and precondition with it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace
from functools import partial
from itertools import count, groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodmill.cluster import create_small_df
from moodmill.config import N_CLASSES
from moodmill.linalg.blocks import Block, DistributedBlocks
from moodmill.linalg.rows import DenseRows
from moodmill.linalg.slabs import SlabRows
from moodmill.models.examples import INTERCEPT, Examples
from moodmill.models.family import AdditiveFamily, build_param_grid
from moodmill.models.lbfgs import Search, minimise

MAX_ITERATIONS = 1000
TOLERANCE = 1e-8

# Typical values of p * (1 - p), which relates the Hessian to the feature covariance. The value is
# lower for high-dimensional data, where the model fits most rows closely.
_NARROW_CURVATURE, _WIDE_CURVATURE = 0.1, 0.002
_FULL_COVARIANCE_WIDTH = 1024

_LARGE_FIT_ROWS = 100_000
_SLAB_BLOCK_ROWS = 50_000
_SLAB_BLOCK_VALUES = 2_000_000
_CURVATURE_PASSES = (6, 12, 24, 48, 96, 192, 384)


class LogisticRegression(AdditiveFamily):
    """Logistic regression with parameters ``C`` and ``class_weight='balanced'`` (optional).

    Coefficients are stored as one row per class, with the intercept in the first column.
    """

    name = "LogisticRegression"
    default_grid = build_param_grid(C=(0.1, 1.0, 10.0))

    def fit(self, examples: Examples) -> DataFrame:
        widths = examples.widths
        class_sizes = examples.class_sizes
        class_weights = {
            (fold, candidate_idx): _class_weights(candidate, class_sizes[fold])
            for fold in class_sizes
            for candidate_idx, candidate in enumerate(self.candidates)
        }
        source, basis = (
            examples.projection[:2] if examples.is_projected else (examples, None)
        )

        def compute_moments(block: Block) -> np.ndarray:
            if basis:
                coordinates = block.features.project(basis.value).T
                block = block._replace(features=DenseRows(coordinates))
            return _moments(block, widths[block.fold])

        def start_searches(
            moments: dict, preconditioner_updates: dict
        ) -> dict[tuple, Search]:
            return {
                key: _start_search(
                    moments[key[0]],
                    class_sizes[key[0]],
                    weights,
                    preconditioner_updates.get(key),
                )
                for key, weights in class_weights.items()
            }

        if (
            not examples.is_dense
            and max(map(examples.n_fitting, widths)) >= _LARGE_FIT_ROWS
        ):
            preconditioner_updates = {key: [] for key in class_weights}
            train_blocks = examples.fitting_blocks
            searches = start_searches(
                train_blocks.total(compute_moments), preconditioner_updates
            )
            with DistributedBlocks(
                train_blocks.rdd.mapPartitions(partial(_merge_into_slabs, widths))
            ).cached() as blocks:
                solutions = _run_searches_in_lockstep(
                    blocks, searches, class_weights, preconditioner_updates
                )
        else:
            with source.fitting_blocks.cached() as blocks:
                searches = start_searches(blocks.total(compute_moments), {})
                if basis:
                    searches = {
                        key: _search_in_subspace(basis.value, search)
                        for key, search in searches.items()
                    }
                solutions = _run_searches_in_lockstep(
                    blocks, searches, class_weights, {}
                )

        model_rows = [
            (fold, candidate_idx, class_id, coefficients)
            for (fold, candidate_idx), solution in solutions.items()
            for class_id, coefficients in enumerate(solution)
            if class_sizes[fold][class_id]
        ]
        schema = "fold int, candidate int, class_id int, line array<double>"
        return (
            create_small_df(examples.spark, model_rows, schema)
            .selectExpr("* EXCEPT (line)", "posexplode(line) AS (feature, coefficient)")
            .withColumn("feature", col("feature") + INTERCEPT)
        )


def _class_weights(candidate: dict, class_sizes: np.ndarray) -> np.ndarray:
    """Return the per-row log loss weight for each class, or 0 for a class with no rows."""
    present = class_sizes > 0
    if candidate.get("class_weight") == "balanced":
        mean_class_size = class_sizes.sum() / present.sum()
        return candidate["C"] * present * mean_class_size / np.maximum(class_sizes, 1)
    return candidate["C"] * present.astype(float)


def _moments(block: Block, width: int) -> np.ndarray:
    """Return the feature sums, followed by the Gram matrix if cheap or else just its diagonal.

    In the diagonal case, values are clipped to [-1, 1] so that a few very long texts don't dominate.
    """
    rows = block.features
    ones = np.ones((1, len(block.row_ids)))
    if isinstance(rows, DenseRows) and width <= _FULL_COVARIANCE_WIDTH:
        products = rows.values.T @ rows.values
    else:
        rows = replace(rows, values=np.clip(rows.values, -1, 1))
        products = replace(rows, values=rows.values**2).weighted_sums(ones, width)
    return np.vstack([rows.weighted_sums(ones, width), products])


def _start_search(
    moments: np.ndarray,
    class_sizes: np.ndarray,
    class_weights: np.ndarray,
    preconditioner_updates: list | None,
) -> Search:
    """Initialise L-BFGS at the class priors, preconditioned with the feature covariance."""
    weighted_sizes = class_sizes * class_weights
    present = weighted_sizes > 0
    initial_point = np.zeros((N_CLASSES, 1 + moments.shape[1]))
    log_priors = np.log(weighted_sizes[present])
    initial_point[present, 0] = log_priors - log_priors.mean()

    mean = moments[0] / class_sizes.sum()
    second_moments = moments[1:] / class_sizes.sum()
    curvature = weighted_sizes.sum() * (
        _WIDE_CURVATURE if len(second_moments) == 1 else _NARROW_CURVATURE
    )
    whiten = _whitening_preconditioner(mean, second_moments, curvature)

    def precondition(gradient: np.ndarray) -> np.ndarray:
        slopes = whiten(gradient[:, 1:] - gradient[:, :1] * mean)
        return np.column_stack(
            [gradient[:, 0] / curvature - (slopes * mean).sum(axis=1), slopes]
        )

    return minimise(
        initial_point, precondition, MAX_ITERATIONS, TOLERANCE, preconditioner_updates
    )


def _whitening_preconditioner(
    mean: np.ndarray, second_moments: np.ndarray, curvature: float
) -> Callable:
    if len(second_moments) == 1:
        scale = 1 / (1 + curvature * np.maximum(second_moments[0] - mean**2, 0))
        return lambda gradient: gradient * scale
    # Diagonal jitter keeps the matrix positive when centring causes catastrophic cancellation.
    covariance = (
        second_moments
        - np.outer(mean, mean)
        + 1e-12 * np.diag(second_moments.diagonal())
    )
    # Avoid inv: its multithreaded LU can deadlock in a process that has forked to start the JVM.
    inverse = np.linalg.pinv(np.eye(len(mean)) + curvature * covariance)
    return lambda gradient: np.einsum("ci,ij->cj", gradient, inverse)


def _search_in_subspace(basis: np.ndarray, search: Search) -> Search:
    """Optimise coefficients in the projected space while evaluating the loss on the source rows.

    Scores are linear in the projected features, which are linear in the source row, so the much
    larger dense rows need not be stored. The basis is orthonormal, so the penalty is unchanged.
    """

    def change_basis(values: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [values[:, 0], np.einsum("ci,ij->cj", values[:, 1:], matrix)]
        )

    point = next(search)
    while True:
        loss, gradient = yield change_basis(point, basis)
        try:
            point = search.send((loss, change_basis(gradient, basis.T)))
        except StopIteration as stop:
            return stop.value


def _merge_into_slabs(
    widths: dict[int, int], blocks: Iterable[Block]
) -> Iterator[Block]:
    """Merge adjacent blocks of the same fold, so that each has many entries per feature."""

    def merge_blocks(parts: list[Block]) -> Block:
        block = Block.stack(parts)
        return block._replace(features=SlabRows(block.features, widths[block.fold]))

    for _, fold_blocks in groupby(blocks, lambda block: block.fold):
        parts = []
        for block in fold_blocks:
            parts.append(block)
            n_rows = sum(len(part.row_ids) for part in parts)
            n_values = sum(part.features.values.size for part in parts)
            if n_rows >= _SLAB_BLOCK_ROWS or n_values >= _SLAB_BLOCK_VALUES:
                yield merge_blocks(parts)
                parts = []
        if parts:
            yield merge_blocks(parts)


def _run_searches_in_lockstep(
    blocks: DistributedBlocks,
    searches: dict[tuple, Search],
    class_weights: dict,
    preconditioner_updates: dict[tuple, list],
) -> dict:
    """Run all searches in lockstep, evaluating their next points in one pass over the blocks."""
    points = {key: next(search) for key, search in searches.items()}
    solutions, pass_counter = {}, count(1)
    while points:
        active_keys = defaultdict(list)
        for key in points:
            active_keys[key[0]].append(key)
        requests = {
            fold: [(points[key], class_weights[key]) for key in keys]
            for fold, keys in active_keys.items()
        }
        needs_curvature = next(pass_counter) in _CURVATURE_PASSES and bool(
            preconditioner_updates
        )
        for fold, sums in blocks.total(
            partial(_block_loss_and_derivatives, requests, needs_curvature)
        ).items():
            for key, result in zip(active_keys[fold], sums):
                point = points.pop(key)
                (loss,), gradient, curvature = np.split(result, [1, 1 + point.size])
                gradient = gradient.reshape(point.shape).copy()
                if preconditioner_updates:
                    # The gradient should sum to 0 over classes; nothing else damps rounding error.
                    gradient -= _average_over_classes(gradient, class_weights[key] > 0)
                if needs_curvature:
                    preconditioner_updates[key].append(
                        _hessian_preconditioner(curvature)
                    )
                gradient[:, 1:] += point[:, 1:]
                loss += (point[:, 1:] ** 2).sum() / 2
                try:
                    points[key] = searches[key].send((loss, gradient))
                except StopIteration as stop:
                    solutions[key] = stop.value
    return solutions


def _average_over_classes(values: np.ndarray, present: np.ndarray) -> np.ndarray:
    return np.outer(present, values[present].mean(axis=0))


def _block_loss_and_derivatives(
    asked: dict[int, list], is_curved: bool, block: Block
) -> np.ndarray | None:
    """Return each point's weighted log loss, flattened gradient and, optionally, curvature."""
    if block.fold not in asked:
        return None
    rows, requests = block.features, asked[block.fold]
    batches = (
        [[request] for request in requests]
        if isinstance(rows, DenseRows)
        else [requests]
    )
    results = []
    for batch in batches:
        points, class_weights = map(np.array, zip(*batch))
        coefficients = np.vstack(points)
        width = points.shape[2] - 1
        errors = rows.project(coefficients[:, 1:]) + coefficients[:, :1]
        losses, curvatures = [], []
        for point_errors, weights in zip(np.split(errors, len(batch)), class_weights):
            losses.append(_softmax_loss_in_place(point_errors, block.classes, weights))
            curvatures.append(
                _curvature(block, point_errors, weights, width) if is_curved else []
            )
            point_errors -= (
                block.classes == np.arange(N_CLASSES, dtype=np.int8)[:, None]
            )
            point_errors *= weights.take(block.classes)
        gradients = np.column_stack(
            [errors.sum(axis=1), rows.weighted_sums(errors, width)]
        )
        results.append(
            np.column_stack([losses, gradients.reshape(len(batch), -1), curvatures])
        )
    return np.vstack(results)


def _softmax_loss_in_place(
    scores: np.ndarray, classes: np.ndarray, class_weights: np.ndarray
) -> float:
    """Apply softmax to the scores in place and return the weighted log loss."""
    scores[class_weights == 0] = -np.inf
    scores -= scores.max(axis=0)
    true_class_scores = scores[classes, np.arange(len(classes))]
    normaliser = np.exp(scores, out=scores).sum(axis=0)
    scores /= normaliser
    return class_weights.take(classes) @ (np.log(normaliser) - true_class_scores)


def _curvature(
    block: Block, probabilities: np.ndarray, class_weights: np.ndarray, width: int
) -> np.ndarray:
    """Sum the rows' curvature per class pair, weighted by 1, each feature, and its square."""
    class_a, class_b = np.triu_indices(N_CLASSES, 1)
    weights = (
        probabilities[class_a]
        * probabilities[class_b]
        * class_weights.take(block.classes)
    )
    moments = (block.features.weighted_sums(weights, width, power) for power in (1, 2))
    return np.column_stack([weights.sum(axis=1), *moments]).ravel()


def _hessian_preconditioner(curvature: np.ndarray) -> Callable:
    """Approximate the inverse Hessian by treating the centred features as uncorrelated."""
    class_a, class_b = np.triu_indices(N_CLASSES, 1)
    contrasts = np.eye(N_CLASSES)[class_a] - np.eye(N_CLASSES)[class_b]
    hessians = np.einsum(
        "pj,pa,pb->jab", curvature.reshape(len(class_a), -1), contrasts, contrasts
    )
    cross_terms, squared_terms = np.split(hessians[1:], 2)
    intercept_inverse = np.linalg.pinv(hessians[0], 1e-12)
    means = cross_terms @ intercept_inverse
    eigvals, eigvecs = np.linalg.eigh(squared_terms - means @ cross_terms)
    inverses = eigvecs / (1 + np.maximum(eigvals, 0))[:, None] @ eigvecs.swapaxes(1, 2)

    def precondition(gradient: np.ndarray) -> np.ndarray:
        centred = gradient[:, 1:] - np.einsum("jab,b->aj", means, gradient[:, 0])
        slopes = np.einsum("jab,bj->aj", inverses, centred)
        intercepts = intercept_inverse @ gradient[:, 0] - np.einsum(
            "jab,aj->b", means, slopes
        )
        return np.column_stack([intercepts, slopes])

    return precondition
