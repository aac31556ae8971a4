"""Brute-force reference implementations of the models, operating on the full raw matrix."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def gini(weights: np.ndarray) -> float:
    return 1 - ((weights / weights.sum()) ** 2).sum()


def best_split(matrix, classes, weights, min_leaf: int = 1) -> tuple[int, float] | None:
    candidates = []
    for feature, column in enumerate(matrix.T):
        values = np.unique(column)
        for threshold in (values[1:] + values[:-1]) / 2:
            masks = column <= threshold, column > threshold
            if min(map(np.sum, masks)) >= min_leaf:
                totals = [
                    np.bincount(classes[mask], weights[mask], 3) for mask in masks
                ]
                candidates.append(
                    (
                        sum(gini(t) * t.sum() for t in totals) / weights.sum(),
                        feature,
                        threshold,
                    )
                )
    min_impurity = min(candidates, default=[0])[0]
    return next(
        (split[1:] for split in candidates if split[0] <= min_impurity + 1e-12), None
    )


@dataclass
class Node:
    counts: np.ndarray
    split: tuple[int, float] | None = None
    children: tuple = ()

    def walk(self, path: str = "T"):
        yield path, self
        for side, child in zip("LR", self.children):
            yield from child.walk(path + side)

    def size(self) -> int:
        return sum(1 for _ in self.walk())

    def cost(self) -> float:
        return gini(self.counts) * self.counts.sum()

    def leaf_costs(self) -> list[float]:
        return [node.cost() for _, node in self.walk() if not node.children]

    def predict(self, row: np.ndarray) -> int:
        if not self.children:
            return int(self.counts.argmax())
        return self.children[int(row[self.split[0]] > self.split[1])].predict(row)

    def prune_weakest(self, max_alpha: float = math.inf) -> float | None:
        """Prune the internal nodes with the lowest effective alpha, if at most ``max_alpha``."""
        nodes = [node for _, node in self.walk() if node.children]
        gains_per_split = [
            (node.cost() - sum(node.leaf_costs())) / (len(node.leaf_costs()) - 1)
            for node in nodes
        ]
        alphas = np.array(gains_per_split) / self.counts.sum()
        if not nodes or alphas.min() > max_alpha + 1e-12:
            return None
        for node, alpha in zip(nodes, alphas):
            if alpha <= alphas.min() + 1e-12:
                node.split, node.children = None, ()
        return alphas.min() if alphas.min() >= 1e-12 else 0.0


def grow(matrix, classes, max_depth: float = math.inf, min_leaf: int = 1) -> Node:
    counts = np.bincount(classes, minlength=3)
    can_split = max_depth > 0 and counts.max() < len(classes)
    split = (
        best_split(matrix, classes, np.ones(len(classes)), min_leaf)
        if can_split
        else None
    )
    if split is None:
        return Node(counts)
    right = matrix[:, split[0]] > split[1]
    children = (
        grow(matrix[mask], classes[mask], max_depth - 1, min_leaf)
        for mask in (~right, right)
    )
    return Node(counts, split, tuple(children))


def adaboost(matrix, classes, n_rounds: int, learning_rate: float) -> list[tuple]:
    """Return the fitted stumps as (feature, threshold, left class, right class, error, weight)."""
    weights, stumps = np.ones(len(classes)), []
    for _ in range(n_rounds):
        feature, threshold = best_split(matrix, classes, weights)
        right = matrix[:, feature] > threshold
        leaves = [
            np.bincount(classes[mask], weights[mask], 3).argmax()
            for mask in (~right, right)
        ]
        misclassified = np.where(right, leaves[1], leaves[0]) != classes
        error = weights[misclassified].sum() / weights.sum()
        vote = learning_rate * (
            math.log((1 - error) / error) + math.log(len(set(classes)) - 1)
        )
        stumps.append((feature, threshold, *leaves, error, vote))
        weights[misclassified] *= math.exp(vote)
    return stumps


def adaboost_predict(stumps: list[tuple], matrix) -> np.ndarray:
    votes = np.zeros((len(matrix), 3))
    for feature, threshold, left, right, _, vote in stumps:
        votes[
            np.arange(len(matrix)),
            np.where(matrix[:, feature] > threshold, right, left),
        ] += vote
    return votes.argmax(axis=1)


def newton_tree(matrix, residuals, hessians, depth: int) -> np.ndarray:
    """Fit a least-squares regression tree and return each row's leaf value."""
    splits = [column > value for column in matrix.T for value in np.unique(column)[:-1]]
    if not depth or not splits:
        return np.full(len(matrix), residuals.sum() / hessians.sum())
    right = max(
        splits,
        key=lambda mask: sum(residuals[m].sum() ** 2 / m.sum() for m in (mask, ~mask)),
    )
    values = np.empty(len(matrix))
    for mask in (right, ~right):
        values[mask] = newton_tree(
            matrix[mask], residuals[mask], hessians[mask], depth - 1
        )
    return values


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def logistic_minimiser(matrix, classes, weights) -> np.ndarray:
    """Fit by damped Newton steps; return (1 + features, classes) coefficients, intercepts first."""
    design = np.column_stack([np.ones(len(matrix)), matrix])
    penalty = np.repeat([1e-9] + [1] * matrix.shape[1], 3)
    solution = np.zeros((design.shape[1], 3))
    for _ in range(60):
        p = softmax(design @ solution)
        errors = weights[:, None] * (p - np.eye(3)[classes])
        gradient = (design.T @ errors).ravel() + penalty * solution.ravel()
        curvature = weights[:, None, None] * (
            p[:, :, None] * (np.eye(3) - p[:, None, :])
        )
        hessian = np.einsum("ni,nj,nab->iajb", design, design, curvature, optimize=True)
        hessian = hessian.reshape(len(penalty), -1) + np.diag(penalty)
        solution -= 0.5 * np.linalg.solve(hessian, gradient).reshape(solution.shape)
    return solution - solution.mean(axis=1, keepdims=True)
