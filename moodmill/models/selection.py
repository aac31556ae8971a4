"""Hyperparameter tuning: cross-validate all candidates, refit the best, and test it once."""

from __future__ import annotations

from dataclasses import dataclass
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from moodmill.cluster import checkpointed
from moodmill.config import N_CLASSES, TEST_FOLD
from moodmill.functions.metrics import confusion, metrics
from moodmill.models.examples import Examples, FeatureKind
from moodmill.models.family import ClassifierFamily
from moodmill.models.logistic import LogisticRegression
from moodmill.models.naive_bayes import GaussianNaiveBayes, MultinomialNaiveBayes
from moodmill.models.trees.adaboost import AdaBoost
from moodmill.models.trees.families import DecisionTree, RandomForest

_MIN_PROBABILITY = 1e-15


def get_classifier_families(kind: FeatureKind) -> list[ClassifierFamily]:
    """Return the five families with default grids, using Gaussian naive Bayes for dense vectors."""
    naive_bayes = (
        GaussianNaiveBayes() if kind is FeatureKind.DENSE else MultinomialNaiveBayes()
    )
    return [
        naive_bayes,
        DecisionTree(),
        RandomForest(),
        AdaBoost(),
        LogisticRegression(),
    ]


class FoldScores(NamedTuple):
    """Evaluation metrics for one fold. The defaults represent an empty fold."""

    n_held_out: int = 0
    accuracy: float = 0.0
    f1_macro: float = 0.0
    recall_neutral: float = 0.0
    log_loss: float | None = None


@dataclass(frozen=True)
class ValidationResult:
    """A candidate's hyperparameters and per-fold scores."""

    params: dict
    folds: list[FoldScores]

    @property
    def fold_scores(self) -> list[float]:
        return [fold.f1_macro for fold in self.folds]

    @property
    def cv_f1_macro(self) -> float:
        return fmean(self.fold_scores)


def cross_validate(
    family: ClassifierFamily, examples: Examples, model: DataFrame | None = None
) -> list[ValidationResult]:
    """Score every candidate on the training folds, fitting first unless ``model`` is provided."""
    folds = [fold for fold in examples.widths if fold != TEST_FOLD]
    examples = examples.only(*folds)
    if model is None:
        predictions = family.fit_predict(examples)
    else:
        predictions = family.predict(model.filter(col("fold").isin(*folds)), examples)
    log_loss = expr(f"avg(-ln(greatest(probabilities[class_id], {_MIN_PROBABILITY})))")
    metrics_df = (
        predictions.groupBy("candidate", "fold")
        .agg(confusion(), log_loss.alias("log_loss"))
        .select(
            "candidate",
            "fold",
            *metrics("n_cases", "accuracy", "f1_macro", "recall_neutral"),
            "log_loss",
        )
    )
    scores_by_key = {
        (i, fold): FoldScores(*scores) for i, fold, *scores in metrics_df.collect()
    }
    return [
        ValidationResult(
            params, [scores_by_key.get((i, fold), FoldScores()) for fold in folds]
        )
        for i, params in enumerate(family.candidates)
    ]


def best_candidate_index(cv_results: list[ValidationResult]) -> int:
    """Return the index of the first candidate with the highest mean macro-F1, to nine decimals."""
    scores = [round(result.cv_f1_macro, 9) for result in cv_results]
    return scores.index(max(scores))


@dataclass(frozen=True)
class TuningResult:
    """A family's best candidate, refitted model (if kept), CV score and test confusion matrix."""

    family: ClassifierFamily
    model: DataFrame | None
    cv_f1_macro: float
    confusion: list[int]

    @property
    def params(self) -> dict:
        return self.family.candidates[0]


def tune(
    family: ClassifierFamily, examples: Examples, keep_model: bool = True
) -> TuningResult:
    """Select the best candidate using only the training folds, then evaluate it on the test fold.

    A forest is much larger than its training data, so without ``keep_model`` it is evaluated
    during training instead of being stored.
    """
    fitted = checkpointed(family.fit(examples)) if family.refits_alongside else None
    cv_results = cross_validate(family, examples, fitted)
    best_idx = best_candidate_index(cv_results)

    best_estimator = type(family)(family.candidates[best_idx])
    final_examples = examples.only(TEST_FOLD)
    if fitted is not None:
        model = family.keep_candidate(fitted.filter(col("fold") == TEST_FOLD), best_idx)
    else:
        model = checkpointed(best_estimator.fit(final_examples)) if keep_model else None
    predictions = (
        best_estimator.fit_predict(final_examples)
        if model is None
        else best_estimator.predict(model, final_examples)
    )
    confusion_matrix = predictions.agg(confusion()).first().confusion
    return TuningResult(
        best_estimator, model, cv_results[best_idx].cv_f1_macro, confusion_matrix
    )


def evaluate(family: ClassifierFamily, examples: Examples) -> dict[int, list[int]]:
    """Fit a single candidate on every fold and return each fold's held-out confusion matrix."""
    predictions = family.predict(family.fit(examples), examples)
    confusion_by_fold = dict(predictions.groupBy("fold").agg(confusion()).collect())
    return {
        fold: confusion_by_fold.get(fold, [0] * N_CLASSES**2)
        for fold in examples.widths
    }
