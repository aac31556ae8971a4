"""Base classes defining the classifier interface used for tuning and scoring."""

from __future__ import annotations

import itertools
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, broadcast, col, expr, lit

from moodmill.config import N_CLASSES
from moodmill.linalg.blocks import Block, map_blocks
from moodmill.models.examples import INTERCEPT, Examples

_ROW_COLUMNS = ("fold", "row_id", "class_id")


def build_param_grid(**choices: Sequence) -> tuple[dict, ...]:
    """Return all combinations of the parameter values, with the last parameter varying fastest."""
    return tuple(
        dict(zip(choices, values)) for values in itertools.product(*choices.values())
    )


class ClassifierFamily(ABC):
    """A classifier type with one or more hyperparameter candidates, by default its tuning grid.

    All candidates are fitted on all folds together, so that they share passes over the data.
    """

    name: ClassVar[str]
    default_grid: ClassVar[tuple[dict, ...]]
    # Whether an extra fold is cheap enough to run the final fit together with cross-validation.
    refits_alongside: ClassVar[bool] = True

    def __init__(self, *candidates: dict):
        self.candidates = candidates or self.default_grid

    @abstractmethod
    def fit(self, examples: Examples) -> DataFrame:
        """Fit on the training rows and return the model as a DataFrame with a ``fold`` column."""

    @abstractmethod
    def predict(self, model: DataFrame, examples: Examples) -> DataFrame:
        """Classify the held-out rows with each candidate.

        Returns at least ``fold``, ``candidate`` (its index), ``row_id``, ``class_id``,
        ``predicted`` and ``probabilities``. Ties go to the lowest class id.
        """

    def fit_predict(self, examples: Examples) -> DataFrame:
        """Fit and return the held-out predictions without keeping the model."""
        return self.predict(self.fit(examples), examples)

    def keep_candidate(self, model: DataFrame, candidate: int) -> DataFrame:
        """Filter the model to one candidate, as if that candidate had been fitted alone."""
        return model.where(col("candidate") == candidate).withColumn(
            "candidate", lit(0)
        )


class AdditiveFamily(ClassifierFamily):
    """Classifiers whose class score is a sum over features.

    The model has one row per fold, candidate, class and ``rule_keys``. Its size depends on the
    feature count, not the row count, so it is broadcast. Sparse rows are exploded and joined to it,
    and dense rows are scored without a shuffle. A *slot* indexes a (candidate, class) pair.
    """

    rule_keys: ClassVar[tuple[str, ...]] = ("feature",)
    parameters: ClassVar[tuple[str, ...]] = ("coefficient",)
    # SQL template for what a feature's ``value`` adds to a score, with parameters in braces.
    contribution: ClassVar[str] = "{coefficient} * value"

    def dense_scores(
        self, values: np.ndarray, rules: dict[str, np.ndarray]
    ) -> np.ndarray:
        """Sum ``contribution`` per row and slot, given the feature value for each rule.

        Parameter arrays have shape (n_rules, n_slots). NaN represents null throughout.
        """
        return np.einsum("ij,jk->ik", values, rules["coefficient"])

    def predict(self, model: DataFrame, examples: Examples) -> DataFrame:
        """Classify held-out rows, adding the top ``score`` and ``n_features`` (rules matched)."""
        slots = range(len(self.candidates) * N_CLASSES)
        rules = model.groupBy("fold", *self.rule_keys).agg(
            *[
                expr(
                    f"max({name}) FILTER (WHERE candidate * {N_CLASSES} + class_id = {slot})"
                ).alias(f"{name}_{slot}")
                for slot in slots
                for name in self.parameters
            ]
        )
        compute_sums = self._dense_sums if examples.is_dense else self._sparse_sums
        sum_cols = [f"sum_{slot}" for slot in slots]
        score_arrays = ", ".join(
            f"array({', '.join(sum_cols[start : start + N_CLASSES])})"
            for start in slots[::N_CLASSES]
        )
        explode_expr = f"posexplode(array({score_arrays})) AS (candidate, scores)"
        exp_scores = [
            f"coalesce(exp(scores[{c}] - score), 0D)" for c in range(N_CLASSES)
        ]
        softmax_exprs = ", ".join(
            f"{term} / ({' + '.join(exp_scores)})" for term in exp_scores
        )
        return (
            compute_sums(rules, examples, slots)
            .selectExpr(*_ROW_COLUMNS, "n_features", explode_expr)
            .withColumn("score", array_max("scores"))
            .selectExpr(
                *_ROW_COLUMNS,
                "candidate",
                "int(array_position(scores, score) - 1) AS predicted",
                f"array({softmax_exprs}) AS probabilities",
                "score",
                "n_features",
            )
        )

    def _sparse_sums(
        self, rules: DataFrame, examples: Examples, slots: range
    ) -> DataFrame:
        def build_sum_expr(slot: int) -> str:
            columns = {name: f"{name}_{slot}" for name in self.parameters}
            return f"sum({self.contribution.format_map(columns)}) AS sum_{slot}"

        return (
            examples.entries(examples.held_out, *_ROW_COLUMNS)
            .join(broadcast(rules), ["fold", "feature"])
            .groupBy(*_ROW_COLUMNS)
            .agg(
                expr("int(count(*) - 1) AS n_features"),
                *map(expr, map(build_sum_expr, slots)),
            )
        )

    def _dense_sums(
        self, rules: DataFrame, examples: Examples, slots: range
    ) -> DataFrame:
        rules_by_fold = {}
        rules_pdf = rules.toArrow().to_pandas().sort_values(list(self.rule_keys))
        for fold, fold_pdf in rules_pdf.groupby("fold"):
            rules_by_fold[fold] = {
                name: fold_pdf[name].to_numpy() for name in self.rule_keys
            }
            for name in self.parameters:
                rules_by_fold[fold][name] = fold_pdf[
                    [f"{name}_{slot}" for slot in slots]
                ].to_numpy()
        broadcast_rules = examples.spark.sparkContext.broadcast(rules_by_fold)

        def score_block(block: Block) -> Iterator[dict]:
            if (fold_rules := broadcast_rules.value.get(block.fold)) is None:
                return
            values = np.insert(block.features.values, 0, 1, axis=1)
            scores = self.dense_scores(
                values.take(fold_rules["feature"] - INTERCEPT, axis=1), fold_rules
            )
            yield {
                "fold": np.full(len(scores), block.fold),
                "row_id": block.row_ids,
                "class_id": pa.array(block.classes, pa.int32(), mask=block.classes < 0),
                "n_features": np.full(len(scores), len(fold_rules["feature"]) - 1),
                **{
                    f"sum_{slot}": pa.array(scores[:, slot], from_pandas=True)
                    for slot in slots
                },
            }

        row_schema = "fold int, row_id bigint, class_id int, n_features int"
        sums_schema = ", ".join(f"sum_{slot} double" for slot in slots)
        return map_blocks(
            examples.held_out, score_block, f"{row_schema}, {sums_schema}"
        )
