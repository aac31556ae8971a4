"""Naive Bayes classifiers, fitted with a single aggregation.

The window functions run over the aggregated model, whose size is bounded by the feature count.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, lit, posexplode, var_pop

from moodmill.cluster import create_small_df
from moodmill.config import N_CLASSES
from moodmill.models.examples import INTERCEPT, Examples
from moodmill.models.family import AdditiveFamily, build_param_grid


class MultinomialNaiveBayes(AdditiveFamily):
    """Naive Bayes for counts and TF-IDF weights. ``alpha`` smooths likelihoods but not priors."""

    name = "NaiveBayes"
    default_grid = build_param_grid(alpha=(0.1, 0.5, 1.0))

    def fit(self, examples: Examples) -> DataFrame:
        """Fit ``coefficient`` as each feature's log likelihood, or the intercept's log prior."""
        zero_entries = (
            create_small_df(
                examples.spark, examples.widths.items(), "fold int, width int"
            )
            .selectExpr("fold", f"explode(sequence({INTERCEPT}, width - 1)) AS feature")
            .selectExpr(
                "*", f"explode(sequence(0, {N_CLASSES - 1})) AS class_id", "0D AS value"
            )
        )
        row_count_expr = f"sum(if(feature = {INTERCEPT}, weight_sum, 0))"
        class_window = "OVER (PARTITION BY fold, class_id)"
        alphas = lit([float(candidate["alpha"]) for candidate in self.candidates])
        return (
            examples.entries(examples.fitting, "fold", "class_id")
            .unionByName(zero_entries)
            .groupBy("fold", "class_id", "feature")
            .agg(F.sum("value").alias("weight_sum"))
            .selectExpr("*", f"{row_count_expr} OVER (PARTITION BY fold) AS all_rows")
            .selectExpr(
                "*",
                f"{row_count_expr} {class_window} AS class_rows",
                f"sum(if(feature = {INTERCEPT}, 0, weight_sum)) {class_window} AS class_weight",
                f"count(*) {class_window} - 1 AS width",
            )
            .filter("class_rows > 0")
            .select("*", posexplode(alphas).alias("candidate", "alpha"))
            .selectExpr(
                "fold",
                "candidate",
                "class_id",
                "feature",
                "weight_sum",
                f"""ln(if(
                    feature = {INTERCEPT},
                    class_rows / all_rows,
                    (weight_sum + alpha) / (class_weight + alpha * width)
                )) AS coefficient""",
            )
        )


class GaussianNaiveBayes(AdditiveFamily):
    """Naive Bayes for dense vectors.

    ``var_smoothing`` times the largest feature variance is added to every variance.
    """

    name = "NaiveBayes"
    default_grid = build_param_grid(var_smoothing=(1e-9, 1e-8, 1e-7))
    parameters = ("coefficient", "mean", "steepness")
    contribution = "{coefficient} - {steepness} * (value - {mean}) * (value - {mean})"

    def dense_scores(
        self, values: np.ndarray, rules: dict[str, np.ndarray]
    ) -> np.ndarray:
        scores = [
            coefficient.sum()
            - np.einsum("ij,j->i", (values - mean) ** 2, half_precision)
            for coefficient, mean, half_precision in zip(
                *(rules[name].T for name in self.parameters)
            )
        ]
        return np.column_stack(scores)

    def fit(self, examples: Examples) -> DataFrame:
        """Fit per-class Gaussians, or only class priors if all training vectors are identical."""
        feature_window = "OVER (PARTITION BY fold, feature)"
        smoothings = lit(
            [float(candidate["var_smoothing"]) for candidate in self.candidates]
        )
        is_prior = f"feature = {INTERCEPT}"
        return (
            examples.entries(examples.fitting, "fold", "class_id")
            .groupBy("fold", "class_id", "feature")
            .agg(
                count("*").alias("n_rows"),
                avg("value").alias("mean"),
                var_pop("value").alias("variance"),
                F.min("value").alias("lowest"),
                F.max("value").alias("highest"),
            )
            .repartition("fold")
            .selectExpr(
                "*",
                f"n_rows / sum(n_rows) {feature_window} AS share",
                f"min(lowest) {feature_window} < max(highest) {feature_window} AS varies",
            )
            .selectExpr("*", f"mean - sum(share * mean) {feature_window} AS shift")
            .selectExpr(
                "*",
                f"sum(share * (variance + shift * shift)) {feature_window} AS overall",
            )
            .selectExpr(
                "*", "max(if(varies, overall, 0)) OVER (PARTITION BY fold) AS largest"
            )
            .filter(f"{is_prior} OR largest > 0")
            .select("*", posexplode(smoothings).alias("candidate", "smoothing"))
            .withColumn("variance", expr("variance + smoothing * largest"))
            .selectExpr(
                "fold",
                "candidate",
                "class_id",
                "feature",
                "mean",
                f"if({is_prior}, ln(share), -ln(2 * pi() * variance) / 2) AS coefficient",
                f"if({is_prior}, 0D, 1 / (2 * variance)) AS steepness",
            )
        )
