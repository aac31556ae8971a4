"""Precision-recall curves, threshold tuning and calibration from logged class probabilities.

Predictions are first aggregated by distinct probability. The counts are then range-partitioned,
so neither a high-volume classifier nor unrounded probabilities can overload a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
)

from moodmill.cluster import Lookup, checkpointed, ship_library
from moodmill.config import CLASSES, N_CLASSES
from moodmill.functions.labels import class_id
from moodmill.functions.metrics import confusion, metric, safe_divide
from moodmill.operators.ordering import with_range_partition, with_running_totals

# Sentinel threshold above any valid probability.
UNREACHABLE_THRESHOLD = 2.0

_NEGATIVE, _NEUTRAL, _POSITIVE = range(N_CLASSES)


def _outcomes_by_probability(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``n_cases`` and ``n_target`` per ``target`` class and valid ``probability``."""
    stack_args = ", ".join(f"'{name}', probs.{name}" for name in CLASSES)
    return (
        predictions.selectExpr(
            *by, "label", f"stack({N_CLASSES}, {stack_args}) AS (target, probability)"
        )
        .filter("probability BETWEEN 0 AND 1")
        .groupBy(*by, "target", "probability")
        .agg(count("*").alias("n_cases"), expr("count_if(label = target) AS n_target"))
    )


def precision_recall(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute one-vs-rest precision and recall, using each distinct probability as a threshold."""
    counts = _outcomes_by_probability(predictions, by)
    totals = with_running_totals(
        counts, [*by, "target"], desc("probability"), ["n_cases", "n_target"]
    )
    return totals.select(
        *by,
        "target",
        col("probability").alias("threshold"),
        col("running_n_cases").alias("n_flagged"),
        col("running_n_target").alias("n_correct"),
        safe_divide("running_n_target", "running_n_cases").alias("precision"),
        safe_divide("running_n_target", "total_n_target").alias("recall"),
    )


def tune_neutral_threshold(
    validation: DataFrame, test: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Find the probability threshold for predicting 'neutral' that maximises validation macro-F1.

    Below the threshold, the more probable of the other two classes is predicted. Running totals
    give the confusion matrix for every threshold in one pass. Ties go to the highest threshold.
    """

    def prepare_predictions(df: DataFrame) -> DataFrame:
        all_valid = " AND ".join(f"probs.{name} BETWEEN 0 AND 1" for name in CLASSES)
        return df.filter(all_valid).select(
            *by,
            class_id("label").alias("class_id"),
            col("probs.neutral").alias("p_neutral"),
            expr(
                f"if(probs.negative >= probs.positive, {_NEGATIVE}, {_POSITIVE}) AS otherwise"
            ),
        )

    conditions = {
        f"n_{actual}_{fallback}": f"class_id = {actual} AND otherwise = {fallback}"
        for actual in range(N_CLASSES)
        for fallback in (_NEGATIVE, _POSITIVE)
    }
    counts = (
        prepare_predictions(validation)
        .withColumn(
            "threshold", explode(array("p_neutral", lit(UNREACHABLE_THRESHOLD)))
        )
        .groupBy(*by, "threshold")
        .agg(
            *[
                expr(f"count_if({condition} AND threshold <= 1) AS {col_name}")
                for col_name, condition in conditions.items()
            ]
        )
    )
    confusion_sql = ", ".join(
        f"total_{neg_col} - running_{neg_col}, running_{neg_col} + running_{pos_col}, "
        f"total_{pos_col} - running_{pos_col}"
        for neg_col, pos_col in zip(list(conditions)[::2], list(conditions)[1::2])
    )
    best_thresholds = checkpointed(
        with_running_totals(counts, by, desc("threshold"), list(conditions))
        .selectExpr(*by, "threshold", f"array({confusion_sql}) AS confusion")
        .select(*by, "threshold", metric("f1_macro"))
        .groupBy(*by)
        .agg(expr("max(struct(round(f1_macro, 9), threshold, f1_macro)) AS best"))
        .selectExpr(*by, "best.threshold", "best.f1_macro AS validation_f1_macro")
    )
    test_metrics = (
        Lookup.measure(best_thresholds, octet_length(concat_ws("", *by)))
        .join(prepare_predictions(test), list(by), "inner", ["p_neutral"])
        .withColumn(
            "predicted", expr(f"if(p_neutral >= threshold, {_NEUTRAL}, otherwise)")
        )
        .groupBy(*by)
        .agg(confusion())
        .select(
            *by,
            metric("f1_macro").alias("test_f1_macro"),
            metric("recall_neutral").alias("test_recall_neutral"),
        )
    )
    return best_thresholds.join(test_metrics, list(by), "left")


def _pool_violators(
    n_cases: list[int], n_target: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators (PAVA) and return each input's pool id and pooled frequency."""
    pools = []
    for cases, positives in zip(n_cases, n_target):
        size = 1
        while pools and pools[-1][1] * cases >= positives * pools[-1][0]:
            prev_cases, prev_positives, prev_size = pools.pop()
            cases = cases + prev_cases
            positives = positives + prev_positives
            size = size + prev_size
        pools.append((cases, positives, size))
    cases, positives, sizes = np.array(pools).T
    return np.repeat(np.arange(len(pools)), sizes), np.repeat(positives / cases, sizes)


def isotonic_calibration(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a least-squares isotonic regression of observed frequency on probability, per class.

    Adjacent violators can be pooled in any order, so each range partition is pooled independently
    and a second stage merges only the resulting pools. That stage is small: pool frequencies are
    distinct fractions, so a range of n predictions yields at most about n^(2/3) pools.
    """
    ship_library(predictions.sparkSession)
    curve_keys = [*by, "target"]
    pool_keys = [*curve_keys, "range_no", "pool"]

    def assign_pools(table: pa.Table) -> pa.Table:
        table = table.sort_by("probability")
        pool_ids, _ = _pool_violators(
            table["n_cases"].to_pylist(), table["n_target"].to_pylist()
        )
        return table.append_column("pool", pa.array(pool_ids))

    def calibrate_pools(table: pa.Table) -> pa.Table:
        table = table.sort_by([("range_no", "ascending"), ("pool", "ascending")])
        _, fitted = _pool_violators(
            table["n_cases"].to_pylist(), table["n_target"].to_pylist()
        )
        return table.append_column("calibrated", pa.array(fitted))

    partitioned = with_range_partition(
        _outcomes_by_probability(predictions, by), curve_keys, col("probability")
    )
    pooled = checkpointed(
        partitioned.groupBy(*curve_keys, "range_no").applyInArrow(
            assign_pools, f"{partitioned.schema.toDDL()}, pool bigint"
        )
    )
    pool_counts = pooled.groupBy(*pool_keys).agg(
        F.sum("n_cases").alias("n_cases"), F.sum("n_target").alias("n_target")
    )
    calibrated = pool_counts.groupBy(*curve_keys).applyInArrow(
        calibrate_pools, f"{pool_counts.schema.toDDL()}, calibrated double"
    )
    return pooled.join(
        calibrated.select(*pool_keys, "calibrated"), pool_keys
    ).selectExpr(
        *curve_keys,
        "probability AS raw_probability",
        "n_cases",
        "n_target",
        "calibrated",
    )
