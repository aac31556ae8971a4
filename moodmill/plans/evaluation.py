"""Jobs that evaluate classifiers from the prediction log.

A classifier is a (vectorizer, model) pair. The log may contain duplicate entries and invalid
labels; both are dropped before evaluation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    expr,
    first,
    get,
    inline,
    lit,
    min_by,
    stddev,
)

from moodmill.cluster import checkpointed
from moodmill.functions.labels import class_id, is_valid_label
from moodmill.functions.metrics import (
    CLASS_RECALLS,
    HEADLINE_METRICS,
    class_reports,
    confusion,
    confusion_cells,
    metric,
    metrics,
    rank_by_f1,
)
from moodmill.models.representations import BOW, PRETRAINED, TFIDF, TRAINED
from moodmill.operators import probabilities
from moodmill.operators.bootstrap import resampled_confusions
from moodmill.sources.tables import read_table

CLASSIFIER = ("vectorizer", "model")

# Critical z-value for a two-sided 95% confidence interval.
_Z_CRITICAL = 1.96

_PIVOT_COLUMNS = {
    BOW: "bow",
    TFIDF: "tfidf",
    TRAINED: "word2vec",
    PRETRAINED: "word2vec_pretrained",
}


def _entries(log: DataFrame, splits: list[str], *columns: str) -> DataFrame:
    """Return deduplicated log entries with valid labels for the given splits.

    Duplicates are exact copies, so it is safe to filter and project before deduplicating.
    """
    filtered = log.filter(col("split").isin(splits) & is_valid_label("label"))
    return filtered.select(
        "entry_id", *CLASSIFIER, "split", "label", *columns
    ).distinct()


def _read_predictions(
    spark: SparkSession, data_dir: str, splits: list[str], *columns: str
) -> DataFrame:
    log = read_table(spark, data_dir, "prediction_log").filter(
        is_valid_label("predicted")
    )
    encoded_labels = {"class_id": class_id("label"), "predicted": class_id("predicted")}
    return _entries(log, splits, "predicted", *columns).withColumns(encoded_labels)


def _build_confusion_matrices(
    spark: SparkSession, data_dir: str, *splits: str
) -> DataFrame:
    return (
        _read_predictions(spark, data_dir, list(splits))
        .groupBy(*CLASSIFIER, "split")
        .agg(confusion())
    )


def _read_probabilities(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return _entries(read_table(spark, data_dir, "prediction_log"), [split], "probs")


def confusion_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all nine cells of each classifier's confusion matrix on the test set."""
    return _build_confusion_matrices(spark, data_dir, "test").select(
        *CLASSIFIER, inline(confusion_cells())
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's per-class precision, recall, F1 and support on the test set."""
    return _build_confusion_matrices(spark, data_dir, "test").select(
        *CLASSIFIER, inline(class_reports())
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank classifiers by test macro-F1 and report accuracy and the other averaged metrics."""
    metric_columns = metrics("n_cases", *HEADLINE_METRICS, "f1_weighted", "f1_micro")
    scores = _build_confusion_matrices(spark, data_dir, "test").select(
        *CLASSIFIER, *metric_columns
    )
    return scores.withColumn("place", rank_by_f1(*CLASSIFIER))


def ranking_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap standard errors for each macro-F1 and its gap to the best; flag significant gaps.

    The bootstrap is paired: it resamples cases rather than log entries, so errors shared between
    classifiers cancel in the gap. The best classifier is chosen on the full test set and stays
    fixed across resamples.
    """
    entries = checkpointed(_read_predictions(spark, data_dir, ["test"], "case_id"))
    observed = (
        entries.groupBy(*CLASSIFIER)
        .agg(confusion())
        .select(*CLASSIFIER, metric("f1_macro"))
    )
    ranked = observed.withColumn("place", rank_by_f1(*CLASSIFIER)).withColumn(
        "gap", first("f1_macro").over(Window.orderBy("place")) - col("f1_macro")
    )
    leader_f1 = min_by("f1_drawn", "place").over(Window.partitionBy("resample"))
    # Round the standard deviation to remove floating-point noise caused by summation order.
    std_errors = [
        F.round(stddev(f"{c}_drawn"), 10).alias(f"{c}_error") for c in ("f1", "gap")
    ]
    return (
        resampled_confusions(entries, CLASSIFIER)
        .select(*CLASSIFIER, "resample", metric("f1_macro").alias("f1_drawn"))
        .join(ranked, list(CLASSIFIER))
        .withColumn("gap_drawn", leader_f1 - col("f1_drawn"))
        .groupBy(ranked.columns)
        .agg(*std_errors)
        .select(*CLASSIFIER, "place", "f1_macro", "f1_error", "gap", "gap_error")
        .withColumn("clearly_behind", col("gap") > _Z_CRITICAL * col("gap_error"))
    )


def metric_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each model's macro-F1 and accuracy by vectorizer and add the best one per row."""
    pivot_columns = [
        expr(f"max(if(vectorizer = '{vectorizer}', value, NULL)) AS {column}")
        for vectorizer, column in _PIVOT_COLUMNS.items()
    ]
    rounded = array(*[F.round(column, 9) for column in _PIVOT_COLUMNS.values()])
    best_position = array_position(rounded, array_max(rounded)).cast("int")
    return (
        _build_confusion_matrices(spark, data_dir, "test")
        .select(*CLASSIFIER, *metrics("f1_macro", "accuracy"))
        .unpivot(list(CLASSIFIER), None, "metric", "value")
        .groupBy("metric", "model")
        .agg(*pivot_columns)
        .withColumn(
            "best_vectorizer", get(lit(list(_PIVOT_COLUMNS)), best_position - 1)
        )
    )


def ignored_class_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the classes each classifier never predicts, which accuracy alone can hide."""
    audit_columns = metrics(
        "accuracy", "majority_share", *CLASS_RECALLS, "ignored_classes"
    )
    return _build_confusion_matrices(spark, data_dir, "test").select(
        *CLASSIFIER, *audit_columns
    )


def generalisation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overfitting as each classifier's train score minus its test score."""
    metric_names = ("n_cases", "accuracy", "f1_macro")
    return (
        _build_confusion_matrices(spark, data_dir, "train", "test")
        .select(*CLASSIFIER, "split", *metrics(*metric_names))
        .groupBy(*CLASSIFIER)
        .pivot("split", ["train", "test"])
        .agg(*[F.max(name).alias(name) for name in metric_names])
        .selectExpr(
            *CLASSIFIER,
            "zeroifnull(train_n_cases) AS n_train",
            "zeroifnull(test_n_cases) AS n_test",
            "train_accuracy",
            "test_accuracy",
            "train_accuracy - test_accuracy AS accuracy_gap",
            "train_f1_macro",
            "test_f1_macro",
            "train_f1_macro - test_f1_macro AS f1_gap",
        )
    )


def precision_recall_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each classifier's per-class test precision and recall at every threshold."""
    return probabilities.precision_recall(
        _read_probabilities(spark, data_dir, "test"), CLASSIFIER
    )


def neutral_threshold_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the minority neutral class threshold on validation data and evaluate on test data."""
    validation, test = (
        _read_probabilities(spark, data_dir, split) for split in ("validation", "test")
    )
    return probabilities.tune_neutral_threshold(validation, test, CLASSIFIER)


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the logged probabilities with isotonic regression on the validation set."""
    validation = _read_probabilities(spark, data_dir, "validation")
    return probabilities.isotonic_calibration(validation, CLASSIFIER)
