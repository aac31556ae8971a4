import random

import numpy as np
import pytest
from pyspark.sql.functions import inline

from moodmill.cluster import create_small_df
from moodmill.functions.metrics import HEADLINE_METRICS, class_reports, metrics
from moodmill.operators.probabilities import isotonic_calibration


def evaluate_on_confusion_matrix(spark, matrix: list[int], *columns):
    return (
        create_small_df(spark, [(matrix,)], "confusion array<bigint>")
        .select(*columns)
        .collect()
    )


def test_macro_f1_is_mean_of_per_class_scores(spark):
    metric_names = (*HEADLINE_METRICS, "f1_weighted", "f1_micro", "ignored_classes")
    (actual,) = evaluate_on_confusion_matrix(
        spark, [291, 0, 81, 22, 0, 31, 57, 0, 703], *metrics(*metric_names)
    )
    expected = (
        0.8388185654008439,
        0.5496877245343503,
        0.5690860215053763,
        0.5590216631726066,
    )
    assert actual[:4] == pytest.approx(expected, abs=1e-15)
    assert actual[4:] == (pytest.approx(0.819, abs=5e-4), actual.accuracy, "neutral")


def test_absent_class_is_reported_but_excluded_from_macro_average(spark):
    matrix = [2, 0, 0, 0, 0, 0, 0, 0, 3]
    assert tuple(
        evaluate_on_confusion_matrix(
            spark, matrix, *metrics("f1_macro", "recall_neutral", "ignored_classes")
        )[0]
    ) == (1, 0, "")
    assert tuple(
        evaluate_on_confusion_matrix(spark, matrix, inline(class_reports()))[1]
    ) == ("neutral", 0, 0, 0, 0, 0)


def test_isotonic_calibration_pools_adjacent_violators_across_ranges(
    spark, uncoalesced
):
    rng = random.Random(3)
    probabilities = sorted(rng.random() for _ in range(120))
    outcomes = [rng.random() < abs(probability - 0.3) for probability in probabilities]
    predictions_df = create_small_df(
        spark,
        [
            ("only", "neutral" if is_neutral else "negative", {"neutral": probability})
            for probability, is_neutral in zip(probabilities, outcomes)
        ],
        "model string, label string, "
        "probs struct<negative: double, neutral: double, positive: double>",
    )
    cumsum = np.cumsum([0, *outcomes])
    expected = [
        max(
            min(
                (cumsum[end] - cumsum[start]) / (end - start)
                for end in range(i + 1, 121)
            )
            for start in range(i + 1)
        )
        for i in range(120)
    ]
    actual = sorted(isotonic_calibration(predictions_df, ["model"]).collect())
    assert [row.calibrated for row in actual] == pytest.approx(expected)
