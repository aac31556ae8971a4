"""Stratified train/test splits and cross-validation folds, assigned deterministically by row id."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from moodmill.config import CLASSES, CV_FOLDS, SEED, TEST_FOLD, TEST_FRACTION
from moodmill.functions.draws import random_key
from moodmill.functions.labels import class_id
from moodmill.operators.ordering import build_sample_filter, with_random_rank


def train_quotas(
    class_sizes: dict[str, int], test_share: Fraction = TEST_FRACTION
) -> dict[str, int]:
    """Allocate train row counts to classes using the largest-remainder method."""
    n_rows = sum(class_sizes.values())
    n_train = n_rows - math.ceil(n_rows * test_share)
    quotas = {label: n_train * size // n_rows for label, size in class_sizes.items()}
    by_remainder = sorted(
        quotas,
        key=lambda label: (
            -(n_train * class_sizes[label] % n_rows),
            CLASSES.index(label),
        ),
    )
    for label in by_remainder[: n_train - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def with_split(
    df: DataFrame,
    id_col: str = "row_id",
    test_share: Fraction = TEST_FRACTION,
    salt: str = "split",
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test'), stratified by label."""
    in_train = build_sample_filter(
        df,
        col("label"),
        random_key(salt, id_col, seed=seed),
        lambda sizes: train_quotas(sizes, test_share),
    )
    return df.withColumn("split", when(in_train, "train").otherwise("test"))


def with_fold(
    df: DataFrame,
    id_col: str = "row_id",
    seed: int = SEED,
    n_folds: int = len(CV_FOLDS),
) -> DataFrame:
    """Add ``fold``, assigning train rows round-robin by class and test rows to ``TEST_FOLD``."""
    ranked = with_random_rank(
        df.withColumn("_class", class_id("label")),
        "_turn",
        random_key("fold", id_col, seed=seed),
        id_col,
        within=["split"],
        first_by=["_class"],
    )
    fold_expr = f"if(split = 'train', int(_turn % {n_folds}), {TEST_FOLD}) AS fold"
    return ranked.select(*df.columns, expr(fold_expr))


def expand_folds(df: DataFrame, folds: Sequence[int]) -> DataFrame:
    """Replicate each row for every fit that uses it, with one fit per held-out fold in ``folds``."""
    fold_expr = f"explode(array({', '.join(map(str, folds))})) AS fold"
    return with_held_out(
        df.withColumnRenamed("fold", "own_fold").selectExpr("*", fold_expr)
    )


def with_held_out(df: DataFrame) -> DataFrame:
    """Replace ``own_fold`` with ``held_out``, which flags the evaluation rows for ``fold``.

    All other rows are used for training. Test rows are kept only for the fit that holds them out.
    """
    eligible = df.filter(f"own_fold != {TEST_FOLD} OR fold = {TEST_FOLD}")
    return eligible.selectExpr("* EXCEPT (own_fold)", "own_fold = fold AS held_out")


def with_shuffle_position(
    df: DataFrame, id_col: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Add ``place``, the row's zero-based position in a reproducible random order."""
    return with_random_rank(
        df, "place", random_key("shuffle", id_col, seed=seed), id_col
    )
