"""DuckDB SQL reference queries for the naive Bayes grid searches, to validate the Spark jobs."""

from moodmill.plans.classifiers_sql import (
    FITTING,
    bayes_model,
    bayes_predictions,
    gaussian_predictions,
)
from moodmill.plans.corpus_sql import deduplicate_texts, prepared
from moodmill.plans.evaluation_sql import class_metrics, matrix_cells, overall_metrics
from moodmill.plans.features_sql import FOLD_TABLES, MEAN_VECTOR_TABLES, feature_tables
from moodmill.plans.text_sql import trim_text

_ALL_FITS = "0, 1, 2, 3, 4, 5"

_BAYES_CANDIDATES = " UNION ALL ".join(
    f"""SELECT '{vectorizer}' AS vectorizer, {alpha}::DOUBLE AS alpha, *
    FROM ({bayes_predictions(bayes_model(value_col, alpha), value=value_col)})"""
    for vectorizer, value_col in (("BoW", "tf"), ("TF-IDF", "weight"))
    for alpha in (0.1, 0.5, 1.0)
)


def _grid_search(group_cols: str, param_cols: str) -> str:
    """Return SQL that scores each fold of ``predictions`` and flags each group's best candidate."""
    return f"""
        SELECT *, dense_rank() OVER (
            PARTITION BY {group_cols} ORDER BY round(cv_f1_macro, 9) DESC, {param_cols}
        ) = 1 AS is_best
        FROM (
            SELECT {group_cols}, {param_cols}, fit AS fold, n_cases AS n_held_out, f1_macro,
                avg(f1_macro) OVER (PARTITION BY {group_cols}, {param_cols}) AS cv_f1_macro
            FROM ({overall_metrics("predictions", f"{group_cols}, {param_cols}, fit")}) WHERE fit < 5
        )"""


_TUNED_TABLES = f"""
    predictions AS MATERIALIZED ({_BAYES_CANDIDATES}),
    tested AS MATERIALIZED (
        SELECT vectorizer, alpha, cv_f1_macro, label, predicted
        FROM predictions JOIN ({_grid_search("vectorizer", "alpha")}) USING (vectorizer, alpha)
        WHERE fit = 5 AND is_best AND fold = 0
    )"""

BAYES_FOLD_SCORES = f"""
    WITH {FOLD_TABLES}, predictions AS ({_BAYES_CANDIDATES}) {_grid_search("vectorizer", "alpha")}"""

TUNED_BAYES_REPORT = f"""
    WITH {feature_tables(_ALL_FITS)}, {_TUNED_TABLES}
    SELECT vectorizer, alpha, cv_f1_macro, accuracy, precision_macro, recall_macro, f1_macro,
        f1_weighted, confusion
    FROM ({overall_metrics("tested", "vectorizer, alpha, cv_f1_macro")}) JOIN (
        SELECT vectorizer, list(n_cases ORDER BY label, predicted) AS confusion
        FROM ({matrix_cells("tested", "vectorizer")}) GROUP BY vectorizer
    ) USING (vectorizer)"""

_ISSUES = f"SELECT issue_id AS row_id, {trim_text('text')} AS text, label FROM labelled_issues"

ISSUE_CLASS_METRICS = f"""
    WITH {feature_tables(_ALL_FITS, prepared(deduplicate_texts(_ISSUES)))}, {_TUNED_TABLES}
    SELECT label, coalesce(n, 0) AS train_count, support, "precision", recall, f1, alpha,
        cv_f1_macro
    FROM ({class_metrics("tested", "vectorizer, alpha, cv_f1_macro")})
    LEFT JOIN (SELECT label, count(*) AS n FROM corpus WHERE fold < 5 GROUP BY label) USING (label)
    WHERE vectorizer = 'TF-IDF'"""

_GAUSSIAN_CANDIDATES = " UNION ALL ".join(
    f"""SELECT 'pretrained' AS vectorizer, {candidate_id} AS candidate, {smoothing} AS var_smoothing, *
    FROM ({gaussian_predictions("0, 1, 2, 3, 4", smoothing)})"""
    for candidate_id, smoothing in enumerate((1e-9, 1e-8, 1e-7), 1)
)

GAUSSIAN_FOLD_SCORES = f"""
    WITH {MEAN_VECTOR_TABLES}, predictions AS ({_GAUSSIAN_CANDIDATES})
    SELECT * EXCLUDE (vectorizer) FROM ({_grid_search("vectorizer", "candidate, var_smoothing")})"""

_UNDERSAMPLED = f"""(
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY fit, label) AS m FROM {FITTING})
    QUALIFY row_number() OVER (PARTITION BY fit, label ORDER BY md5('42:undersample:' || row_id))
        <= min(m) OVER (PARTITION BY fit)
)"""

_RESAMPLED_CANDIDATES = " UNION ALL ".join(
    f"""SELECT '{strategy}' AS strategy, * FROM ({bayes_predictions(bayes_model(fitting=train_sql))})
    JOIN (SELECT fit, count(*) AS n_fit FROM {train_sql} GROUP BY fit) USING (fit)"""
    for strategy, train_sql in (("none", FITTING), ("undersample", _UNDERSAMPLED))
)

RESAMPLED_FOLD_SCORES = f"""
    WITH {FOLD_TABLES}, predictions AS ({_RESAMPLED_CANDIDATES})
    SELECT strategy, fit AS fold, n_fit, n_cases AS n_held_out, accuracy, f1_macro, recall_neutral
    FROM ({overall_metrics("predictions", "strategy, fit, n_fit")})"""
