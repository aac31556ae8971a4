"""DuckDB reference query for validating the chart data computed by Spark."""

from moodmill.plans.classifiers_sql import bayes_model, bayes_predictions
from moodmill.plans.corpus_sql import CLASS_TABLE
from moodmill.plans.evaluation_sql import matrix_cells
from moodmill.plans.features_sql import FINAL_TABLES

CHART_POINTS = f"""
    WITH {FINAL_TABLES}, predictions AS ({bayes_predictions(bayes_model())})
    SELECT 'class_distribution' AS chart, 'reviews' AS series, label AS x,
        count(row_id)::DOUBLE AS y
    FROM {CLASS_TABLE} LEFT JOIN corpus USING (label) GROUP BY label
    UNION ALL
    SELECT 'token_length_by_class', 'mean_tokens', label, avg(len(string_split(clean, ' ')))
    FROM {CLASS_TABLE} LEFT JOIN corpus USING (label) GROUP BY label
    UNION ALL
    SELECT 'confusion', label, predicted, n_cases FROM ({matrix_cells("predictions", "fit")})"""
