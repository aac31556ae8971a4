"""DuckDB reference queries for validating the Spark scoring jobs."""

from moodmill.plans.classifiers_sql import bayes_model, bayes_predictions
from moodmill.plans.corpus_sql import CLASS_TABLE
from moodmill.plans.features_sql import FINAL_TABLES, tfidf_weights
from moodmill.plans.text_sql import normalise_texts, term_frequencies


def score_texts(query: str) -> str:
    """Build SQL to score a query of ``row_id, text, label`` with the model trained on reviews."""
    return f"""
        WITH {FINAL_TABLES},
        new_texts AS MATERIALIZED (SELECT *, 5 AS fit FROM ({query})),
        new_clean AS ({normalise_texts("new_texts", "row_id", "text")}),
        new_frequencies AS ({term_frequencies("new_clean")}),
        new_features AS MATERIALIZED ({tfidf_weights("new_frequencies")})
        SELECT * EXCLUDE (n), coalesce(n, 0)::INT AS n_terms,
            greatest(p_negative, p_neutral, p_positive) AS confidence
        FROM ({bayes_predictions(bayes_model(), "new_texts", "new_features")})
        LEFT JOIN (SELECT row_id, count(*) AS n FROM new_features GROUP BY row_id) USING (row_id)"""


_SCORED_ISSUES = score_texts(
    "SELECT issue_id AS row_id, text, label FROM labelled_issues"
)

SCORED_REVIEWS = f"""
    SELECT row_id, n_terms, predicted, confidence
    FROM ({score_texts("SELECT row_id, content AS text, '' AS label FROM reviews")})"""

ISSUE_CONFUSION = f"""
    SELECT label, predicted, count(row_id) AS n_issues,
        count(*) FILTER (n_terms = 0) AS n_without_terms, avg(confidence) AS mean_confidence
    FROM (SELECT label, unnest(['negative', 'neutral', 'positive']) AS predicted FROM {CLASS_TABLE})
    LEFT JOIN ({_SCORED_ISSUES}) USING (label, predicted) GROUP BY label, predicted"""

MOST_NEGATIVE_ISSUES = f"""
    SELECT issue_id, app_id,
        row_number() OVER (PARTITION BY app_id ORDER BY round(p_negative, 6) DESC, issue_id)::INT
            AS place,
        p_negative
    FROM ({_SCORED_ISSUES}) JOIN labelled_issues ON issue_id = row_id
    WHERE n_terms > 0 AND predicted = 'negative' QUALIFY place <= 10"""
