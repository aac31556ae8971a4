"""DuckDB reference queries for validating the Spark feature jobs."""

from moodmill.plans.corpus_sql import FOLDED_CORPUS
from moodmill.plans.ingest_sql import USABLE_WORD_VECTORS
from moodmill.plans.text_sql import term_frequencies


def tfidf_weights(frequency_table: str) -> str:
    """Build a query returning ``fit, row_id, term, term_id, tf, weight`` for each vocabulary."""
    return f"""
        SELECT fit, row_id, term, term_id, tf, (1 + ln(tf)) * idf
            / sqrt(sum(pow((1 + ln(tf)) * idf, 2)) OVER (PARTITION BY fit, row_id)) AS weight
        FROM {frequency_table} JOIN vocabulary USING (term)"""


def feature_tables(folds: str, corpus_query: str = FOLDED_CORPUS) -> str:
    """Build the feature CTEs; ``folds`` is a comma-separated list of folds to hold out in turn."""
    return f"""
        corpus AS MATERIALIZED ({corpus_query}),
        roles AS MATERIALIZED (
            SELECT row_id, label, fit, fold = fit AS held_out
            FROM (SELECT *, unnest([{folds}]) AS fit FROM corpus) WHERE fold != 5 OR fit = 5
        ),
        frequencies AS MATERIALIZED ({term_frequencies("corpus")}),
        commonest AS (
            SELECT fit, term, count(*) AS n_reviews, sum(tf)::BIGINT AS n_total
            FROM frequencies JOIN roles USING (row_id) WHERE NOT held_out
            GROUP BY fit, term HAVING count(*) >= 2
            QUALIFY row_number() OVER (PARTITION BY fit ORDER BY sum(tf) DESC, term) <= 5000
        ),
        vocabulary AS MATERIALIZED (
            SELECT fit, term,
                (row_number() OVER (PARTITION BY fit ORDER BY term) - 1)::INT AS term_id,
                n_reviews, n_total, ln((1 + n) / (1 + n_reviews)) + 1 AS idf
            FROM commonest
            JOIN (SELECT fit, count(*) AS n FROM roles WHERE NOT held_out GROUP BY fit) USING (fit)
        ),
        features AS MATERIALIZED ({tfidf_weights("frequencies")})"""


FINAL_TABLES = feature_tables("5")
FOLD_TABLES = feature_tables("0, 1, 2, 3, 4")

# CTEs for the mean pre-trained vectors, with one row per review and dimension.
MEAN_VECTOR_TABLES = f"""
    corpus AS MATERIALIZED ({FOLDED_CORPUS}),
    sums AS (
        SELECT row_id, place, count(*) AS n_known, avg(element::DOUBLE) AS mean
        FROM (
            SELECT row_id, unnest(embedding) AS element, unnest(range(300)) AS place
            FROM (SELECT row_id, unnest(string_split(clean, ' ')) AS word FROM corpus)
            JOIN ({USABLE_WORD_VECTORS}) USING (word)
        ) GROUP BY ALL
    ),
    elements AS MATERIALIZED (
        SELECT row_id, label, split, fold, place, coalesce(n_known, 0)::INT AS n_known,
            coalesce(mean, 0) AS x
        FROM (SELECT row_id, label, split, fold, unnest(range(300)) AS place FROM corpus)
        LEFT JOIN sums USING (row_id, place)
    )"""

TERM_COUNTS = f"""
    WITH {FINAL_TABLES}
    SELECT term, len(string_split(term, ' '))::INT AS n_words, count(*) AS n_reviews,
        sum(tf)::BIGINT AS n_total,
        sum(tf * (label = 'negative')::INT)::BIGINT AS n_negative,
        sum(tf * (label = 'neutral')::INT)::BIGINT AS n_neutral,
        sum(tf * (label = 'positive')::INT)::BIGINT AS n_positive
    FROM frequencies JOIN corpus USING (row_id) GROUP BY term"""

TRAIN_VOCABULARY = f"WITH {FINAL_TABLES} SELECT * EXCLUDE (fit) FROM vocabulary"

FOLD_VOCABULARIES = (
    f"WITH {FOLD_TABLES} SELECT fit AS fold, * EXCLUDE (fit) FROM vocabulary"
)

COUNT_FEATURES = f"""
    WITH {FINAL_TABLES}
    SELECT row_id, split, term, term_id, tf::INT AS tf FROM features JOIN corpus USING (row_id)"""

TFIDF_FEATURES = f"""
    WITH {FINAL_TABLES}
    SELECT row_id, split, term, term_id, weight FROM features JOIN corpus USING (row_id)"""

FEATURE_COVERAGE = f"""
    WITH {FINAL_TABLES},
    uses AS (SELECT row_id, split, unnest(string_split(clean, ' ')) AS word FROM corpus),
    units AS (
        SELECT row_id, 'vocabulary' AS representation, term AS unit, tf,
            term IN (SELECT term FROM vocabulary) AS known
        FROM frequencies
        UNION ALL
        SELECT row_id, 'pretrained', word, 1, word IN (SELECT word FROM ({USABLE_WORD_VECTORS}))
        FROM uses
        UNION ALL
        SELECT row_id, 'trained', word, 1,
            word IN (SELECT word FROM uses WHERE split = 'train' GROUP BY word HAVING count(*) > 1)
        FROM uses
    ),
    cells AS (
        SELECT split, unnest(['vocabulary', 'pretrained', 'trained']) AS representation
        FROM (SELECT unnest(['train', 'test']) AS split)
    )
    SELECT split, representation, coalesce(sum(tf), 0)::BIGINT AS n_units,
        coalesce(sum(tf) FILTER (known), 0)::BIGINT AS n_known,
        n_known / greatest(n_units, 1) AS coverage,
        count(DISTINCT unit) FILTER (NOT known) AS n_unknown_distinct,
        count(DISTINCT row_id) - count(DISTINCT row_id) FILTER (known) AS n_zero_reviews
    FROM cells LEFT JOIN corpus USING (split) LEFT JOIN units USING (row_id, representation)
    GROUP BY split, representation"""

MEAN_PRETRAINED_VECTORS = f"""
    WITH {MEAN_VECTOR_TABLES}
    SELECT row_id, split, n_known, list(x ORDER BY place) AS embedding FROM elements GROUP BY ALL"""
