"""DuckDB reference queries for validating the Spark corpus jobs, using plain window functions."""

from moodmill.plans.text_sql import normalise_texts, trim_text

LABELS = "('negative', 'neutral', 'positive')"
CLASS_TABLE = "(SELECT unnest(['negative', 'neutral', 'positive']) AS label)"
STAR_LABEL = """CASE WHEN score IN (1, 2) THEN 'negative' WHEN score = 3 THEN 'neutral'
    WHEN score IN (4, 5) THEN 'positive' END"""
CLASS_COUNTS = """count(*) FILTER (label = 'negative') AS n_negative,
    count(*) FILTER (label = 'neutral') AS n_neutral,
    count(*) FILTER (label = 'positive') AS n_positive"""


def deduplicate_texts(query: str) -> str:
    return f"""
        SELECT row_id, text, label FROM ({query}) WHERE text != '' AND label IN {LABELS}
        QUALIFY row_number() OVER (PARTITION BY text ORDER BY row_id) = 1"""


def with_split(query: str, id_column: str = "row_id") -> str:
    return f"""
        WITH unsplit AS MATERIALIZED ({query}),
        sizes AS (
            SELECT label, m, n, n - (n + 4) // 5 AS t
            FROM (
                SELECT label, count(*) AS m, sum(count(*)) OVER () AS n FROM unsplit GROUP BY label
            )
        ),
        quotas AS (
            SELECT label, t * m // n + (
                row_number() OVER (ORDER BY t * m % n DESC, label) <= t - sum(t * m // n) OVER ()
            )::INT AS quota
            FROM sizes
        )
        SELECT unsplit.*, CASE
            WHEN row_number() OVER (PARTITION BY label ORDER BY md5('42:split:' || {id_column}))
                <= quota
            THEN 'train' ELSE 'test' END AS split
        FROM unsplit JOIN quotas USING (label)"""


def prepared(corpus_query: str) -> str:
    """Build a query returning ``row_id, clean, label, split, fold``; test rows are in fold 5."""
    non_empty_query = f"""
        WITH labelled AS MATERIALIZED ({corpus_query})
        SELECT row_id, clean, label
        FROM labelled JOIN ({normalise_texts("labelled", "row_id", "text")}) USING (row_id)
        WHERE clean != ''"""
    index = "row_number() OVER (PARTITION BY split ORDER BY label, md5('42:fold:' || row_id)) - 1"
    return f"""
        SELECT *, (CASE WHEN split = 'test' THEN 5 ELSE ({index}) % 5 END)::INT AS fold
        FROM ({with_split(non_empty_query)})"""


_RATED = (
    f"SELECT row_id, {trim_text('content')} AS text, {STAR_LABEL} AS label FROM reviews"
)

LABELLED_CORPUS = deduplicate_texts(_RATED)

FOLDED_CORPUS = prepared(LABELLED_CORPUS)

PREPARED_CORPUS = f"SELECT row_id, clean, label, split FROM ({FOLDED_CORPUS})"

STRATIFIED_FOLDS = (
    f"SELECT row_id, label, fold FROM ({FOLDED_CORPUS}) WHERE split = 'train'"
)

SUBSET_CLASS_COUNTS = f"""
    WITH subsets AS (
        SELECT label,
            unnest(['train', 'test', 'fold_0', 'fold_1', 'fold_2', 'fold_3', 'fold_4']) AS subset
        FROM {CLASS_TABLE}
    ),
    members AS (
        SELECT row_id, label, unnest([split, 'fold_' || fold]) AS subset FROM ({FOLDED_CORPUS})
    )
    SELECT subset, label, count(row_id) AS n_reviews,
        count(row_id) / greatest(sum(count(row_id)) OVER (PARTITION BY subset), 1) AS share
    FROM subsets LEFT JOIN members USING (subset, label) GROUP BY subset, label"""

SHUFFLED_CORPUS = f"""
    SELECT row_id, row_number() OVER (ORDER BY md5('42:shuffle:' || row_id), row_id) - 1 AS place,
        text, label
    FROM ({LABELLED_CORPUS})"""

CLASS_PROFILE = f"""
    WITH labelled AS MATERIALIZED ({LABELLED_CORPUS}),
    members AS (
        SELECT row_id, text, n_tokens, unnest([label, 'all']) AS label
        FROM labelled JOIN ({normalise_texts("labelled", "row_id", "text")}) USING (row_id)
    )
    SELECT label, count(row_id) AS n_reviews,
        count(row_id) / greatest((SELECT count(*) FROM labelled), 1) AS share,
        min(n_tokens) AS min_tokens, max(n_tokens) AS max_tokens, avg(n_tokens) AS mean_tokens,
        arg_min(text, row_id) AS example
    FROM (FROM {CLASS_TABLE} UNION ALL SELECT 'all') LEFT JOIN members USING (label)
    GROUP BY label"""

CORPUS_FUNNEL = f"""
    WITH fates AS (
        SELECT row_id, CASE
            WHEN label IS NULL THEN 'no_label'
            WHEN text IS NULL THEN 'null_text'
            WHEN text = '' THEN 'blank_text'
            WHEN row_id NOT IN (SELECT row_id FROM ({LABELLED_CORPUS})) THEN 'repeated_text'
            WHEN row_id NOT IN (SELECT row_id FROM ({PREPARED_CORPUS})) THEN 'empty_after_cleaning'
            ELSE 'kept' END AS outcome
        FROM ({_RATED})
    )
    SELECT outcome, count(row_id) AS n_rows,
        count(row_id) / greatest((SELECT count(*) FROM reviews), 1) AS share
    FROM (
        SELECT unnest([
            'no_label', 'null_text', 'blank_text', 'repeated_text', 'empty_after_cleaning', 'kept'
        ]) AS outcome
    ) LEFT JOIN fates USING (outcome) GROUP BY outcome"""

DUPLICATE_TEXTS = f"""
    SELECT text, count(*) AS n_rows, {CLASS_COUNTS}, min(row_id) AS kept_row_id,
        arg_min(label, row_id) AS kept_label, count(DISTINCT label) > 1 AS conflicting
    FROM ({_RATED}) WHERE text != '' AND label IS NOT NULL GROUP BY text HAVING count(*) > 1"""

DISTINCT_CLEAN_TEXTS = f"""
    SELECT min(row_id) AS row_id, clean, arg_min(label, row_id) AS label, count(*) AS n_variants,
        count(DISTINCT split) = 2 AS in_both_splits
    FROM ({PREPARED_CORPUS}) GROUP BY clean"""
