"""DuckDB reference queries that validate the Spark evaluation jobs against metric definitions."""

from moodmill.config import CLASSES
from moodmill.plans.corpus_sql import LABELS

_CLASSES = "unnest(['negative', 'neutral', 'positive'])"
_CLASSIFIER = "vectorizer, model"


def matrix_cells(relation: str, keys: str) -> str:
    """Build a query returning all nine confusion matrix cells per group of ``keys``.

    ``relation`` must have ``label`` and ``predicted`` columns.
    """
    return f"""
        WITH counted AS MATERIALIZED (
            SELECT {keys}, label, predicted, count(*) AS n FROM {relation} GROUP BY ALL
        ),
        by_truth AS (SELECT *, {_CLASSES} AS label FROM (SELECT DISTINCT {keys} FROM counted))
        SELECT {keys}, label, predicted, coalesce(n, 0) AS n_cases,
            coalesce(n / sum(n) OVER (PARTITION BY {keys}, label), 0) AS row_share
        FROM (SELECT *, {_CLASSES} AS predicted FROM by_truth)
        LEFT JOIN counted USING ({keys}, label, predicted)"""


def class_metrics(relation: str, keys: str) -> str:
    return f"""
        SELECT {keys}, target AS label, support, n_predicted,
            correct / greatest(n_predicted, 1) AS "precision",
            correct / greatest(support, 1) AS recall,
            coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
        FROM (
            SELECT {keys}, target, count(*) FILTER (label = target) AS support,
                count(*) FILTER (predicted = target) AS n_predicted,
                count(*) FILTER (label = target AND predicted = target) AS correct
            FROM (SELECT *, {_CLASSES} AS target FROM {relation}) GROUP BY ALL
        )"""


def overall_metrics(relation: str, keys: str) -> str:
    return f"""
        SELECT {keys}, sum(support)::BIGINT AS n_cases, sum(recall * support) / n_cases AS accuracy,
            avg("precision") AS precision_macro, avg(recall) AS recall_macro, avg(f1) AS f1_macro,
            sum(f1 * support) / n_cases AS f1_weighted, max(support) / n_cases AS majority_share,
            sum(recall * (label = 'negative')::INT) AS recall_negative,
            sum(recall * (label = 'neutral')::INT) AS recall_neutral,
            sum(recall * (label = 'positive')::INT) AS recall_positive,
            coalesce(string_agg(label, ',' ORDER BY label) FILTER (n_predicted = 0), '')
                AS ignored_classes
        FROM ({class_metrics(relation, keys)}) WHERE support + n_predicted > 0 GROUP BY {keys}"""


def _is_probability(column: str) -> str:
    """Build a predicate that checks that ``column`` is in [0, 1] and is not NaN.

    NaN needs its own check: Parquet statistics exclude it, and DuckDB prunes a range filter when
    the statistics suggest it is always true.
    """
    return f"{column} BETWEEN 0 AND 1 AND {column}::VARCHAR NOT LIKE '%nan'"


def _entries(condition: str) -> str:
    return f"""(
        SELECT DISTINCT ON (entry_id) * FROM prediction_log WHERE label IN {LABELS} AND {condition}
    )"""


def _by_probability(split: str) -> str:
    return f"""
        SELECT {_CLASSIFIER}, target, p, count(*) AS n_cases,
            count(*) FILTER (label = target) AS n_target
        FROM (
            SELECT *, {_CLASSES} AS target,
                unnest([probs.negative, probs.neutral, probs.positive]) AS p
            FROM {_entries(f"split = '{split}'")}
        ) WHERE {_is_probability("p")} GROUP BY ALL"""


TEST_ENTRIES = _entries(f"split = 'test' AND predicted IN {LABELS}")

CONFUSION_CELLS = matrix_cells(TEST_ENTRIES, _CLASSIFIER)

CLASS_METRICS = class_metrics(TEST_ENTRIES, _CLASSIFIER)

LEADERBOARD = f"""
    SELECT {_CLASSIFIER}, n_cases, accuracy, precision_macro, recall_macro, f1_macro, f1_weighted,
        accuracy AS f1_micro,
        row_number() OVER (ORDER BY round(f1_macro, 9) DESC, {_CLASSIFIER})::INT AS place
    FROM ({overall_metrics(TEST_ENTRIES, _CLASSIFIER)})"""

METRIC_PIVOT = f"""
    SELECT metric, model, max(score) FILTER (place = 1) AS bow,
        max(score) FILTER (place = 2) AS tfidf,
        max(score) FILTER (place = 3) AS word2vec,
        max(score) FILTER (place = 4) AS word2vec_pretrained,
        first(vectorizer ORDER BY round(score, 9) DESC, place) FILTER (place > 0) AS best_vectorizer
    FROM (
        SELECT {_CLASSIFIER}, unnest(['f1_macro', 'accuracy']) AS metric,
            unnest([f1_macro, accuracy]) AS score,
            list_position(['BoW', 'TF-IDF', 'Word2Vec', 'Word2Vec-pretrained'], vectorizer) AS place
        FROM ({LEADERBOARD})
    ) GROUP BY metric, model"""

IGNORED_CLASSES = f"""
    SELECT {_CLASSIFIER}, accuracy, majority_share, recall_negative, recall_neutral,
        recall_positive,
        ignored_classes
    FROM ({overall_metrics(TEST_ENTRIES, _CLASSIFIER)})"""

_TRAIN_ENTRIES = _entries(f"split = 'train' AND predicted IN {LABELS}")

GENERALISATION_GAPS = f"""
    SELECT {_CLASSIFIER}, coalesce(train.n_cases, 0) AS n_train,
        coalesce(test.n_cases, 0) AS n_test,
        train.accuracy AS train_accuracy, test.accuracy AS test_accuracy,
        train.accuracy - test.accuracy AS accuracy_gap,
        train.f1_macro AS train_f1_macro, test.f1_macro AS test_f1_macro,
        train.f1_macro - test.f1_macro AS f1_gap
    FROM ({overall_metrics(_TRAIN_ENTRIES, _CLASSIFIER)}) AS train
    FULL JOIN ({overall_metrics(TEST_ENTRIES, _CLASSIFIER)}) AS test USING ({_CLASSIFIER})"""

PRECISION_RECALL_CURVES = f"""
    SELECT {_CLASSIFIER}, target, p AS threshold,
        (sum(n_cases) OVER downwards)::BIGINT AS n_flagged,
        (sum(n_target) OVER downwards)::BIGINT AS n_correct, n_correct / n_flagged AS "precision",
        n_correct / greatest(sum(n_target) OVER (PARTITION BY {_CLASSIFIER}, target), 1) AS recall
    FROM ({_by_probability("test")})
    WINDOW downwards AS (PARTITION BY {_CLASSIFIER}, target ORDER BY p DESC)"""

_ALL_VALID = " AND ".join(_is_probability(f"probs.{name}") for name in CLASSES)
_DECISION = """CASE WHEN probs.neutral >= threshold THEN 'neutral'
    WHEN probs.negative >= probs.positive THEN 'negative' ELSE 'positive' END"""

NEUTRAL_THRESHOLDS = f"""
    WITH usable AS MATERIALIZED {_entries(_ALL_VALID)},
    thresholds AS (
        SELECT DISTINCT {_CLASSIFIER}, unnest([probs.neutral, 2]) AS threshold
        FROM usable WHERE split = 'validation'
    ),
    tried AS (
        SELECT {_CLASSIFIER}, threshold, label, {_DECISION} AS predicted
        FROM usable JOIN thresholds USING ({_CLASSIFIER}) WHERE split = 'validation'
    ),
    best AS MATERIALIZED (
        SELECT {_CLASSIFIER}, threshold, f1_macro AS validation_f1_macro
        FROM ({overall_metrics("tried", f"{_CLASSIFIER}, threshold")})
        QUALIFY row_number() OVER (
            PARTITION BY {_CLASSIFIER} ORDER BY round(f1_macro, 9) DESC, threshold DESC
        ) = 1
    ),
    tested AS (
        SELECT {_CLASSIFIER}, label, {_DECISION} AS predicted
        FROM usable JOIN best USING ({_CLASSIFIER}) WHERE split = 'test'
    )
    SELECT best.*, f1_macro AS test_f1_macro, recall_neutral AS test_recall_neutral
    FROM best LEFT JOIN ({overall_metrics("tested", _CLASSIFIER)}) USING ({_CLASSIFIER})"""

# Max-min formula for isotonic regression: the fitted value at p is the maximum over starts <= p
# of the minimum over ends >= p of the weighted mean on [start, end].
ISOTONIC_CALIBRATION = f"""
    WITH points AS MATERIALIZED ({_by_probability("validation")}),
    means AS (
        SELECT ends.*, starts.p AS low,
            sum(ends.n_target) OVER onwards / sum(ends.n_cases) OVER onwards AS mean
        FROM points AS starts JOIN points AS ends USING ({_CLASSIFIER}, target)
        WHERE starts.p <= ends.p
        WINDOW onwards AS (PARTITION BY {_CLASSIFIER}, target, starts.p ORDER BY ends.p)
    )
    SELECT {_CLASSIFIER}, target, p AS raw_probability, n_cases, n_target,
        max(smallest) AS calibrated
    FROM (
        SELECT *,
            min(mean) OVER (PARTITION BY {_CLASSIFIER}, target, low ORDER BY p DESC) AS smallest
        FROM means
    ) GROUP BY ALL"""
