"""DuckDB reference queries used to validate the Spark naive Bayes jobs."""

from moodmill.plans.features_sql import FINAL_TABLES, MEAN_VECTOR_TABLES

FITTING = "(SELECT * FROM roles WHERE NOT held_out)"
HELD_OUT = "(SELECT * FROM roles WHERE held_out)"


def bayes_model(
    value: str = "weight", alpha: float = 0.5, fitting: str = FITTING
) -> str:
    return f"""
        WITH priors AS (
            SELECT fit, label, ln(count(*) / sum(count(*)) OVER (PARTITION BY fit)) AS log_prior
            FROM {fitting} GROUP BY fit, label
        ),
        used AS (
            SELECT fit, label, term, sum({value}) AS amount
            FROM features JOIN {fitting} USING (fit, row_id) GROUP BY ALL
        )
        SELECT fit, label, term, coalesce(amount, 0)::DOUBLE AS weight_sum,
            ln((weight_sum + {alpha}) / sum(weight_sum + {alpha}) OVER (PARTITION BY fit, label))
                AS log_likelihood,
            log_prior
        FROM priors LEFT JOIN vocabulary USING (fit) LEFT JOIN used USING (fit, label, term)"""


def bayes_predictions(
    model_sql: str,
    eval_table: str = HELD_OUT,
    features: str = "features",
    value: str = "weight",
) -> str:
    return f"""
        WITH fitted AS MATERIALIZED (SELECT label AS class, * EXCLUDE (label) FROM ({model_sql})),
        evidence AS (
            SELECT fit, row_id, class, sum({value} * log_likelihood) AS amount
            FROM {features} JOIN fitted USING (fit, term) GROUP BY ALL
        ),
        scores AS (
            SELECT fit, row_id, label, class, log_prior + coalesce(amount, 0) AS score,
                exp(score - max(score) OVER (PARTITION BY fit, row_id)) AS odds
            FROM {eval_table} JOIN (SELECT DISTINCT fit, class, log_prior FROM fitted) USING (fit)
            LEFT JOIN evidence USING (fit, row_id, class)
        )
        SELECT fit, row_id, label, first(class ORDER BY score DESC, class) AS predicted,
            sum(odds * (class = 'negative')::INT) / sum(odds) AS p_negative,
            sum(odds * (class = 'neutral')::INT) / sum(odds) AS p_neutral,
            sum(odds * (class = 'positive')::INT) / sum(odds) AS p_positive
        FROM scores GROUP BY fit, row_id, label"""


def gaussian_predictions(folds_sql: str, var_smoothing: float) -> str:
    return f"""
        WITH fitting AS NOT MATERIALIZED (
            SELECT * FROM (SELECT *, unnest([{folds_sql}]) AS fit FROM elements)
            WHERE fold NOT IN (fit, 5)
        ),
        floors AS (
            SELECT fit, {var_smoothing} * max(spread) AS added
            FROM (SELECT fit, place, var_pop(x) AS spread FROM fitting GROUP BY ALL) GROUP BY fit
        ),
        moments AS (
            SELECT fit, label AS class, place, avg(x) AS mean,
                var_pop(x) + any_value(added) AS spread,
                ln(count(*) / sum(count(*)) OVER (PARTITION BY fit, place)) AS log_prior
            FROM fitting JOIN floors USING (fit) GROUP BY fit, label, place
        ),
        scores AS (
            SELECT fit, row_id, label, class,
                any_value(log_prior) - sum(ln(2 * pi() * spread) + pow(x - mean, 2) / spread) / 2
                    AS score
            FROM (SELECT *, fold AS fit FROM elements) JOIN moments USING (fit, place) GROUP BY ALL
        )
        SELECT fit, row_id, label, first(class ORDER BY score DESC, class) AS predicted,
            max(score) AS log_score
        FROM scores GROUP BY fit, row_id, label"""


BAYES_PARAMETERS = f"""
    WITH {FINAL_TABLES} SELECT * EXCLUDE (fit) FROM ({bayes_model()}) WHERE term IS NOT NULL"""

BAYES_TEST_PREDICTIONS = f"""
    WITH {FINAL_TABLES} SELECT * EXCLUDE (fit) FROM ({bayes_predictions(bayes_model())})"""

GAUSSIAN_TEST_PREDICTIONS = f"""
    WITH {MEAN_VECTOR_TABLES} SELECT * EXCLUDE (fit) FROM ({gaussian_predictions("5", 1e-9)})"""
