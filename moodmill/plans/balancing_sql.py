"""Brute-force DuckDB reference queries used to validate the Spark class-balancing jobs."""

from moodmill.plans.corpus_sql import PREPARED_CORPUS
from moodmill.plans.ingest_sql import SPLIT_ENCODED_REVIEWS

UNDERSAMPLED_TRAIN = f"""
    WITH train AS MATERIALIZED (SELECT * FROM ({PREPARED_CORPUS}) WHERE split = 'train')
    SELECT row_id, label, clean FROM train
    QUALIFY row_number() OVER (PARTITION BY label ORDER BY md5('42:undersample:' || row_id))
        <= (SELECT min(n) FROM (SELECT count(*) AS n FROM train GROUP BY label))"""

MINORITY_NEIGHBOURS = f"""
    WITH train AS MATERIALIZED (
        SELECT vec_id, label, embedding::DOUBLE[] AS point, count(*) OVER (PARTITION BY label) AS n
        FROM ({SPLIT_ENCODED_REVIEWS}) WHERE split = 'train'
    ),
    distances AS (
        SELECT own.vec_id, other.vec_id AS neighbour_id, label,
            list_distance(own.point, other.point) AS distance
        FROM train AS own JOIN train AS other USING (label)
        WHERE own.n < (SELECT max(n) FROM train) AND own.vec_id != other.vec_id
    )
    SELECT vec_id,
        row_number() OVER (PARTITION BY vec_id ORDER BY distance, neighbour_id)::INT AS place,
        neighbour_id, distance, label
    FROM distances QUALIFY place <= 5"""
