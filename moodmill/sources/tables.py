"""Schemas and readers for the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "reviews": (
        "row_id bigint, review_id string, app_id bigint, user_name string, content string, "
        "score int, thumbs_up int, app_version string, posted_at timestamp"
    ),
    "review_lines": "line_id bigint, file_name string, raw_line string",
    "labelled_issues": (
        "issue_id bigint, app_id bigint, text string, label string, opened_at timestamp"
    ),
    "encoded_reviews": "vec_id bigint, label string, embedding array<float>",
    "prediction_log": (
        "entry_id bigint, case_id bigint, vectorizer string, model string, split string, "
        "label string, predicted string, "
        "probs struct<negative: double, neutral: double, positive: double>, logged_at timestamp"
    ),
    "word_vectors": "word_rank bigint, word string, embedding array<float>",
    "stop_words": "word string, lang string",
    "lexicon": "lemma string, pos string",
    "irregular_forms": "surface string, pos string, lemma string",
    "word_list_lines": "line_id bigint, file_name string, raw_line string",
    "encoder_files": "file_id bigint, file_name string, content binary",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def require_columns(
    available: Iterable[str], required: Iterable[str], source: str
) -> None:
    """Raise ``ValueError`` if required columns are missing, listing them and the available ones."""
    available = list(available)
    missing = [column for column in required if column not in available]
    if missing:
        raise ValueError(f"{source} lacks the columns {missing}; it has {available}")


def read_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``, selecting only ``columns`` if given."""
    df = spark.read.parquet(table_path(data_dir, name))
    require_columns(df.columns, columns, f"Table {name}")
    return df.select(*columns) if columns else df
