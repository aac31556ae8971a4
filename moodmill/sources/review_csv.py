"""Readers for CSV review exports, supplied as files or as individual raw records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, regexp_replace, when
from pyspark.sql.types import StringType, StructField, StructType

from moodmill.functions.text import trim_whitespace
from moodmill.sources.positions import with_record_no
from moodmill.sources.store import CSV_OPTIONS
from moodmill.sources.tables import require_columns

RECORD_FIELDS = ("review_id", "app_id", "content", "score", "posted_at")

# Spark's CSV parser silently repairs stray quotes, so validate records against the CSV grammar.
# Possessive quantifiers keep matching linear and prevent stack overflows on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{','.join([_FIELD_PATTERN] * len(RECORD_FIELDS))}\z"
_RATING_PATTERN = r"\A *([1-5])(?:\.0)? *\z"


def _extract_field(name: str) -> Column:
    raw_field = regexp_extract(
        "raw_line", _RECORD_PATTERN, RECORD_FIELDS.index(name) + 1
    )
    return regexp_replace(raw_field, r'\A"|"(")|"\z', "$1")


def _parse_rating(score: Column) -> Column:
    return regexp_extract(score, _RATING_PATTERN, 1).try_cast("int")


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse the CSV record in each ``raw_line``, adding ``content``, ``score`` and ``status``.

    The status is the first match among 'header', 'malformed', 'bad_score', 'no_text' and 'ok'.
    """
    status = (
        when(col("raw_line") == ",".join(RECORD_FIELDS), "header")
        .when(
            col("score").isNull() & ~col("raw_line").rlike(_RECORD_PATTERN), "malformed"
        )
        .when(col("score").isNull(), "bad_score")
        .when(trim_whitespace("content") == "", "no_text")
        .otherwise("ok")
    )
    parsed_df = lines_df.withColumns(
        {
            "content": _extract_field("content"),
            "score": _parse_rating(_extract_field("score")),
        }
    )
    return parsed_df.withColumn("status", status)


def read_review_csv(
    spark: SparkSession,
    path: str,
    text_column: str = "content",
    score_column: str = "score",
    id_column: str | None = "row_id",
) -> DataFrame:
    """Read ``row_id, content, score`` from a CSV file or directory. Each file needs a header.

    All columns are read as strings with no schema inference, so 'NA' stays literal text. Each
    header is validated against that schema. Without ``id_column``, records are numbered in order.
    """
    header = spark.read.csv(path, **CSV_OPTIONS).columns
    # LF is the only record separator, which preserves carriage returns inside text fields. With
    # CRLF line endings, the last column name and the last field therefore have a trailing CR.
    quoted_cols = {name.removesuffix("\r"): f"`{name}`" for name in header}
    require_columns(
        quoted_cols, filter(None, [id_column, text_column, score_column]), f"CSV {path}"
    )

    schema = StructType([StructField(name, StringType()) for name in header])
    records_df = spark.read.csv(path, schema, enforceSchema=False, **CSV_OPTIONS)
    if id_column is None:
        records_df = with_record_no(records_df, "_record_no")
        row_id = col("_record_no")
    else:
        row_id = trim_whitespace(quoted_cols[id_column]).cast("bigint")
    return records_df.select(
        row_id.alias("row_id"),
        col(quoted_cols[text_column]).alias("content"),
        _parse_rating(trim_whitespace(quoted_cols[score_column])).alias("score"),
    )
