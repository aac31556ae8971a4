"""Parse stop word files and WordNet dictionary files into the word list tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    when,
)

# Maps the part-of-speech names used in file names to their POS tags.
WORD_CLASSES = {"noun": "n", "verb": "v", "adj": "a", "adv": "r"}

# An index entry has a lemma, its POS tag, four counts and at least one offset.
_INDEX_FIELDS = 7


def read_word_list_lines(
    spark: SparkSession,
    stop_word_file: str,
    dictionary_dir: str,
    language: str = "english",
) -> DataFrame:
    """Read files as ``file_name, raw_line``, using the names that :func:`parse_entries` expects."""
    stop_words_df = spark.read.text(stop_word_file).select(
        lit(f"stopwords/{language}"), "value"
    )
    raw_df = spark.read.text(dictionary_dir, pathGlobFilter="{index.*,*.exc}")
    dictionary_df = raw_df.select(
        concat(lit("dictionary/"), "_metadata.file_name"), "value"
    )
    return stop_words_df.union(dictionary_df).toDF("file_name", "raw_line")


def parse_entries(lines_df: DataFrame) -> DataFrame:
    """Parse word list lines, adding ``list_name``, ``tag``, ``fields`` and ``is_valid``.

    ``stopwords/<language>`` has one word per line. ``dictionary/index.<pos>`` has an indented
    licence header, then a lemma, its POS tag and other fields per line. ``dictionary/<pos>.exc``
    has an inflected form and its lemmas per line. Blank lines, the header and other files are
    filtered out.
    """
    language = regexp_extract("file_name", r"\Astopwords/([a-z]+)\z", 1)
    list_name = when(language != "", "stop_words")
    tag = when(language != "", language)
    for pos, pos_tag in WORD_CLASSES.items():
        for table, file_name in (
            ("lexicon", f"index.{pos}"),
            ("irregular_forms", f"{pos}.exc"),
        ):
            matches_file = col("file_name") == f"dictionary/{file_name}"
            list_name = list_name.when(matches_file, table)
            tag = tag.when(matches_file, pos_tag)
    fields = regexp_extract_all("raw_line", lit(r"[^ \t\r]+"), 0)
    is_valid = f"""CASE list_name
        WHEN 'stop_words' THEN size(fields) = 1
        WHEN 'lexicon' THEN size(fields) >= {_INDEX_FIELDS} AND get(fields, 1) = tag
        ELSE size(fields) >= 2
    END"""
    return (
        lines_df.withColumns({"list_name": list_name, "tag": tag, "fields": fields})
        .filter("list_name IS NOT NULL AND size(fields) > 0")
        .filter("list_name != 'lexicon' OR NOT startswith(raw_line, ' ')")
        .withColumn("is_valid", expr(is_valid))
    )


def word_list_tables(entries_df: DataFrame) -> dict[str, DataFrame]:
    """Split valid :func:`parse_entries` rows into three deduplicated tables, keyed by name."""
    lemma_expr = "explode(slice(fields, 2, size(fields))) AS lemma"
    projections = {
        "stop_words": ("fields[0] AS word", "tag AS lang"),
        "lexicon": ("fields[0] AS lemma", "tag AS pos"),
        "irregular_forms": ("fields[0] AS surface", "tag AS pos", lemma_expr),
    }
    return {
        name: entries_df.filter(f"is_valid AND list_name = '{name}'")
        .selectExpr(*exprs)
        .distinct()
        for name, exprs in projections.items()
    }
