"""DuckDB reference queries for validating the Spark ingest jobs."""

from moodmill.plans.corpus_sql import (
    LABELLED_CORPUS,
    LABELS,
    STAR_LABEL,
    deduplicate_texts,
    with_split,
)
from moodmill.plans.text_sql import trim_text

_RECORD_PATTERN = "^" + ",".join(['("(?:[^"]|"")*"|[^",]*)'] * 5) + "$"


def _extract_field(group_index: int) -> str:
    raw = f"regexp_extract(raw_line, '{_RECORD_PATTERN}', {group_index})"
    return f"""CASE WHEN starts_with({raw}, '"') THEN replace({raw}[2:-2], '""', '"') ELSE {raw} END"""


def is_valid_vector(column: str, dimensions: int) -> str:
    finite_count = f"len(list_filter({column}, lambda element: isfinite(element)))"
    return f"len({column}) = {dimensions} AND {finite_count} = {dimensions}"


PARSED_RECORDS = rf"""
    WITH fields AS (
        SELECT *, {_extract_field(3)} AS content,
            try_cast(regexp_extract({_extract_field(4)}, '^ *([1-5])(\.0)? *$', 1) AS INT) AS score
        FROM review_lines
    )
    SELECT line_id, file_name, content, score, CASE
        WHEN raw_line = 'review_id,app_id,content,score,posted_at' THEN 'header'
        WHEN NOT regexp_matches(raw_line, '{_RECORD_PATTERN}') THEN 'malformed'
        WHEN score IS NULL THEN 'bad_score'
        WHEN {trim_text("content")} = '' THEN 'no_text'
        ELSE 'ok' END AS status
    FROM fields"""

CHECKED_RECORDS = f"""
    SELECT line_id, file_name, status, CASE WHEN status = 'ok' THEN content END AS content,
        CASE WHEN status = 'ok' THEN score END AS score
    FROM ({PARSED_RECORDS})"""

_INCOMING_TEXTS = f"""
    SELECT line_id AS row_id, {trim_text("content")} AS text, {STAR_LABEL} AS label
    FROM ({PARSED_RECORDS}) WHERE status = 'ok'"""

MERGED_CORPUS = f"""
    WITH held AS MATERIALIZED ({LABELLED_CORPUS})
    SELECT 'reviews' AS source, row_id AS source_id, text, label FROM held
    UNION ALL
    SELECT 'review_lines', row_id, text, label FROM ({deduplicate_texts(_INCOMING_TEXTS)})
    WHERE text NOT IN (SELECT text FROM held)"""

USABLE_WORD_VECTORS = f"""
    SELECT word, word_rank, embedding FROM word_vectors
    WHERE word_rank <= 500000 AND word != '' AND {is_valid_vector("embedding", 300)}
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY word_rank) = 1"""

SPLIT_ENCODED_REVIEWS = with_split(
    f"""SELECT DISTINCT ON (vec_id) vec_id, label, embedding FROM encoded_reviews
    WHERE label IN {LABELS} AND {is_valid_vector("embedding", 32)}""",
    "vec_id",
)

WORD_LIST_ENTRIES = r"""
    WITH classes (name, tag) AS (VALUES ('noun', 'n'), ('verb', 'v'), ('adj', 'a'), ('adv', 'r')),
    lines AS (SELECT *, regexp_extract_all(raw_line, '[^ \t\r]+') AS fields FROM word_list_lines),
    entries (list_name, tag, word, lemmas) AS (
        SELECT 'stop_words', split_part(file_name, '/', 2), fields[1], []::VARCHAR[]
        FROM lines WHERE regexp_full_match(file_name, 'stopwords/[a-z]+') AND len(fields) = 1
        UNION ALL
        SELECT 'lexicon', tag, fields[1], []
        FROM lines JOIN classes ON file_name = 'dictionary/index.' || name
        WHERE raw_line NOT LIKE ' %' AND len(fields) >= 7 AND fields[2] = tag
        UNION ALL
        SELECT 'irregular_forms', tag, fields[1], fields[2:]
        FROM lines JOIN classes ON file_name = 'dictionary/' || name || '.exc'
        WHERE len(fields) >= 2
    )
    SELECT list_name, tag, word, list_sort(list_distinct(flatten(list(lemmas)))) AS lemmas
    FROM entries GROUP BY list_name, tag, word"""
