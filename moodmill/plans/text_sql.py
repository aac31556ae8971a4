"""DuckDB SQL reference queries that mirror each text processing rule, to validate the Spark jobs."""

from moodmill.operators.lemmas import SUFFIX_RULES
from moodmill.operators.normaliser import NEGATIONS

WHITE_SPACE = r"\t-\r\x{1c}-\x{1f}\x{85}\pZ"


def trim_text(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def clean_text(text: str) -> str:
    """Return SQL that lowercases ``text`` and strips URLs, HTML tags and characters outside a-z.

    A dotted capital I is special-cased: DuckDB lowercases it to a plain i, whereas Unicode keeps
    the dot as a combining mark.
    """
    lowercased = f"lower(replace(coalesce({text}, ''), chr(304), 'i' || chr(775)))"
    without_urls = (
        rf"regexp_replace({lowercased}, '(http|www\.)[^{WHITE_SPACE}]+', ' ', 'g')"
    )
    without_tags = f"regexp_replace({without_urls}, '<[^>]+>', ' ', 'g')"
    return f"trim(regexp_replace({without_tags}, '[^a-z]+', ' ', 'g'))"


def filter_tokens(source: str, id_col: str, text_col: str, min_length: int = 2) -> str:
    return f"""
        WITH texts AS (
            SELECT {id_col} AS row_id, string_split({clean_text(text_col)}, ' ') AS words FROM {source}
        ),
        placed AS (
            SELECT row_id, unnest(words) AS token, unnest(range(len(words))) AS place FROM texts
        )
        SELECT row_id,
            (row_number() OVER (PARTITION BY row_id ORDER BY place) - 1)::INT AS token_no, token
        FROM placed
        WHERE length(token) >= {min_length} AND (
            token IN {NEGATIONS}
            OR token NOT IN (SELECT word FROM stop_words WHERE lang = 'english' AND word != '')
        )"""


def _lemma_pass(input_query: str, pos: str) -> str:
    rules = ", ".join(
        str((priority, *rule)) for priority, rule in enumerate(SUFFIX_RULES[pos], 1)
    )
    return f"""
        WITH given AS ({input_query}),
        listed AS (
            SELECT * FROM irregular_forms WHERE pos = '{pos}' AND surface != '' AND lemma != ''
        ),
        candidates AS (
            SELECT token, lemma AS candidate, 0 AS place FROM given
            UNION ALL
            SELECT token, listed.lemma, 1 FROM given JOIN listed ON surface = given.lemma
            UNION ALL
            SELECT token, left(lemma, length(lemma) - length(ending)) || replacement, place
            FROM given JOIN (VALUES {rules}) AS rules(place, ending, replacement)
                ON ends_with(lemma, ending)
            WHERE lemma NOT IN (SELECT surface FROM listed)
        ),
        chosen AS (
            SELECT token, first(candidate ORDER BY length(candidate), place, candidate) AS best
            FROM candidates
            WHERE candidate IN (SELECT lemma FROM lexicon WHERE pos = '{pos}' AND lemma != '')
            GROUP BY token
        )
        SELECT token, coalesce(best, lemma) AS lemma FROM given LEFT JOIN chosen USING (token)"""


def lemmas(tokens: str) -> str:
    verb_lemmas = _lemma_pass(
        f"SELECT DISTINCT token, token AS lemma FROM {tokens}", "v"
    )
    return _lemma_pass(verb_lemmas, "n")


def normalise_texts(
    source: str, id_col: str, text_col: str, min_length: int = 2
) -> str:
    return f"""
        WITH kept AS MATERIALIZED ({filter_tokens(source, id_col, text_col, min_length)})
        SELECT row_id, coalesce(string_agg(lemma, ' ' ORDER BY token_no), '') AS clean,
            count(lemma)::INT AS n_tokens
        FROM (SELECT {id_col} AS row_id FROM {source})
        LEFT JOIN kept USING (row_id) LEFT JOIN ({lemmas("kept")}) USING (token)
        GROUP BY row_id"""


def term_frequencies(source: str) -> str:
    """Return SQL computing ``row_id, term, tf`` from a relation with ``row_id`` and ``clean``."""
    return f"""
        WITH placed AS (
            SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS place
            FROM (SELECT row_id, string_split(clean, ' ') AS words FROM {source})
        ),
        paired AS (
            SELECT row_id, word, lead(word) OVER (PARTITION BY row_id ORDER BY place) AS next_word
            FROM placed WHERE length(word) > 1
        )
        SELECT row_id, term, count(*) AS tf
        FROM (SELECT row_id, unnest([word, word || ' ' || next_word]) AS term FROM paired)
        WHERE term IS NOT NULL GROUP BY ALL"""


CLEANED_REVIEWS = f"SELECT row_id, {clean_text('content')} AS cleaned FROM reviews"

FILTERED_TOKENS = filter_tokens("reviews", "row_id", "content")

LEMMA_TABLE = lemmas(f"({FILTERED_TOKENS})")

NORMALISED_REVIEWS = normalise_texts("reviews", "row_id", "content")

NORMALISED_LONG_DOCUMENTS = f"""
    SELECT 'documents' AS source, row_id AS source_id, clean, n_tokens
    FROM ({normalise_texts("documents", "doc_id", "text", 3)})
    UNION ALL
    SELECT 'pages', row_id, clean, n_tokens FROM ({normalise_texts("pages", "page_id", "html", 3)})"""
