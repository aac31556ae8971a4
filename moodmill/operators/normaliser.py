"""Text normalisation: clean, tokenise, drop stop words and lemmatise."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    expr,
    map_from_entries,
    octet_length,
    pmod,
    posexplode_outer,
    size,
    transform,
)

from moodmill.cluster import Lookup, checkpointed
from moodmill.functions.text import extract_words

# Negations flip the sentiment of what follows, so by default they are not treated as stop words.
NEGATIONS = (
    "no",
    "not",
    "nor",
    "never",
    "none",
    "nothing",
    "cannot",
    "without",
    "against",
)

MIN_WORD_LENGTH = 2

_BYTES_PER_BUCKET = 256


def word_rules(
    stop_words: DataFrame,
    inflections: DataFrame | None = None,
    language: str = "english",
    keep_negations: bool = True,
) -> DataFrame:
    """Return ``token, lemma, is_stop`` for every word that normalisation drops or replaces."""
    stop_tokens = stop_words.filter((col("lang") == language) & col("word").isNotNull())
    if keep_negations:
        stop_tokens = stop_tokens.filter(~col("word").isin(*NEGATIONS))
    stop_tokens = stop_tokens.selectExpr("word AS token", "true AS is_stop").distinct()
    if inflections is None:
        return stop_tokens.selectExpr("token", "token AS lemma", "is_stop")
    return inflections.join(stop_tokens, "token", "full").selectExpr(
        "token", "coalesce(lemma, token) AS lemma", "is_stop IS NOT NULL AS is_stop"
    )


class Normaliser:
    """Applies a table of :func:`word_rules` to any text column. Requires no fitting."""

    def __init__(self, rules: DataFrame, min_length: int = MIN_WORD_LENGTH):
        self.rules = Lookup.measure(
            rules, octet_length("token") + octet_length("lemma")
        )
        self.min_length = min_length

    def tokens(self, df: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
        """Return ``keys`` and ``tokens``, the filtered and lemmatised words in original order.

        ``keys`` must uniquely identify rows. Length and stop word filters run before lemmatisation,
        so a lemma may itself be short or a stop word. If the rules are small enough to broadcast,
        as they are for any dictionary, lookups happen map-side and no text is shuffled.
        """
        if not self.rules.fits_broadcast:
            return self._tokens_by_join(df, text_col, keys)

        def lemmatise_text(buckets: Column) -> Column:
            def get_lemma(word: Column) -> Column:
                return coalesce(buckets[pmod(F.hash(word), size(buckets))][word], word)

            return array_remove(
                transform(extract_words(text_col, self.min_length), get_lemma), ""
            )

        # Catalyst collapses the two projections, so rows reference the hash table without copying
        # it. Exploding the single-element result stops downstream filters from recomputing it.
        with_lookup = df.withColumn("_buckets", self._hash_table.scalar())
        wrapped = with_lookup.select(
            *keys, transform(array("_buckets"), lemmatise_text).alias("_once")
        )
        return wrapped.select(*keys, explode_outer("_once").alias("tokens"))

    @cached_property
    def _hash_table(self) -> DataFrame:
        """The rules hashed into an array of small maps, since Spark map lookups are linear scans.

        Stop words map to the empty string.
        """
        rules = self.rules.table
        n_buckets = 1 + self.rules.n_bytes // _BYTES_PER_BUCKET
        entries = rules.selectExpr(
            f"pmod(hash(token), {n_buckets}) AS id",
            "struct(token, if(is_stop, '', lemma)) AS entry",
        )
        return checkpointed(
            entries.unionByName(
                rules.sparkSession.range(n_buckets), allowMissingColumns=True
            )
            .groupBy("id")
            .agg(collect_list("entry").alias("entries"))
            .selectExpr(
                "sort_array(collect_list(struct(id, entries))).entries AS buckets"
            )
            .select(transform("buckets", map_from_entries).alias("buckets"))
        )

    def _tokens_by_join(
        self, df: DataFrame, text_col: str, keys: Sequence[str]
    ) -> DataFrame:
        occurrences = df.select(
            *keys,
            posexplode_outer(extract_words(text_col, self.min_length)).alias(
                "_place", "token"
            ),
        )
        # Always keep the first word here so that texts containing only stop words are not dropped.
        joined = self.rules.join(occurrences, ["token"], "left", keys).filter(
            "is_stop IS NOT TRUE OR _place = 0"
        )
        ordered_tokens_sql = """sort_array(
            collect_list(struct(_place, coalesce(lemma, token) AS word))
            FILTER (WHERE token IS NOT NULL AND is_stop IS NOT TRUE)
        ).word"""
        return joined.groupBy(*keys).agg(expr(ordered_tokens_sql).alias("tokens"))

    def apply(self, df: DataFrame, text_col: str, keys: Sequence[str]) -> DataFrame:
        """Return ``keys``, the space-separated tokens as ``clean``, and their count ``n_tokens``."""
        return self.tokens(df, text_col, keys).select(
            *keys,
            array_join("tokens", " ").alias("clean"),
            size("tokens").alias("n_tokens"),
        )

    def lemmas(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return ``token, lemma`` for each distinct word, excluding short words and stop words."""
        distinct_tokens = df.select(
            explode(extract_words(text_col, self.min_length)).alias("token")
        ).distinct()
        return (
            distinct_tokens.join(self.rules.table, "token", "left")
            .filter("is_stop IS NOT TRUE")
            .selectExpr("token", "coalesce(lemma, token) AS lemma")
        )
