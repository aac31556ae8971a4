"""Build a lemma lookup table from a lexicon and a list of irregular forms.

The suffix rules are applied to the lexicon in reverse to generate every word that can be reduced
to one of its entries. The result depends only on the word lists, so it requires no corpus scan and
does not grow with corpus size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from moodmill.cluster import create_small_df

# Regular English inflections of verbs and nouns as (suffix, replacement), in priority order.
SUFFIX_RULES = {
    "v": [
        ("s", ""),
        ("ies", "y"),
        ("es", "e"),
        ("es", ""),
        ("ed", "e"),
        ("ed", ""),
        ("ing", "e"),
        ("ing", ""),
    ],
    "n": [
        ("s", ""),
        ("ses", "s"),
        ("ves", "f"),
        ("xes", "x"),
        ("zes", "z"),
        ("ches", "ch"),
        ("shes", "sh"),
        ("men", "man"),
        ("ies", "y"),
    ],
}


def inflected_forms(lexicon: DataFrame, irregular_forms: DataFrame) -> DataFrame:
    """Return ``token, lemma`` for words that change when lemmatised as a verb, then as a noun."""
    best_lemmas = _select_best_lemmas(lexicon, irregular_forms)
    after_verb_pass = best_lemmas.selectExpr(
        "word AS token", "coalesce(as_verb, word) AS word"
    )
    return (
        after_verb_pass.join(best_lemmas, "word", "left")
        .selectExpr("token", "coalesce(as_noun, word) AS lemma")
        .filter("token != lemma")
    )


def _select_best_lemmas(lexicon: DataFrame, irregular_forms: DataFrame) -> DataFrame:
    """Return ``word, as_verb, as_noun`` with the shortest candidate lemma per part of speech.

    Ties go to the word itself and then to the earlier rule. Suffix rules never apply to an
    irregular form, even if none of its listed lemmas are in the lexicon.
    """
    entries = lexicon.filter("lemma != '' AND pos IN ('v', 'n')").select("pos", "lemma")
    rules = create_small_df(
        lexicon.sparkSession,
        [
            (pos, *rule, rank)
            for pos in SUFFIX_RULES
            for rank, rule in enumerate(SUFFIX_RULES[pos], 1)
        ],
        "pos string, ending string, replacement string, place int",
    )
    unchanged = entries.selectExpr(
        "pos", "lemma AS word", "lemma", "0 AS place", "'own' AS origin"
    )
    regular = (
        entries.join(broadcast(rules), "pos")
        .filter("endswith(lemma, replacement)")
        .selectExpr(
            "pos",
            "concat(left(lemma, length(lemma) - length(replacement)), ending) AS word",
            "lemma",
            "place",
            "'rule' AS origin",
        )
    )
    irregular = (
        irregular_forms.filter("surface != '' AND lemma != '' AND pos IN ('v', 'n')")
        .join(entries.withColumn("known", col("lemma")), ["pos", "lemma"], "left")
        .selectExpr(
            "pos", "surface AS word", "known AS lemma", "1 AS place", "'list' AS origin"
        )
    )

    def build_best_lemma_sql(pos: str) -> str:
        shortest_sql = (
            "min(struct(length(lemma), place, lemma)) "
            f"FILTER (WHERE pos = '{pos}' AND lemma IS NOT NULL AND origin != '{{}}')"
        )
        is_irregular = f"bool_or(pos = '{pos}' AND origin = 'list')"
        return f"if({is_irregular}, {shortest_sql.format('rule')}, {shortest_sql.format('list')}).lemma"

    candidates = unchanged.unionByName(regular).unionByName(irregular)
    return candidates.groupBy("word").agg(
        expr(build_best_lemma_sql("v")).alias("as_verb"),
        expr(build_best_lemma_sql("n")).alias("as_noun"),
    )
