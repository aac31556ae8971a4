"""Corpus profiling: class balance, text lengths, feature coverage and sketch-based estimates."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    count,
    create_map,
    desc,
    explode,
    explode_outer,
    lit,
    octet_length,
    row_number,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from moodmill.cluster import Lookup, checkpointed, repartition_by_keys, create_small_df
from moodmill.config import CLASSES, CV_FOLDS, MAX_TERMS
from moodmill.functions.metrics import safe_divide
from moodmill.functions.text import extract_words, terms

ALL = "all"

# 2**15 registers keep the standard error of a distinct count near 0.6%.
_HLL_BITS = 15
# A frequent-items sketch of this size has an error below one in 140,000 occurrences.
_TRACKED_TERMS = 390_000
_SKETCHES_PER_MERGE = 256


def class_profile(texts: DataFrame, lengths: DataFrame) -> DataFrame:
    """Return the row count, share, length statistics and first text, per class and overall.

    ``texts`` has ``row_id, text, label``, and ``lengths`` has ``row_id, label, n_tokens``.
    """
    class_stats = checkpointed(
        lengths.rollup("label").agg(
            count("*").alias("n_reviews"),
            F.min("n_tokens").alias("min_tokens"),
            F.max("n_tokens").alias("max_tokens"),
            avg("n_tokens").alias("mean_tokens"),
            F.min("row_id").alias("row_id"),
        )
    )
    first_ids = [row.row_id for row in class_stats.collect()]
    examples = texts.filter(F.col("row_id").isin(first_ids)).selectExpr(
        "row_id", "text AS example"
    )
    return (
        create_small_df(
            texts.sparkSession, [(label,) for label in (*CLASSES, ALL)], "label string"
        )
        .join(
            class_stats.fillna(ALL, ["label"]).join(examples, "row_id"), "label", "left"
        )
        .fillna(0, ["n_reviews"])
        .withColumn("share", safe_divide("n_reviews", F.expr("max(n_reviews) OVER ()")))
        .select(
            "label",
            "n_reviews",
            "share",
            "min_tokens",
            "max_tokens",
            "mean_tokens",
            "example",
        )
    )


def subset_class_counts(corpus: DataFrame) -> DataFrame:
    """Return each class's row count and share in the train set, the test set and each fold."""
    subsets = ["train", "test", *(f"fold_{fold}" for fold in CV_FOLDS)]
    zero_rows = [(subset, label, 0) for subset in subsets for label in CLASSES]
    counts = (
        corpus.groupBy("split", "fold", "label")
        .count()
        .selectExpr(
            "explode(array(split, concat('fold_', fold))) AS subset", "label", "count"
        )
    )
    return (
        create_small_df(
            corpus.sparkSession, zero_rows, "subset string, label string, count bigint"
        )
        .unionByName(counts.filter(F.col("subset").isin(subsets)))
        .groupBy("subset", "label")
        .agg(F.sum("count").alias("n_reviews"))
        .withColumn(
            "share",
            safe_divide(
                "n_reviews", F.expr("sum(n_reviews) OVER (PARTITION BY subset)")
            ),
        )
    )


def coverage(
    corpus: DataFrame, representations: Mapping[str, tuple[Column, DataFrame]]
) -> DataFrame:
    """Compute vocabulary coverage for each split and representation.

    Each representation pairs an array column of tokens with a single-column vocabulary DataFrame.
    """
    keys = ["split", "representation"]
    vocabularies = reduce(
        DataFrame.unionByName,
        [
            vocab.toDF("unit").withColumns(
                {"representation": lit(name), "known": lit(True)}
            )
            for name, (_, vocab) in representations.items()
        ],
    )
    tokens_by_name = create_map(
        *[
            col
            for name, (tokens, _) in representations.items()
            for col in (lit(name), tokens)
        ]
    )
    occurrences = (
        repartition_by_keys(corpus, "row_id")
        .select(
            "row_id", "split", explode(tokens_by_name).alias("representation", "units")
        )
        .select("row_id", *keys, explode_outer("units").alias("unit"))
    )
    lookup = Lookup.measure(checkpointed(vocabularies), octet_length("unit"))
    joined = lookup.join_spreading_hot_keys(
        occurrences, ["representation", "unit"], "row_id", how="left"
    )
    review_counts = joined.groupBy("row_id", *keys).agg(
        count("unit").alias("n_units"),
        count("known").alias("n_known"),
        F.expr("bigint(count(known) = 0) AS n_zero_reviews"),
    )
    oov_tokens = (
        joined.filter("unit IS NOT NULL AND known IS NULL")
        .select(*keys, "unit")
        .distinct()
    )
    all_groups = [
        (split, name) for split in ("train", "test") for name in representations
    ]
    count_cols = ["n_units", "n_known", "n_unknown_distinct", "n_zero_reviews"]
    return (
        create_small_df(
            corpus.sparkSession, all_groups, "split string, representation string"
        )
        .unionByName(review_counts, allowMissingColumns=True)
        .unionByName(
            oov_tokens.withColumn("n_unknown_distinct", lit(1)),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(*[zeroifnull(F.sum(col_name)).alias(col_name) for col_name in count_cols])
        .select(
            *keys,
            *count_cols[:2],
            safe_divide("n_known", "n_units").alias("coverage"),
            *count_cols[2:],
        )
    )


def sketch_profile(texts: DataFrame) -> DataFrame:
    """Estimate distinct text and word counts and length quantiles per label in a single scan."""

    def estimate_distinct(expr: str) -> Column:
        return F.expr(f"hll_sketch_estimate(hll_sketch_agg({expr}, {_HLL_BITS}))")

    # Aggregate text-level values once: on the first word's row, or the null row if it has no words.
    is_first = "nvl(place, 0) = 0"
    return (
        texts.select(
            "label",
            xxhash64("text").alias("text"),
            extract_words("text").alias("words"),
        )
        .selectExpr("label", "text", "size(words) AS length", "words")
        .selectExpr(
            "label", "text", "length", "posexplode_outer(words) AS (place, word)"
        )
        .rollup("label")
        .agg(
            F.expr(f"count_if({is_first}) AS n_rows"),
            estimate_distinct(f"if({is_first}, text, NULL)").alias("distinct_texts"),
            estimate_distinct("word").alias("distinct_words"),
            F.expr(
                f"percentile_approx(if({is_first}, length, NULL), array(0.5, 0.9, 0.99)) AS at"
            ),
        )
        .selectExpr(
            f"nvl(label, '{ALL}') AS label",
            "n_rows",
            "distinct_texts",
            "distinct_words",
            "at[0] AS length_p50",
            "at[1] AS length_p90",
            "at[2] AS length_p99",
        )
    )


def sketch_top_terms(
    df: DataFrame, n_terms: int = MAX_TERMS, tracked: int = _TRACKED_TERMS
) -> DataFrame:
    """Find the most frequent terms using mergeable sketches instead of shuffling all terms.

    The sketch reports only terms whose counts exceed its error bound. If it reports too few, all
    other terms have counts below twice that bound, so any of them can pad the result. A second
    pass counts the selected terms exactly. Returns ``term, estimated_total, place``.
    """
    occurrences = df.select(explode(terms("clean")).alias("term"))
    if occurrences.isEmpty():
        return create_small_df(
            df.sparkSession, [], "term string, estimated_total bigint, place int"
        )
    merge_group = (spark_partition_id() / _SKETCHES_PER_MERGE).cast("int")
    top_terms = checkpointed(
        occurrences.groupBy(merge_group)
        .agg(F.expr(f"approx_top_k_accumulate(term, {tracked}) AS sketch"))
        .agg(F.expr(f"approx_top_k_combine(sketch, {tracked}) AS sketch"))
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {n_terms})) AS (term, estimate)"
        )
        .select("term")
    )
    if n_missing := n_terms - top_terms.count():
        other_terms = occurrences.join(broadcast(top_terms), "term", "anti")
        top_terms = checkpointed(
            top_terms.union(other_terms.distinct().orderBy("term").limit(n_missing))
        )
    counts = (
        occurrences.join(broadcast(top_terms), "term", "semi").groupBy("term").count()
    )
    rank = row_number().over(Window.orderBy(desc("estimated_total"), "term"))
    return counts.toDF("term", "estimated_total").withColumn("place", rank)
