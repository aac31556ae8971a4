"""Skip-gram word vectors with negative sampling, trained on co-occurrence counts.

The skip-gram loss depends on the corpus only through word co-occurrence counts (Levy and Goldberg,
2014). The texts are therefore scanned only to count words and word pairs for all folds, and the
training passes run over those counts. Unlike MLlib's trainer, which scans all texts in every pass
and keeps all vectors on one machine, this is deterministic for a given seed and has no limit on
vocabulary size.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from moodmill.cluster import MAX_TASKS, checkpointed, ship_library, create_small_df
from moodmill.config import SEED, TEST_FOLD, StudySettings
from moodmill.functions.text import words
from moodmill.models.skip_gram import (
    NOISE_POWER,
    FoldMetadata,
    EmbeddingShard,
    PairTile,
    train,
)

_SCHEMA = "fold int, word string, n_total bigint, embedding array<float>"

_SHARD_WORDS = 50_000
_COMMON_WORDS = 8192
_TILE_PAIRS = 500_000
_SMALL_TILE_PAIRS = 50_000
_MIN_PARALLEL_TILES = 8


@dataclass(frozen=True)
class WordEmbedder:
    """Trains a vector for every word that occurs at least ``min_count`` times."""

    dimensions: int = StudySettings.embedding_dimensions
    window: int = StudySettings.embedding_window
    min_count: int = StudySettings.embedding_min_count
    passes: int = StudySettings.embedding_passes
    seed: int = SEED

    @classmethod
    def of(cls, settings: StudySettings) -> WordEmbedder:
        return cls(
            settings.embedding_dimensions,
            settings.embedding_window,
            settings.embedding_min_count,
            settings.embedding_passes,
            settings.seed,
        )

    def fit(self, corpus: DataFrame, folds: Sequence[int] = (TEST_FOLD,)) -> DataFrame:
        """Return ``fold, word, n_total, embedding``, fitted on the training rows outside each fold.

        Words are hashed into stripes, and the pairs between two stripes form a tile. A word's pairs
        therefore span as many tiles as there are stripes, regardless of its frequency. Its vectors
        are shuffled to each of those tiles in every pass, so all pairs between a rare word and the
        common words are assigned to a single tile.
        """
        spark = corpus.sparkSession
        texts = corpus.filter(col("fold") != TEST_FOLD)
        texts = texts.select("fold", words("clean").alias("words"))
        occurrences = texts.select("fold", explode("words").alias("word"))
        counts = _sum_other_folds(occurrences, ["word"], "1", folds)
        counts = checkpointed(counts.filter(col("amount") >= self.min_count))
        noise_sum = F.sum(F.pow("amount", NOISE_POWER).cast("decimal(28, 9)"))
        fold_stats = (
            counts.groupBy("fold").agg(count("*"), F.sum("amount"), noise_sum).collect()
        )
        if not fold_stats:
            return create_small_df(spark, [], _SCHEMA)
        cooccurrences = texts.select("fold", inline(self._nearby_words()))
        pairs = checkpointed(
            _sum_other_folds(cooccurrences, ["word", "context"], "closeness", folds)
        )

        n_stripes = _choose_stripe_count(pairs.count() / len(folds), len(folds))
        n_tiles = math.comb(n_stripes + 1, 2)
        n_shards = n_stripes * math.ceil(
            max(row[1] for row in fold_stats) / n_stripes / _SHARD_WORDS
        )
        fold_metadata = {
            fold: FoldMetadata(
                fold,
                list(folds).index(fold) * n_shards,
                n_shards,
                n_total,
                float(noise_sum),
            )
            for fold, _, n_total, noise_sum in fold_stats
        }
        fold_index = array_position(lit(list(folds)), col("fold")) - 1

        def get_shard_id(word_col: str) -> Column:
            return fold_index * n_shards + pmod(xxhash64(word_col), lit(n_shards))

        def make_shard(key: int, rows: pa.Table) -> EmbeddingShard:
            rows, metadata = (
                rows.sort_by("word"),
                fold_metadata[rows["fold"][0].as_py()],
            )
            words_and_counts = rows["word"].combine_chunks(), rows["amount"].to_numpy()
            return EmbeddingShard(
                key, metadata, *words_and_counts, self.dimensions, self.seed
            )

        stripe_ids = [
            pmod(xxhash64(side), lit(n_stripes)) for side in ("word", "context")
        ]
        tile_id = greatest(*stripe_ids) * (greatest(*stripe_ids) + 1) / 2 + least(
            *stripe_ids
        )
        sharded_pairs = pairs.filter(col("fold").isin(*fold_metadata)).withColumns(
            {
                "word_shard": get_shard_id("word"),
                "context_shard": get_shard_id("context"),
            }
        )
        if max(row[1] for row in fold_stats) > _COMMON_WORDS:
            sharded_pairs = _with_rare_end(sharded_pairs, counts)
            n_mixed_pairs = sharded_pairs.filter("rare_end IS NOT NULL").count()
            n_rare_tiles = max(1, math.ceil(n_mixed_pairs / len(folds) / _TILE_PAIRS))
            rare_tile_id = n_tiles + pmod(xxhash64("rare_end"), lit(n_rare_tiles))
            tile_id = when(col("rare_end").isNull(), tile_id).otherwise(rare_tile_id)
            n_tiles += n_rare_tiles
        max_groups = len(folds) * max(n_tiles, n_shards)
        n_tasks = min(
            max_groups,
            max(spark.sparkContext.defaultParallelism, max_groups // 4),
            MAX_TASKS,
        )
        trained_shards = train(
            _pack_by_key(
                sharded_pairs, fold_index * n_tiles + tile_id, _make_tile, n_tasks
            ),
            _pack_by_key(counts, get_shard_id("word"), make_shard, n_tasks),
            self.passes,
        )
        rows = trained_shards.flatMap(EmbeddingShard.rows)
        return checkpointed(spark.createDataFrame(rows, _SCHEMA, verifySchema=False))

    def _nearby_words(self) -> Column:
        """Pair each word with the next ``window`` words, weighted as for a random window size."""
        return expr(f"""flatten(transform(words, (word, i) -> transform(
                slice(words, i + 2, {self.window}),
                (later, gap) -> struct(
                    least(word, later) AS word,
                    greatest(word, later) AS context,
                    {self.window} - gap AS closeness
                )
            )))""")


def _with_rare_end(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``rare_end``, the rare word of each pair that contains exactly one common word."""
    max_counts = counts.groupBy("word").agg(F.max("amount").alias("amount"))
    common_words = checkpointed(
        max_counts.orderBy(desc("amount"), "word").limit(_COMMON_WORDS)
    )
    flagged_pairs = pairs
    for side in ("word", "context"):
        flags = common_words.selectExpr(f"word AS {side}", f"true AS common_{side}")
        flagged_pairs = flagged_pairs.join(broadcast(flags), side, "left")
    rare_word_sql = """CASE WHEN common_word AND common_context IS NULL THEN context
        WHEN common_context AND common_word IS NULL THEN word END"""
    return flagged_pairs.select(*pairs.columns, expr(rare_word_sql).alias("rare_end"))


def _choose_stripe_count(pairs_per_fold: float, n_folds: int) -> int:
    """Choose enough stripes to bound tile size and use a few cores, based only on the data."""
    parallel_tiles = min(
        pairs_per_fold / _SMALL_TILE_PAIRS, _MIN_PARALLEL_TILES / n_folds
    )
    return max(
        2, math.ceil(math.sqrt(2 * max(parallel_tiles, pairs_per_fold / _TILE_PAIRS)))
    )


def _pack_by_key(
    rows: DataFrame,
    key: Column,
    factory: Callable[[int, pa.Table], object],
    n_partitions: int,
) -> RDD:
    """Return an RDD with one object per value of ``key``, built on the executors."""

    def serialise_group(group: pa.Table) -> pa.Table:
        return pa.table(
            {"packed": [pickle.dumps(factory(group["key"][0].as_py(), group))]}
        )

    ship_library(rows.sparkSession)
    partitioned = rows.withColumn("key", key.cast("int")).repartitionById(
        n_partitions, "key"
    )
    serialised = partitioned.groupBy("key").applyInArrow(
        serialise_group, "packed binary"
    )
    return serialised.rdd.map(lambda row: pickle.loads(row.packed))


def _make_tile(key: int, pairs: pa.Table) -> PairTile:
    side_tables = [
        pairs.select([f"{side}_shard", side]).rename_columns(["shard", "word"])
        for side in ("word", "context")
    ]
    vocab = pa.concat_tables(side_tables).group_by(["shard", "word"]).aggregate([])
    vocab = vocab.sort_by([("shard", "ascending"), ("word", "ascending")])
    terms = vocab["word"].combine_chunks()
    word_idx, context_idx = (
        pc.index_in(table["word"], terms).to_numpy() for table in side_tables
    )
    return PairTile(
        key,
        terms,
        vocab["shard"].to_numpy(),
        word_idx,
        context_idx,
        pairs["amount"].to_numpy(),
    )


def _sum_other_folds(
    rows: DataFrame, keys: list[str], value_sql: str, folds: Sequence[int]
) -> DataFrame:
    """For each key and fold, sum ``value_sql`` over all other folds using a single shuffle."""
    sums_sql = ", ".join(
        f"{fold}, sum({value_sql}) FILTER (WHERE fold != {fold})" for fold in folds
    )
    aggregated = rows.groupBy(*keys).agg(expr(f"map({sums_sql}) AS sums"))
    return aggregated.selectExpr(*keys, "explode(sums) AS (fold, amount)").filter(
        "amount > 0"
    )
