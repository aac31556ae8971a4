"""Mix potentially overlapping sources according to target weights.

Token counts are aggregated by membership pattern, the set of sources a document belongs to. A
min-cost flow allocates each pattern's tokens to source quotas while minimizing repetition. Each
pattern's documents are then ordered by a seeded hash and repeated over multiple passes, and its
sources are assigned consecutive segments of that sequence. A plan stores only the segment cutoffs,
so applying it does not shuffle the text.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    get,
    greatest,
    lit,
    min_by,
    octet_length,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    xxhash64,
    zeroifnull,
)

from moodmill.cluster import Lookup, checkpointed, create_small_df
from moodmill.config import SEED
from moodmill.llm.frames import named
from moodmill.llm.token_flow import Source, capped_targets, min_cost_max_flow

Weights = Mapping[Source, float]


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that determines how many times each document appears in the mix.

    ``quotas`` has one row per source: ``source``, ``source_size``, ``target`` and ``routed``.
    ``routed`` is below the target only when overlapping sources exhaust their shared documents.
    """

    quotas: DataFrame
    rules: Lookup
    pattern: Column
    draw: Column

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``repeats`` and ``credited``, the source each copy is attributed to."""

        def get_credited_source(_: Column, copy_index: Column) -> Column:
            position = array(copy_index, "draw")
            remaining = F.filter(
                "stops", lambda stop: position < array(stop.passes, stop.draw)
            )
            return coalesce(get(remaining, 0), element_at("stops", -1)).source

        passthrough_columns = docs.drop("repeats", "credited").columns
        return self._with_repeats(docs).select(
            *[col("doc")[name].alias(name) for name in passthrough_columns],
            "repeats",
            transform(array_repeat(lit(0), "repeats"), get_credited_source).alias(
                "credited"
            ),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, with the planned number of copies of each row of ``docs``."""
        copies = explode(array_repeat(lit(0), "repeats"))
        return self._with_repeats(docs).select("doc", copies).select("doc.*")

    def _with_repeats(self, docs: DataFrame) -> DataFrame:
        keyed_docs = docs.select(
            struct("*").alias("doc"),
            self.pattern.alias("pattern"),
            self.draw.alias("draw"),
        )
        draw = col("draw")
        last_cutoff = element_at("stops", -1)
        in_last_pass = (draw < last_cutoff.draw) | draw.eqNullSafe(col("filler"))
        repeats = zeroifnull(last_cutoff.passes + in_last_pass.cast("int"))
        return self.rules.join(keyed_docs, ["pattern"], "left", ["draw"]).withColumn(
            "repeats", repeats
        )


def plan_mix(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights | Callable[[list[Source]], Weights],
    id_column: str = "doc_id",
    budget: int | None = None,
    max_repeats: int = 3,
    seed: int = SEED,
    max_patterns: int = 200_000,
) -> MixPlan:
    """Plan a mix of ``budget`` tokens, defaulting to the total token count of ``docs``.

    ``sources`` is an array of a document's source names and ``size`` is its token count.
    ``weights`` maps sources to weights, or is a callable that builds the mapping from the observed
    names (in code point order, null last). Targets are capped at ``max_repeats`` times the source
    size. Documents are never split, so a pattern deviates from its token allocation by at most half
    a document. Sampling is deterministic given the ids and the seed.

    A null name is treated as a regular source. Documents with a null or empty array, or with only
    unweighted sources, are excluded. Null and negative sizes count as 0. Rows sharing an id,
    including null, are all counted and sampled together. Empty input produces an empty mix. Only
    pattern totals are collected to the driver; more than ``max_patterns`` raises ``ValueError``.
    """
    spark = docs.sparkSession
    pattern = coalesce(to_json(array_sort(array_distinct(sources))), lit("[]"))
    draw = xxhash64(lit(seed), named(id_column))
    token_count = greatest(size.cast("long"), lit(0))
    doc_sizes = checkpointed(
        docs.select(
            pattern.alias("pattern"), draw.alias("draw"), token_count.alias("size")
        )
    )
    pattern_totals = doc_sizes.groupBy("pattern").agg(
        F.sum("size"), count("*").alias("n_docs")
    )
    pattern_rows = sorted(pattern_totals.limit(max_patterns + 1).collect())
    if len(pattern_rows) > max_patterns:
        raise ValueError(
            f"The documents have more than {max_patterns} combinations of sources"
        )

    sources_by_pattern = {key: tuple(json.loads(key)) for key, _, _ in pattern_rows}
    supplies = {sources_by_pattern[key]: supply for key, supply, _ in pattern_rows}
    source_sizes = Counter()
    for names, supply in supplies.items():
        source_sizes.update(dict.fromkeys(names, supply))
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    targets = capped_targets(
        {name: max_repeats * source_sizes[name] for name in names},
        weights(names) if callable(weights) else weights,
        sum(supplies.values()) if budget is None else budget,
    )
    flow = min_cost_max_flow(
        supplies, {name: round(targets[name]) for name in names}, max_repeats
    )

    routed, segment_rows = Counter(), []
    for key, supply, _ in pattern_rows:
        allocations = flow.get(sources_by_pattern[key], {})
        routed.update(allocations)
        for index, (source, end) in enumerate(
            zip(allocations, accumulate(allocations.values())), 1
        ):
            segment_rows.append(
                (key, index, index == len(allocations), source, *divmod(end, supply))
            )
    segments = create_small_df(
        spark,
        segment_rows,
        "pattern string, no int, last boolean, source string, passes int, rest bigint",
    )
    quotas = create_small_df(
        spark,
        [
            (name, source_sizes[name], float(targets[name]), routed[name])
            for name in names
        ],
        "source string, source_size bigint, target double, routed bigint",
    )
    max_docs = max((row.n_docs for row in pattern_rows), default=0)
    cutoffs = _find_cutoffs(
        doc_sizes, segments, bucket_bits=max(8, max_docs.bit_length() // 2)
    )
    return MixPlan(quotas, _build_sampling_rules(doc_sizes, cutoffs), pattern, draw)


def _build_pattern_lookup(df: DataFrame) -> Lookup:
    return Lookup.measure(checkpointed(df), octet_length(to_json(struct("*"))))


def _find_cutoffs(
    doc_sizes: DataFrame, segments: DataFrame, bucket_bits: int
) -> Lookup:
    """Find the first ``draw`` that overflows each segment and the token ``gap`` left before it.

    Sizes are pre-aggregated by hash range, so only the bucket containing the cutoff is sorted.
    """
    bucketed = doc_sizes.withColumn("bucket", shiftright("draw", 64 - bucket_bits))
    contains_cutoff = (col("rest") >= 0) & (col("rest") < col("size"))

    def sum_preceding_sizes(order_by: str, *partition_by: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - col("size")

    cutoff_buckets = _build_pattern_lookup(
        bucketed.groupBy("pattern", "bucket")
        .agg(F.sum("size").alias("size"))
        .withColumn("before", sum_preceding_sizes("bucket", "pattern"))
        .join(segments, "pattern")
        .withColumn("rest", col("rest") - col("before"))
        .filter(contains_cutoff)
        .select(*segments.columns, "bucket")
    )
    return _build_pattern_lookup(
        cutoff_buckets.join(bucketed, ["pattern", "bucket"], "inner", ["draw"])
        .groupBy(*segments.columns, "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("rest", col("rest") - sum_preceding_sizes("draw", "pattern", "no"))
        .filter(contains_cutoff)
        .selectExpr(
            "pattern", "last", "rest AS gap", "struct(no, passes, draw, source) AS stop"
        )
    )


def _build_sampling_rules(doc_sizes: DataFrame, cutoffs: Lookup) -> Lookup:
    """Compute each pattern's sorted ``stops`` and ``filler``, the draw that best fills the gap."""
    last_cutoffs = Lookup(cutoffs.table.filter("last"), cutoffs.n_bytes)
    size_error = F.abs(col("size") - col("gap"))
    fillers = (
        last_cutoffs.join(doc_sizes, ["pattern"], "inner", ["draw"])
        .filter((col("draw") >= col("stop.draw")) & (size_error < col("gap")))
        .groupBy("pattern")
        .agg(min_by("draw", struct(size_error, "draw")).alias("filler"))
    )
    sorted_cutoffs = cutoffs.table.groupBy("pattern").agg(
        sort_array(collect_list("stop"))
    )
    return _build_pattern_lookup(
        sorted_cutoffs.toDF("pattern", "stops").join(fillers, "pattern", "left")
    )
