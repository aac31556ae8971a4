"""An exact, size-aware self-join of documents on the Jaccard similarity of their word shingles.

Small sets are joined on the two-element subsets of their prefixes, which are few and rarely match
by chance. Large sets would have too many subsets, so they scan the inverted lists of their prefix
shingles instead. The size boundary is chosen to minimize the estimated cost (Deng, Tao and Li,
"Overlap Set Similarity Joins with Theoretical Guarantees", 2018).

Before the join, documents that cannot match are filtered out, identical sets are deduplicated, and
similar sets are grouped into cells. Every candidate pair is verified against the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    floor,
    inline,
    lit,
    log2,
    struct,
    zeroifnull,
)

from moodmill.cluster import Lookup
from moodmill.functions.draws import splitmix64
from moodmill.llm.cells import (
    SETS_PER_CELL,
    CELL_CONTENT_COLUMNS,
    compare_cells,
    build_cells,
)
from moodmill.llm.components import connected_components
from moodmill.llm.frames import (
    Batches,
    broadcast_if_small,
    map_batches,
    map_column,
    named,
    with_batched_output,
    checkpoint_and_clean_shuffle,
    with_group_totals,
)
from moodmill.llm.ragged import RaggedArray
from moodmill.llm.shingle_counts import (
    fingerprints,
    flag_link_candidates,
    keep_shared_shingles,
)
from moodmill.llm.words import shingle_sets

# Approximate maximum number of cells that scan an inverted list in one task.
_SCANS_PER_KEY = 128

# Approximate maximum number of candidate pairs per cell in one task.
_PAIRS_PER_KEY = 1024


def jaccard_components(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    boundary: int | None = None,
    cell_sets: int = SETS_PER_CELL,
) -> DataFrame:
    """Return each document's id, ``n_shingles``, ``component_id`` and ``n_links``.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_words`` words has one shingle. Two documents are linked if the Jaccard similarity of
    their shingle sets is at least ``threshold``, and ``component_id`` is the smallest id in the
    connected component. Shingles are compared by 64-bit hash. ``boundary`` overrides the minimum
    size of a large set; neither it nor ``cell_sets`` affects the result.

    Null or blank text has no shingles and no links. Ids are integers, and rows with a null id are
    ignored. Rows sharing an id form one document: duplicates count once, and if the texts differ,
    each is linked independently and ``n_shingles`` is the maximum. Other columns are ignored. An
    empty table returns no rows.
    """
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    if not 0 < min_similarity <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    texts = docs.select(
        named(id_column).cast("long").alias("id"), named(text_column).alias("text")
    )
    texts = texts.filter("id IS NOT NULL")

    sizes = flag_link_candidates(texts, shingle_words, min_similarity)
    members, sets = _distinct_sets(texts, sizes.filter("may_link"), shingle_words)
    n_shingles = sets.agg(F.sum("size")).first()[0] or 0
    cells = build_cells(
        keep_shared_shingles(sets, n_shingles), min_similarity, cell_sets
    )
    size_boundary = choose_size_boundary(cells) if boundary is None else boundary
    links = checkpoint_and_clean_shuffle(
        _verify_candidates(
            cells,
            _find_candidate_cell_pairs(cells, min_similarity, size_boundary),
            min_similarity,
        )
    )
    return sizes.join(_expand_to_documents(members, links), "id", "left").select(
        col("id").alias(id_column),
        "n_shingles",
        coalesce("root", "id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep the smallest id in each ``jaccard_components`` group, plus any rows with a null id."""
    components = jaccard_components(docs, id_column, text_column, **options)
    duplicate_ids = checkpoint_and_clean_shuffle(
        components.filter(named(id_column) != col("component_id")).select(components[0])
    )
    deduplicated = docs.join(
        broadcast_if_small(duplicate_ids, lit(8)), id_column, "left_anti"
    )
    return deduplicated.select(*map(named, docs.columns))


def _distinct_sets(
    texts: DataFrame, wanted: DataFrame, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``wanted`` documents with their ``set_id``, and distinct sets keyed by minimum id."""

    def compute_shingles(column: pa.Array) -> list:
        sets = shingle_sets(RaggedArray.of_bytes(column), shingle_words)
        return [fingerprints(sets), sets.to_binary()]

    candidates = texts.join(
        broadcast_if_small(wanted.select("id"), lit(8)), "id", "left_semi"
    )
    binary_texts = candidates.withColumn("text", col("text").cast("binary"))
    doc_sets = checkpoint_and_clean_shuffle(
        map_column(
            binary_texts,
            "text",
            compute_shingles,
            "fingerprint binary, shingles binary",
            ["id"],
        )
    )
    doc_sets = doc_sets.filter(F.length("shingles") > 0)
    doc_fingerprints = doc_sets.select("fingerprint", "id").distinct()
    aggregations = {"set_id": (F.min, "id"), "copies": (F.sum, lit(1))}
    members = checkpoint_and_clean_shuffle(
        with_group_totals(doc_fingerprints, "fingerprint", "id", **aggregations)
    )
    sets = (
        doc_sets.join(members.filter("id = set_id"), ["fingerprint", "id"])
        .dropDuplicates(["fingerprint", "id"])
        .selectExpr("id", "length(shingles) div 8 AS size", "copies", "shingles")
    )
    return members, checkpoint_and_clean_shuffle(sets)


def choose_size_boundary(cells: DataFrame) -> int:
    """Return the lowest-cost set size at which to switch from subset enumeration to list scans.

    Sizes are bucketed by powers of the fourth root of two, so only a few hundred sums are collected.
    """
    sets = cells.select(inline(arrays_zip("sizes", "prefix_lengths", "scan_costs")))
    n_subsets = col("prefix_lengths") * (col("prefix_lengths") + 1) / 2
    buckets = sets.groupBy(floor(4 * log2("sizes")).alias("step")).agg(
        F.max("sizes").alias("size"),
        F.sum(n_subsets - col("scan_costs")).alias("surcharge"),
    )
    buckets = sorted(buckets.collect())
    boundaries = [0, *(bucket.size + 1 for bucket in buckets)]
    return boundaries[
        np.argmin(np.cumsum([0, *(bucket.surcharge for bucket in buckets)]))
    ]


def _signatures(
    cell: dict, threshold: Fraction, size_boundary: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a cell's probe signatures and its index-only signatures."""
    probing, index_only = [], []
    for size, length, packed in zip(
        cell["sizes"], cell["prefix_lengths"], cell["prefixes"]
    ):
        prefix = np.frombuffer(packed, np.int64)
        if size < size_boundary:
            first, second = np.triu_indices(len(prefix), 1)
            probing.append(splitmix64(prefix).view(np.int64)[first] + prefix[second])
        if size >= size_boundary or size * threshold <= 1:
            probing.append(prefix[:length])
        elif size >= size_boundary * threshold:
            index_only.append(prefix[:length])
    probes = np.unique(RaggedArray.of_rows(probing, np.int64).values)
    return probes, np.setdiff1d(
        RaggedArray.of_rows(index_only, np.int64).values, probes
    )


def _find_candidate_cell_pairs(
    cells: DataFrame, threshold: Fraction, size_boundary: int
) -> DataFrame:
    """Return cell pairs (``a``, ``b``) where one probes an inverted list containing the other."""

    def compute_signatures(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for cell in batch.to_struct_array():
                yield cell["cell"].as_py(), *_signatures(
                    cell.as_py(), threshold, size_boundary
                )

    signatures = map_batches(
        cells.select("cell", "sizes", "prefix_lengths", "prefixes"),
        with_batched_output(compute_signatures),
        "cell bigint, probing array<bigint>, listed array<bigint>",
    )
    postings = checkpoint_and_clean_shuffle(
        signatures.selectExpr(
            "cell", "size(probing) AS n", "posexplode(concat(probing, listed))"
        ).selectExpr("col AS signature", "cell", "pos < n AS probes")
    )
    inverted_lists = checkpoint_and_clean_shuffle(
        with_group_totals(postings, "signature", "cell", length=(F.sum, lit(1)))
        .filter("length > 1")
        .withColumn("parts", ceil(col("length") / _SCANS_PER_KEY))
    )
    salted_probes = inverted_lists.filter("probes").selectExpr(
        "signature", "pmod(xxhash64(cell), parts) AS part", "cell AS seeker"
    )
    replicated_postings = inverted_lists.selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS part"
    )
    matches = salted_probes.join(replicated_postings, ["signature", "part"]).filter(
        "seeker < cell OR NOT probes"
    )
    pairs = matches.selectExpr(
        "least(seeker, cell) AS a", "greatest(seeker, cell) AS b"
    )
    return checkpoint_and_clean_shuffle(pairs.distinct())


def _verify_candidates(
    cells: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``id``, ``root`` and ``n_links`` for the linked sets in each cell and cell pair."""

    def compare_batches(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for cell_a, cell_b in zip(*batch.columns):
                yield compare_cells(cell_a.as_py(), cell_b.as_py(), threshold)

    for side in ("a", "b"):
        content = cells.select(
            col("cell").alias(side), struct(*CELL_CONTENT_COLUMNS).alias(f"of_{side}")
        )
        pairs = Lookup.too_large(content).join_spreading_hot_keys(
            pairs, [side], "a, b", _PAIRS_PER_KEY
        )
    intra_cell = cells.filter(F.size("ids") > 1).select(
        struct(*CELL_CONTENT_COLUMNS).alias("of_a")
    )
    comparisons = pairs.select("of_a", "of_b").unionByName(
        intra_cell, allowMissingColumns=True
    )
    schema = "id array<bigint>, root array<bigint>, n_links array<bigint>"
    links = map_batches(comparisons, with_batched_output(compare_batches), schema)
    return links.select(inline(arrays_zip("id", "root", "n_links")))


def _expand_to_documents(members: DataFrame, links: DataFrame) -> DataFrame:
    """Map each set's ``root`` and link count to its documents, counting duplicates as links."""
    roots = connected_components(links.select("id", "root"))
    combined = (
        members.selectExpr("id", "set_id", "copies", "set_id AS root", "id AS spread")
        .unionByName(
            links.selectExpr("id AS set_id", "n_links", "root AS spread"), True
        )
        .unionByName(roots.selectExpr("node AS set_id", "root"), True)
    )
    aggregations = {"least": (F.min, "root"), "outside": (F.sum, zeroifnull("n_links"))}
    n_links = F.sum(col("outside") + col("copies") - 1)
    return (
        with_group_totals(combined, "set_id", "spread", **aggregations)
        .filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.min("least").alias("root"), n_links.alias("n_links"))
    )
