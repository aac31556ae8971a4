import numpy as np
import pyarrow.parquet as pq
import pytest

from moodmill.cluster import create_small_df
from moodmill.llm import jobs_sql
from moodmill.llm.hash_forest import (
    HASH_BITS,
    HashForest,
    Hyperplanes,
    matched_prefix_lengths,
)
from moodmill.llm.impact_search import (
    ImpactIndex,
    find_top_k_candidates,
    posting_segments,
)
from moodmill.llm.jobs import nearest_vectors, top_inner_products
from tests.sql_check import assert_same_rows, run_sql

SCHEMA = "vec_id bigint, embedding array<double>, rank string, vector string"

INVALID_ROWS = [
    (900, None),
    (901, [1.0, None]),
    (902, [np.nan]),
    (903, [-np.inf]),
    (None, [1.0]),
]


def make_edge_case_vectors() -> dict[int, list[float]]:
    """Return vectors of varying norm (a third are duplicates), including zero, short, empty and huge ones."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(300, 8)) * rng.lognormal(size=(300, 1))
    matrix[::3] = matrix[0]
    return dict(enumerate(matrix.tolist())) | {
        1: [0.0] * 8,
        2: [-0.5],
        4: [],
        5: [3e6, -2e6],
    }


def table_of(spark, vectors: dict):
    return create_small_df(
        spark, [*vectors.items(), (7, vectors[7]), *INVALID_ROWS], SCHEMA
    )


def brute_force_top_k(vectors: dict, query_ids, k: int, cost_fn) -> list[tuple]:
    max_dim = max(map(len, vectors.values()))
    padded = {
        vec_id: np.pad(vector, (0, max_dim - len(vector)))
        for vec_id, vector in vectors.items()
    }
    return [
        (query_id, rank, vec_id, cost)
        for query_id in sorted(query_ids)
        for rank, (cost, vec_id) in enumerate(
            sorted(
                (cost_fn(padded[query_id], padded[vec_id]), vec_id)
                for vec_id in padded
                if vec_id != query_id
            )[:k],
            1,
        )
    ]


def negative_product(one: np.ndarray, other: np.ndarray) -> int:
    return -int(np.floor(256 * one).astype(int) @ np.floor(256 * other).astype(int))


def distance(one: np.ndarray, other: np.ndarray) -> float:
    return float(np.sqrt(np.square(one - other).sum()))


def recall(retrieved: list, ground_truth: list) -> float:
    retrieved_pairs = {(row[0], row[2]) for row in retrieved}
    return np.mean([(row[0], row[2]) in retrieved_pairs for row in ground_truth])


@pytest.mark.parametrize(("k", "shard_rows", "levels"), [(3, 20, 2), (400, 150, 32)])
def test_impact_search_matches_brute_force(spark, monkeypatch, k, shard_rows, levels):
    monkeypatch.setattr("moodmill.llm.shards.BLOCK_NUMBERS", 300 * k)
    vectors = make_edge_case_vectors()
    vectors_df = table_of(spark, vectors | {904: [1e30]})
    index = ImpactIndex.build(vectors_df, impact_levels=levels, shard_rows=shard_rows)
    actual = sorted(
        (*row[:3], -row.score) for row in index.search(vectors_df, k).collect()
    )
    assert actual == brute_force_top_k(vectors, vectors, k, negative_product)


def test_early_termination_skips_most_postings_when_impacts_are_skewed():
    rng = np.random.default_rng(1)
    vectors = (20 * rng.lognormal(0, 1, (4000, 32))).astype(int)
    field_names = ("postings", "segment_offsets", "dimensions", "impacts")
    shard = dict(zip(field_names, posting_segments(vectors, 256)), vectors=vectors)
    query = vectors[:1] ** 2 // 100
    exclusion_mask = np.zeros((4000, 1), bool)
    *_, (candidate_rows, _, n_read) = find_top_k_candidates(
        shard, query, exclusion_mask, np.array([-np.inf]), 5
    )
    assert (
        set(np.argsort(-vectors @ query[0])[:5]) <= set(candidate_rows)
        and len(candidate_rows) <= 80
    )
    assert n_read < len(shard["impacts"]) / 2


def test_top_inner_products_match_reference_sql(spark, medium_dir):
    expected = run_sql(jobs_sql.TOP_INNER_PRODUCTS, medium_dir)
    assert_same_rows(top_inner_products(spark, medium_dir).toArrow(), expected)


def test_prefix_search_selects_exactly_the_longest_prefix_matches():
    vectors = np.random.default_rng(2).normal(size=(500, 16))
    planes = Hyperplanes.fit(vectors[:100], n_trees=6, seed=0)
    shard = dict(
        zip(("strings", "rows"), planes.sorted_trees(vectors)), ids=np.arange(500)
    )
    hashes = planes.strings(vectors)
    is_self_match = np.eye(500, dtype=bool)[:20]
    actual = matched_prefix_lengths(shard, hashes[:20], is_self_match, wanted=25)
    bit_length = np.vectorize(lambda value: int(value).bit_length())
    for query_idx, depths in enumerate(actual):
        prefix_lengths = np.where(
            is_self_match[query_idx],
            -1,
            HASH_BITS - bit_length(hashes ^ hashes[query_idx]).min(1),
        )
        assert (
            depths.tolist()
            == np.where(
                prefix_lengths >= np.sort(prefix_lengths)[-25], prefix_lengths, -1
            ).tolist()
        )


def test_hash_forest_handles_edge_case_vectors(spark):
    vectors_df = table_of(spark, make_edge_case_vectors())
    vectors = {
        vec_id: vector
        for vec_id, vector in make_edge_case_vectors().items()
        if any(vector)
    }
    forest = HashForest.build(vectors_df, n_trees=16, shard_rows=100)
    all_neighbours = sorted(
        map(tuple, forest.search(vectors_df.filter("vec_id < 9"), 400).collect())
    )
    assert all_neighbours == brute_force_top_k(
        vectors, [0, 2, 3, 5, 6, 7, 8], 400, distance
    )
    assert (
        recall(
            forest.search(vectors_df, 10).collect(),
            brute_force_top_k(vectors, vectors, 10, distance),
        )
        >= 0.9
    )


def test_few_candidates_give_high_recall_on_clustered_data(spark):
    rng = np.random.default_rng(3)
    points = np.repeat(5 + rng.normal(size=(100, 24)), 20, 0) + rng.normal(
        0, 0.2, (2000, 24)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_small_df(spark, vectors.items(), SCHEMA)
    neighbours_df = HashForest.build(vectors_df).search(
        vectors_df.filter("vec_id % 100 = 0"), 10, candidates=40
    )
    assert (
        recall(
            neighbours_df.collect(),
            brute_force_top_k(vectors, range(0, 2000, 100), 10, distance),
        )
        >= 0.95
    )


def test_nearest_vectors_meet_recall_target(spark, medium_dir):
    embeddings = pq.read_table(f"{medium_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(embeddings["vec_id"], embeddings["embedding"]))
    actual = nearest_vectors(spark, medium_dir).collect()
    expected = brute_force_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10, distance
    )
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    for row in actual:
        assert row.score == distance(
            np.array(vectors[row.query_id]), np.array(vectors[row.vec_id])
        )
