import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodmill.cluster import create_small_df
from moodmill.llm import jobs_sql
from moodmill.llm.components import connected_components
from moodmill.llm.jaccard_join import choose_size_boundary, jaccard_components
from moodmill.llm.jobs import near_duplicate_groups
from moodmill.llm.ragged import RaggedArray
from moodmill.llm.words import shingle_sets
from tests.sql_check import assert_same_rows, run_sql


def get_shingles(text: str | None, width: int) -> set:
    words = tuple((text or "").encode().lower().split())
    return {words[i : i + width] for i in range(max(1, len(words) - width + 1))} - {()}


def brute_force_join(texts: dict, width: int, threshold: Fraction) -> list[tuple]:
    sets = {key: get_shingles(text, width) for key, text in texts.items()}
    groups = {key: {key} for key in sets}
    degrees = dict.fromkeys(sets, 0)
    for a, b in combinations(sets, 2):
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return sorted((key, len(sets[key]), min(groups[key]), degrees[key]) for key in sets)


def make_edge_case_corpus() -> dict[int, str | None]:
    """Build near-threshold edit chains and stars, duplicates, a shared passage and edge cases."""
    rng = random.Random(0)

    def make_words(n: int) -> list[str]:
        return [f"w{rng.randrange(400)}" for _ in range(n)]

    def mutate(text: list[str]) -> list[str]:
        i = rng.randrange(len(text))
        replaced = text[:i] + make_words(1) + text[i + 1 :]
        return rng.choice([replaced, text + make_words(2), text[1:] or text])

    texts, passage, base = [], make_words(40), make_words(90)
    for length in (1, 3, 6, 9, 14, 24, 50, 120):
        chain = [make_words(length)]
        for _ in range(12):
            chain.append(mutate(chain[-1]))
        texts += chain
    texts += [mutate(base) for _ in range(60)] + [
        passage + make_words(n) for n in range(25)
    ]
    texts += [
        base[:8],
        base[:9],
        base[:8] * 3,
        long := make_words(20_000),
        long[2000:],
    ] + [passage] * 80
    edge_cases = [None, None, "", " \n", "Hello\tWORLD", "hello world", "É é", "é é"]
    edge_cases += ["a\xa0b", "a b", "\0"]
    corpus = [" ".join(text) for text in texts] + edge_cases
    return dict(zip(rng.sample(range(-50, 5000), len(corpus)), corpus))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbé\0 \t\n", max_size=40), max_size=5),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = shingle_sets(RaggedArray.of_bytes(pa.array(texts, pa.string())), width)
    unhashed = [get_shingles(text, width) for text in texts]
    overlaps = [len(set(a) & set(b)) for a in hashed for b in hashed]
    assert overlaps == [len(a & b) for a in unhashed for b in unhashed]


@pytest.mark.parametrize(
    ("width", "threshold", "boundary", "cell_sets"),
    [(5, "4/5", 0, 512), (2, "1/2", 20, 8)],
)
def test_join_matches_brute_force(
    spark, request, monkeypatch, width, threshold, boundary, cell_sets
):
    if boundary:
        request.getfixturevalue("no_broadcasts")
        monkeypatch.setattr("moodmill.llm.jaccard_join._SCANS_PER_KEY", 2)
        monkeypatch.setattr("moodmill.llm.jaccard_join._PAIRS_PER_KEY", 2)
    texts = make_edge_case_corpus()
    rows = [*texts.items(), *list(texts.items())[:9], (None, "hello world")]
    docs = create_small_df(
        spark, rows, "doc_id bigint, text string, id string, n_links string"
    )
    options = {"shingle_words": width, "boundary": boundary, "cell_sets": cell_sets}
    actual = jaccard_components(
        docs.repartition(3), threshold=float(Fraction(threshold)), **options
    )
    assert sorted(actual.collect()) == brute_force_join(
        texts, width, Fraction(threshold)
    )


def test_size_boundary_limits_subsets_to_cost_effective_sizes(spark):
    schema = (
        "sizes array<bigint>, prefix_lengths array<bigint>, scan_costs array<double>"
    )
    high_cost = create_small_df(
        spark, [([10, 40, 500], [3, 9, 101], [900.0, 80.0, 300.0])], schema
    )
    assert choose_size_boundary(high_cost) == 41
    assert (
        choose_size_boundary(
            create_small_df(spark, [([10, 40], [3, 9], [3.0, 9.0])], schema)
        )
        == 0
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((node, 500) for node in range(200, 400)),
        (7, 7),
        (200, 500),
    ]
    actual = connected_components(create_small_df(spark, edges, "a bigint, b bigint"))
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 400), 500], 200
    )
    assert sorted(actual.collect()) == sorted(expected.items())


def test_near_duplicate_groups_match_reference_sql(spark, medium_dir):
    expected = run_sql(jobs_sql.NEAR_DUPLICATE_GROUPS, medium_dir)
    assert_same_rows(near_duplicate_groups(spark, medium_dir).toArrow(), expected)
