import re
from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from moodmill.cluster import create_small_df
from moodmill.llm.jobs import source_mix, standard_mix
from moodmill.llm.mixing import plan_mix
from moodmill.llm.token_flow import COST_STEPS, capped_targets, min_cost_max_flow
from moodmill.llm.words import word_count
from tests.helpers import collect_sorted_rows

SOURCE_COMBINATIONS = [("a",), ("a", "b"), ("b", "c"), ("a", "c")]


def repetition_cost(used: int, supply: int) -> int:
    return sum(-(-token * COST_STEPS // supply) for token in range(1, used + 1))


def score_flow(arcs: dict, supplies: dict, quotas: dict) -> tuple[int, int]:
    """Rank a flow by most tokens, then lowest cost. Infeasible flows rank last."""
    used, received = Counter(), Counter()
    for (pattern, source), sent in arcs.items():
        used[pattern] += sent
        received[source] += sent
    if any(used[p] > 2 * supplies[p] for p in used) or any(
        received[s] > quotas[s] for s in quotas
    ):
        return -1, 0
    return used.total(), -sum(repetition_cost(used[p], supplies[p]) for p in used)


@settings(max_examples=60, deadline=None, database=None)
@given(st.tuples(*[st.integers(0, 3)] * 4), st.tuples(*[st.integers(0, 3)] * 3))
def test_min_cost_max_flow_matches_brute_force(sizes, demands):
    supplies = dict(zip(SOURCE_COMBINATIONS, sizes))
    quotas = dict(zip("abc", demands))
    arcs = [(pattern, source) for pattern in SOURCE_COMBINATIONS for source in pattern]
    all_flows = product(*[range(quotas[source] + 1) for _, source in arcs])
    best_score = max(
        score_flow(dict(zip(arcs, sent)), supplies, quotas) for sent in all_flows
    )
    flow = min_cost_max_flow(supplies, quotas, max_repeats=2)
    actual = {
        (pattern, name): sent
        for pattern in flow
        for name, sent in flow[pattern].items()
    }
    assert score_flow(actual, supplies, quotas) == best_score


def test_redistributes_excess_over_cap():
    targets = capped_targets(
        {"a": 10, "b": 50, "c": 500, "d": 9}, {"a": 5, "b": 2, "c": 1}, 100
    )
    assert targets == {"a": 10, "b": 50, "c": 40, "d": 0}


def test_source_mix_meets_targets_within_tolerance(spark, medium_dir, documents):
    actual = {row.doc_id: row for row in source_mix(spark, medium_dir).collect()}
    sizes, sampled_sizes = Counter(), Counter()
    for doc in documents:
        row = actual[doc["doc_id"]]
        assert row.size == len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"]))
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
        sizes[doc["source"]] += row.size
        sampled_sizes[doc["source"]] += row.taken

    weights, capped = dict(zip(sorted(sizes), cycle((5, 2, 1)))), {}
    for _ in weights:
        remaining = Fraction(sizes.total() - sum(capped.values()))
        unit = remaining / sum(
            weight for name, weight in weights.items() if name not in capped
        )
        targets = {
            name: capped.get(name, unit * weight) for name, weight in weights.items()
        }
        capped = {
            name: 3 * sizes[name] for name in sizes if targets[name] >= 3 * sizes[name]
        }
    for doc in documents:
        row, source = actual[doc["doc_id"]], doc["source"]
        assert (row.source_size, row.target) == (sizes[source], float(targets[source]))
        assert sampled_sizes[source] == pytest.approx(row.target, rel=0.05)


def test_assigns_shared_documents_to_minimise_repetition(
    spark, no_broadcasts, uncoalesced
):
    memberships = [["web"]] * 300 + [["wiki", "web", "wiki"]] * 100 + [["wiki"]] * 20
    rows = [
        (i, names, 10)
        for i, names in enumerate([*memberships, None, [], ["unweighted"]])
    ]
    docs = create_small_df(
        spark, rows, "doc_id int, tags array<string>, n int"
    ).repartition(3)
    plan = plan_mix(docs, col("tags"), col("n"), {"web": 4, "wiki": 1}, budget=4200)
    actual = plan.assign(docs).collect()
    assert Counter(name for row in actual for name in row.credited) == {
        "web": 336,
        "wiki": 84,
    }
    assert all(set(row.credited) <= set(row.tags or ()) for row in actual)
    assert {row.doc_id: row.repeats for row in actual} == {
        i: int(i < 420) for i in range(423)
    }


def test_edge_case_mix_is_independent_of_partitioning(spark):
    rows = [(i, "hot" if i % 3 else None, "w " * (i % 7), "x", "y") for i in range(90)]
    rows += [(None, "hot", "a b", "x", "y"), (90, "hot", None, "x", "y"), rows[5]]
    rows += [(91, "long", "word " * 200_000, "x", "y")]
    schema = "doc_id int, source string, text string, repeats string, doc string"
    docs = create_small_df(spark, rows, schema)
    mixed = standard_mix(docs, word_count("text")).apply(docs)
    shuffled = docs.repartition(5)
    assert mixed.columns == docs.columns
    assert collect_sorted_rows(mixed) == collect_sorted_rows(
        standard_mix(shuffled, word_count("text")).apply(shuffled)
    )
    copies = Counter(row.doc_id for row in mixed.collect())
    assert (copies[None], copies[4], copies[5], copies[91]) == (3, 3, 6, 1)


def test_rejects_too_many_source_combinations(spark):
    docs = spark.range(5).withColumnRenamed("id", "doc_id")
    with pytest.raises(ValueError, match="combinations"):
        plan_mix(docs, array(col("doc_id").cast("string")), lit(1), {}, max_patterns=4)
