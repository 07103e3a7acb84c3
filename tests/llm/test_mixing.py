"""Tests for source mixing: targets, min-cost max-flow allocation against brute force, and document sampling."""

import random
from collections import Counter
from itertools import product

import pytest

from airshed.llm import mixing, queries
from airshed.llm.mixing import (
    MixConfig,
    allocate_capped_shares,
    mix_documents,
    plan_mix,
    cyclic_weights,
    allocate_words,
)
from tests.llm.support import (
    create_documents_df,
    prose,
    add_conflicting_columns,
    split_words,
)
from tests.support import create_df, collect_sorted_rows


def test_excess_over_cap_is_redistributed_by_weight():
    weights = {"a": 5, "b": 2, None: 1}
    caps = {"a": 10, "b": 55, None: 500, "unweighted": 99}
    assert allocate_capped_shares(100, weights, caps) == {
        "a": 10,
        "b": 55,
        None: 35,
        "unweighted": 0,
    }
    assert allocate_capped_shares(8, weights, caps) == {
        "a": 5,
        "b": 2,
        None: 1,
        "unweighted": 0,
    }
    assert cyclic_weights(5, 2, 1)([None, "é", "a", "Z"]) == {
        "Z": 5,
        "a": 2,
        "é": 1,
        None: 5,
    }


@pytest.mark.parametrize("seed", range(25))
def test_allocate_words_finds_min_cost_max_flow(seed, monkeypatch):
    monkeypatch.setattr(mixing, "_COST_STEPS_PER_PASS", 1)
    rng = random.Random(seed)
    sizes = {
        pattern: rng.randint(0, 3)
        for pattern in [("a", "b"), ("b", "c"), ("a",), ("c",)]
    }
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    edges = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flows(flows) -> tuple:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), n_words in zip(edges, flows):
            outflow[pattern] += n_words
            inflow[source] += n_words
        if inflow - Counter(quotas) or any(
            outflow[pattern] > 2 * size for pattern, size in sizes.items()
        ):
            return -1, 0
        return outflow.total(), -sum(
            n_words + 2 * max(n_words - sizes[pattern], 0)
            for pattern, n_words in outflow.items()
        )

    best_score = max(
        map(score_flows, product(*(range(quotas[source] + 1) for _, source in edges)))
    )
    assert (
        score_flows(sum(allocate_words(sizes, quotas, max_passes=2).values(), []))
        == best_score
    )


def test_multi_source_documents_are_assigned_to_avoid_upsampling(spark):
    memberships = [["web"]] * 200 + [["books", "web", "web"]] * 60 + [["books"]] * 40
    rows = (
        {"doc_id": doc_id, "text": "ten " * 10, "tags": tags}
        for doc_id, tags in enumerate(memberships)
    )
    docs = create_df(spark, rows, "doc_id long, text string, tags array<string>")
    plan = plan_mix(docs, MixConfig({"web": 2, "books": 1}), "tags").collect()
    credit_counts = Counter(
        (len(row.credits), credit.source)
        for row in plan
        for credit in row.credits
        if credit.copies
    )
    assert {row.copies for row in plan} == {1} and credit_counts == {
        (1, "web"): 200,
        (2, "books"): 60,
        (1, "books"): 40,
    }


def test_skewed_source_is_bucketed_and_sampling_depends_only_on_seed(spark, scattered):
    rng = random.Random(0)
    sources = [rng.choice(["hot", "hot", "other"]) for _ in range(1500)]
    docs = create_documents_df(
        spark, ["w " * rng.randint(1, 300) for _ in sources], source=sources
    )

    def collect_plan(df, seed):
        return sorted(
            plan_mix(
                df, MixConfig({"hot": 1, "other": 1}, seed=seed, lot_documents=100)
            ).collect()
        )

    plan = collect_plan(docs, seed=1)
    assert (
        plan == collect_plan(docs.repartition(7), seed=1) != collect_plan(docs, seed=2)
    )
    for source, expected_copies in [("hot", {0, 1}), ("other", {1, 2})]:
        source_rows = [row for row in plan if row.credits[0].source == source]
        assert {row.copies for row in source_rows} == expected_copies
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            source_rows[0].credits[0].target, rel=0.005
        )


def test_mix_handles_edge_cases_and_preserves_input_columns(spark):
    texts = ["a b", "a b", "c d", prose(1, 100_000), None, " "]
    docs = create_documents_df(
        spark,
        texts,
        doc_id=[1, 1, 1, None, 4, 5],
        source=["x", "x", None, "", "x", "blank"],
    )
    docs = add_conflicting_columns(docs, "key", "copies", "size", "pattern")
    mixed_df = mix_documents(docs, MixConfig(cyclic_weights(1), volume=5))
    assert mixed_df.columns == docs.columns and Counter(mixed_df.collect()) == Counter(
        docs.collect()[:4] * 2
    )
    assert mix_documents(docs.limit(0), queries.MIX_CONFIG).collect() == []
    with pytest.raises(ValueError, match="membership patterns"):
        plan_mix(docs, MixConfig({}, max_patterns=2))


def test_source_mix_approximates_targets_on_sample_data(spark, sample_dir):
    sizes = Counter()
    for row in queries.read_table(spark, sample_dir, "documents").collect():
        sizes[row.source] += len(split_words(row.text))
    weights, capped = {
        source: [5, 2, 1][i % 3] for i, source in enumerate(sorted(sizes))
    }, {}
    while True:
        rate = (1.5 * sizes.total() - sum(capped.values())) / sum(
            weights[name] for name in sizes if name not in capped
        )
        targets = {source: rate * weight for source, weight in weights.items()} | capped
        if not (
            over_cap := {
                source: 2 * size
                for source, size in sizes.items()
                if targets[source] > 2 * size
            }
        ):
            break
        capped |= over_cap

    result = queries.source_mix(spark, sample_dir)
    assert capped and result.filter("taken NOT IN (0, size, 2 * size)").isEmpty()
    for source, size, target, sampled_words in collect_sorted_rows(
        result.groupBy("source", "source_size", "target").sum("taken")
    ):
        assert (size, target) == (sizes[source], pytest.approx(targets[source]))
        assert sampled_words == pytest.approx(target, rel=0.01)
