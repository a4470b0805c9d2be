"""Tests for balanced sampling and the source mixing built on it."""

import random
from collections import Counter

import numpy as np
import pytest

from rosterlink.llm import mixing
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    collect_document_rows,
    split_words,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    sources = ["hot"] * 600 + ["Zed"] * 60 + ["é"] * 150 + [None] * 50
    rows = [(n, "w " * rng.randint(1, 400), source) for n, source in enumerate(sources)]
    return (
        rows
        + [(5000, "same row " * 20, "hot")] * 300
        + [(5001, "", "mute")]
        + make_edge_case_rows()
    )


@pytest.fixture(scope="module")
def plan(spark, rows):
    docs = documents(spark, rows, "copies", "target")
    return mixing.plan_mix(docs, mixing.cyclic_weights([1, 2, 3]), cell_rows=100)


def reference_mixing_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + n % 3 for n, source in enumerate(sources)}
    targets = {}
    while True:
        per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source, weight in weights.items()
            if weight * per_weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * per_weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 9, 60) ** 3.0
    probs = rng.random(60)
    samples = np.array([mixing.run_flight_phase(probs, sizes, rng) for _ in range(600)])
    assert np.allclose(samples @ sizes, probs @ sizes)
    assert np.allclose(samples.sum(axis=1), probs.sum())
    assert np.count_nonzero(samples % 1, axis=1).max() <= mixing.LANDING_ROWS
    assert abs(samples.mean(axis=0) - probs).max() < 0.08


def test_sample_count_is_exact_for_equal_size_documents():
    rng = np.random.default_rng(2)
    sizes = np.full(100, 7.0)
    assert (
        mixing.run_landing_phase(
            mixing.run_flight_phase(np.full(100, 0.3), sizes, rng), sizes, rng
        ).sum()
        == 30
    )


def test_sampled_size_per_source_is_close_to_target(plan, rows):
    sizes = Counter()
    sampled_sizes = Counter()
    summary = mixing.summarize_mix_plan(plan).collect()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_mixing_targets(sizes)
    assert to_multiset(row[:2] for row in summary) == to_multiset(
        (n, len(split_words(text))) for n, text, _ in rows
    )
    for row in summary:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.copies in (0, 1, 2, 3) and row.taken == row.copies * row.size
        sampled_sizes[row.source] += row.taken
    for source in set(sizes) - {"a"}:
        assert sampled_sizes[source] == pytest.approx(targets[source], rel=0.002)
    assert (
        abs(sampled_sizes["a"] - targets["a"]) <= 15_000
    ), "half of its one very long text"


def test_apply_mix_emits_planned_copies(spark, plan, rows):
    mixed = collect_document_rows(mixing.apply_mix(documents(spark, rows), plan))
    planned = [
        [(r.row_key.doc_id, r.size, r.source)] * r.copies for r in plan.collect()
    ]
    actual = [
        (doc_id, len(split_words(text)), source) for doc_id, text, source in mixed
    ]
    assert to_multiset(actual) == to_multiset(sum(planned, []))


def test_plan_is_independent_of_row_order_and_partitioning(spark, plan, rows):
    docs = documents(spark, rows[::-1]).coalesce(1)
    reordered_plan = mixing.plan_mix(
        docs, mixing.cyclic_weights([1, 2, 3]), cell_rows=100
    )
    assert to_multiset(reordered_plan) == to_multiset(plan)


def test_excludes_unweighted_sources_and_caps_copies(spark):
    docs = documents(spark, [(1, "a b", "wanted"), (2, "c " * 50, "other")])
    plan = mixing.plan_mix(docs, mixing.fixed_weights({"wanted": 1}))
    assert to_multiset(plan.select("source", "copies")) == to_multiset(
        [("wanted", 3), ("other", 0)]
    )


def test_empty_input(spark):
    plan = mixing.plan_mix(documents(spark, []), mixing.cyclic_weights([1]))
    assert mixing.summarize_mix_plan(plan).collect() == []
