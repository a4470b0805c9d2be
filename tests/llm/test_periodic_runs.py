"""Tests for periodic run detection against a reference implementation. All texts are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from rosterlink.llm import periodic_runs
from rosterlink.llm.periodic_runs import (
    longest_run,
    synchronising_positions,
    with_periodic_runs,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_words,
    collect_document_rows,
    split_words,
)
from tests.llm.repetitions import collapsed, find_periodic_runs
from tests.support import to_multiset


def make_repetitive_texts(count):
    """Generate noisy nested repeats over a small vocabulary, so runs of many periods overlap."""
    rng = random.Random(21)

    def generate_repeats(depth):
        if depth == 0:
            return rng.choices("abc", k=rng.randint(1, 3))
        unit = generate_repeats(depth - 1)
        repeated = (unit * 30)[
            : rng.randint(len(unit), len(unit) * rng.choice([2, 4, 30]))
        ]
        return (
            repeated
            + rng.choice(
                [[], generate_repeats(0), generate_repeats(depth - 1), repeated[1:]]
            )
        )[:700]

    return [" ".join(generate_repeats(rng.randint(1, 4))) for _ in range(count)]


def make_known_repetition_texts():
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 900:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = "".join("ab"[n.bit_count() % 2] for n in range(700))
    return [
        " ".join(text)
        for text in (fibonacci[-1], thue_morse, "a" * 500, "a" * 11, "a" * 12)
    ]


def detect_runs(spark, texts, **options):
    docs = documents(spark, [(n, text, "a") for n, text in enumerate(texts)])
    return with_periodic_runs(docs, **options).orderBy("doc_id")


@pytest.mark.parametrize("min_words", [2, 12])
def test_finds_all_runs(spark, min_words):
    texts = make_repetitive_texts(400) + make_known_repetition_texts()
    rows = detect_runs(spark, texts, min_words=min_words).collect()
    for text, row in zip(texts, rows, strict=True):
        runs = find_periodic_runs(split_words(text), min_words)
        assert (row.runs, row.collapsed) == (runs, collapsed(split_words(text), runs))
    assert len({run.period for row in rows for run in row.runs}) > 100


def test_finds_runs_whose_halves_have_no_synchronising_position(spark, monkeypatch):
    words = list("ab" * 60 + "a" + "ab" * 70)
    expected = find_periodic_runs(words)
    assert max(period for *_, period in expected) == 121
    assert detect_runs(spark, [" ".join(words)]).first().runs == expected
    monkeypatch.setattr(periodic_runs, "_across_regions", lambda runs: runs[:2, :0])
    context_only_runs = detect_runs(spark, [" ".join(words)]).first().runs
    assert max(run.period for run in context_only_runs) < 3 * 8 - 1


def test_synchronising_positions_are_consistent_dense_and_bounded_in_count():
    scale, rng = 16, np.random.default_rng(5)
    window_ids = rng.integers(1 << 30, size=3000)
    window_ids[2000:2500] = window_ids[100:600]
    positions = synchronising_positions(
        window_ids, scale, periodic=np.arange(1000, 1200)
    )

    def get_relative_positions(start, length):
        return (
            positions[(positions >= start) & (positions < start + length)] - start
        ).tolist()

    assert get_relative_positions(100, 500 - scale) == get_relative_positions(
        2000, 500 - scale
    )
    assert get_relative_positions(1000, 200 - scale) == []
    assert np.count_nonzero(np.diff(positions) > scale) == 1
    assert len(positions) < 3 * len(window_ids) / scale


def test_finds_long_periods_in_very_long_text(spark):
    unit = [
        f"{word}{n}" for n, word in enumerate(generate_words(random.Random(2), 70_001))
    ]
    words = ["first", *unit * 3, *unit[:5], *["again"] * 100_000]
    row = detect_runs(spark, ["\n".join(words)]).first()
    assert row.runs == [(1, 210_008, 70_001), (210_009, 100_000, 1)]
    assert row.collapsed == " ".join(["first", *unit, "again"])


def test_preserves_input_columns_for_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "Go go " * 6, "a"),
        (2, "go\t\n" * 6, "a"),
        (3, "go " * 6, "a"),
    ]
    result = with_periodic_runs(documents(spark, rows, "runs", "collapsed"))
    assert to_multiset(
        collect_document_rows(result.drop("runs", "collapsed"))
    ) == to_multiset(rows)
    for row in result.collect():
        runs = [(0, 12, 2)] if row.doc_id == 1 else []
        assert (row.runs, row.collapsed) == (
            runs,
            collapsed(split_words(row.text), runs),
        )
    assert with_periodic_runs(documents(spark, [])).collect() == []


def test_longest_run_breaks_ties_by_earliest_start(spark):
    texts = ["x " * 12 + "a b " * 7 + "c " * 14, "no run"]
    longest = detect_runs(spark, texts).select(longest_run(col("runs"))).collect()
    assert longest == [((12, 14, 2),), (None,)]
