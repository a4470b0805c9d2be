"""Tests for removing boilerplate lines that appear on many sites."""

from collections import defaultdict

import pytest

from rosterlink.llm import corpus, line_dedup, queries
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    make_edge_case_rows,
    documents,
    plan_uses_python,
)
from tests.support import to_multiset, get_physical_plan, get_sample_dir


def reference_line_dedup(rows, min_sites):
    def split_and_strip_lines(text):
        return [line.strip(" \t\v\f\r") for line in (text or "").split("\n")]

    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in filter(None, split_and_strip_lines(text)):
            sites_by_line[line] |= {site} - {None}
    for doc_id, text, _ in rows:
        removed_indices = [
            n
            for n, line in enumerate(split_and_strip_lines(text))
            if len(sites_by_line[line]) >= min_sites
        ]
        cleaned_text = text and "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in removed_indices
        )
        yield doc_id, cleaned_text, tuple(removed_indices)


def make_cross_site_rows(num_sites):
    """Return one row per site, such that the line `on n` appears on exactly n sites."""
    lines = [f"on {n}" for n in range(1, num_sites + 1)]
    return [(site, "\n".join(lines[site:]), f"site{site}") for site in range(num_sites)]


@pytest.mark.parametrize("listed", [0, 3, line_dedup.MAX_INLINED_LINES])
def test_boilerplate_removal_matches_brute_force(spark, listed):
    rows = make_cross_site_rows(9) + make_edge_case_rows()
    rows += [(100, "\n on 9\r\n\nown\non 9\n", f"site{n}") for n in range(6)]
    rows += [(101, "on 4\non 5", None), (102, "on 7\nstays\n" * 3_000, "site0")]
    rows += [(None, "home\non 8", "site0")] * 50
    docs = documents(spark, rows, "removed_lines")
    cleaned_df = line_dedup.remove_boilerplate(docs, listed_lines=listed)
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "source",
        *COLLIDING_COLUMN_NAMES,
        "removed_lines",
    ]
    actual = [
        (row.doc_id, row.text, tuple(row.removed_lines)) for row in cleaned_df.collect()
    ]
    assert to_multiset(actual) == to_multiset(reference_line_dedup(rows, 5))


def test_merged_low_precision_sketches_apply_threshold_exactly(spark):
    occurrences = line_dedup.line_occurrences(
        documents(spark, make_cross_site_rows(200))
    )
    crawls = [occurrences.filter(condition) for condition in ("site < 0", "site >= 0")]
    sketches = line_dedup.merge_sketches(
        *(line_dedup.build_site_sketches(crawl, 7) for crawl in crawls)
    )
    boilerplate_rows = line_dedup.find_boilerplate_lines(
        sketches, occurrences, 80, precision=7
    ).collect()
    assert len(boilerplate_rows) == 121 and {row.exact for row in boilerplate_rows} == {
        True,
        False,
    }
    assert min(row.n_sites for row in boilerplate_rows) == 80


def test_no_shuffle_or_join_when_all_boilerplate_is_inlined(spark, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    plan = get_physical_plan(
        line_dedup.remove_boilerplate(documents(spark, make_cross_site_rows(30)))
    )
    assert "INSET" in plan and "Exchange" not in plan and "Join" not in plan


def test_handles_empty_input(spark):
    assert line_dedup.remove_boilerplate(documents(spark, [])).collect() == []


def test_query_removes_boilerplate_without_python_udfs(spark):
    cleaned_df = queries.texts_without_boilerplate(spark, get_sample_dir("sf0.001"))
    assert (
        not plan_uses_python(cleaned_df)
        and not cleaned_df.filter("n_removed > 0").isEmpty()
    )
