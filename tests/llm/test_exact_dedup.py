"""Tests for exact deduplication and its index."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from rosterlink.llm import corpus, exact_dedup, queries
from rosterlink.llm.exact_dedup import (
    BucketDirectory,
    TextIndex,
    build_index,
    drop_duplicate_texts,
)
from rosterlink.llm.statements import EXACT_COPIES
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    ascii_lower,
    collect_document_rows,
    run_duckdb_query,
)
from tests.support import to_multiset, get_physical_plan, get_sample_dir


def make_rows_with_duplicates():
    rng = random.Random(4)
    texts = (
        [f"Text {rng.randrange(80)}" for _ in range(200)]
        + ["hot"] * 100
        + ["É", "é", "HOT "]
    )
    return [(n, text, "a") for n, text in enumerate(texts)] + make_edge_case_rows()


def reference_exact_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text, _ in rows:
        ids_by_text[ascii_lower(text)].append(doc_id)
    for doc_id, text, _ in rows:
        ids, digest = (
            ids_by_text[ascii_lower(text)],
            hashlib.sha256(ascii_lower(text).encode()).hexdigest(),
        )
        keep_id = max((n for n in ids if n is not None), default=None)
        yield doc_id, keep_id, len(ids), doc_id == keep_id, digest


def test_index_chains_key_collisions_and_extends_incrementally(spark):
    rows = make_rows_with_duplicates()
    index_options = {"bucket_bytes": 16_000, "key_bits": 3}
    first_index = build_index(documents(spark, rows[:150]), **index_options)
    reopened_index = TextIndex(spark, first_index.path)
    second_index = build_index(
        documents(spark, rows[150:], "kept"), previous=reopened_index, **index_options
    )
    assert to_multiset(second_index.verdicts()) == to_multiset(
        list(reference_exact_dedup(rows))[150:]
    )
    assert 0 < first_index.directory.depth < second_index.directory.depth
    entries = second_index.entries().collect()
    buckets = second_index.directory.buckets()
    assert sorted(entry.text.decode() for entry in entries) == sorted(
        {ascii_lower(r[1]) for r in rows}
    )
    assert all(
        e.bucket == buckets[e.key >> 3 - second_index.directory.depth] for e in entries
    )


def test_only_overfull_buckets_are_split():
    directory = BucketDirectory().split_overfull(
        np.array([1, 1, 1, 1, 4, 90, 2, 2]), capacity=5
    )
    assert directory.local_depths.tolist() == [1, 1, 1, 1, 3, 3, 2, 2]
    assert directory.buckets().tolist() == [0, 0, 0, 0, 1, 2, 3, 3]


def test_hot_text_is_pre_aggregated_without_python_udfs(spark):
    rows = [(n, "Hot" if n % 3 == 0 else str(n), "a") for n in range(900)]
    hashed_df = exact_dedup._hash_documents(documents(spark, rows))
    load_histogram, duplicate_histogram = exact_dedup._prefix_histograms(
        BucketDirectory(), hashed_df, capacity=40_000
    )
    assert np.count_nonzero(duplicate_histogram) == 1
    entries_df = hashed_df.selectExpr(
        "digest", "text", "row_key.doc_id keep_id", "1L group_size"
    )
    bucketed_df = exact_dedup._assign_buckets(
        entries_df,
        BucketDirectory().split_overfull(load_histogram, 40_000),
        duplicate_histogram > 0,
    )
    assert [
        (e.keep_id, e.group_size) for e in bucketed_df.collect() if e.text == b"hot"
    ] == [(897, 300)]
    assert all(e.key == int.from_bytes(e.digest[:6]) for e in bucketed_df.collect())
    plan = get_physical_plan(bucketed_df)
    assert "partial_sum" in plan and "Arrow" not in plan and "Python" not in plan


def test_digest_collision_raises_instead_of_merging():
    # Simulate a collision, since no real SHA-256 collision is known.
    entries = [
        exact_dedup._IndexEntry(0, 0, b"same", text, 1, 1) for text in (b"a", b"b")
    ]
    with pytest.raises(ValueError, match="SHA-256"):
        list(exact_dedup._merge_sorted_entries(exact_dedup._to_batches(entries)))


@pytest.mark.parametrize("broadcast_bytes", [0, corpus.MAX_BROADCAST_BYTES])
def test_keeps_one_row_per_distinct_text(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = make_rows_with_duplicates()
    expected = {
        row for row, result in zip(rows, reference_exact_dedup(rows)) if result[3]
    }
    assert to_multiset(
        collect_document_rows(drop_duplicate_texts(documents(spark, rows)))
    ) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert build_index(documents(spark, [])).verdicts().collect() == []


def test_query_matches_duckdb(spark):
    sample_dir = get_sample_dir("sf0.001")
    assert to_multiset(queries.exact_copies(spark, sample_dir)) == to_multiset(
        run_duckdb_query(EXACT_COPIES, sample_dir)
    )
