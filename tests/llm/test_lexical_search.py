"""Tests for BM25 search and its ball trees against brute force. All texts are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rosterlink.llm import queries, statements
from rosterlink.llm.ball_tree import BallTree, SparseRows
from rosterlink.llm.lexical_search import Bm25, SearchLimits, split_query_blocks, search
from rosterlink.llm.text_arrays import lengths_to_bounds
from rosterlink.session import create_local_df
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    ascii_lower,
    generate_text,
    run_duckdb_query,
)
from tests.support import to_multiset, get_sample_dir


def extract_terms(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", ascii_lower(text))


def ranked(rows, items, top_k=10, k1_tenths=8, b_percent=90):
    """Yield the `top_k` BM25 hits for each query item by scoring every document."""
    doc_term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text, _ in rows
        if extract_terms(text)
    ]
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    total_terms = sum(counts.total() for _, counts in doc_term_counts)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id] |= set(extract_terms(text))

    def bm25_score(terms, counts):
        length_norm = (
            100
            - b_percent
            + b_percent * counts.total() * len(doc_term_counts) // total_terms
        )
        return sum(
            math.floor(
                1000
                * math.log((2 * len(doc_term_counts) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + k1_tenths * length_norm))
            for term in terms & counts.keys()
        )

    for item_id, terms in query_terms.items():
        hits = [
            (doc_id, score)
            for doc_id, counts in doc_term_counts
            if (score := bm25_score(terms, counts))
        ]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(hits[:top_k], 1))


def make_items_df(spark, items):
    return create_local_df(spark, items, "item_id long, text string").selectExpr(
        "*", "'x' AS term"
    )


def to_sparse_rows(matrix):
    row, column = np.nonzero(matrix)
    return SparseRows(
        lengths_to_bounds(np.count_nonzero(matrix, axis=1)), column, matrix[row, column]
    )


def make_clustered_vectors(rng, count, max_value):
    """Generate sparse vectors whose nonzeros mostly fall in one of sixteen column groups."""
    topic = rng.integers(16, size=(count, 1))
    density = np.where(np.arange(320) // 20 == topic, 0.6, 0.002)
    return rng.integers(max_value // 2, max_value, density.shape) * (
        rng.random(density.shape) < density
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(41)
    rows = [(n, generate_text(rng, rng.randint(1, 150)), "a") for n in range(300)]
    rows += [(400 - n, "Tied copy_of 42", "b") for n in range(40)] + [
        (None, "tied COPY", "b")
    ]
    rows += make_edge_case_rows()
    items = [(n, generate_text(rng, rng.randint(1, 20))) for n in range(25)]
    items += [
        (30, "tied, tied; COPY"),
        (31, None),
        (32, "?!"),
        (33, "unheard"),
        (34, "😀 İ één"),
    ]
    items += [
        (35, "x" * 20_000),
        (35, "42"),
        (None, rows[-2][1]),
        (36, generate_text(rng, 5_000)),
    ]
    return rows, items


@pytest.mark.parametrize(
    "sizes",
    [
        SearchLimits(),
        SearchLimits(6_000, 40, 3),
        SearchLimits(tree_rows=5, leaf_rows=1),
    ],
)
def test_hits_match_brute_force_across_search_limits(spark, corpus, sizes):
    rows, items = corpus
    docs = documents(spark, rows, "item_id", "rank", "score", "counted")
    assert to_multiset(
        search(docs, make_items_df(spark, items), sizes=sizes)
    ) == to_multiset(ranked(rows, items))


def test_custom_top_k_and_bm25_parameters(spark, corpus):
    rows, items = corpus
    hits = search(documents(spark, rows), make_items_df(spark, items), 3, Bm25(12, 75))
    assert to_multiset(hits) == to_multiset(ranked(rows, items, 3, 12, 75))


def test_multi_query_blocks_respect_size_limit(spark, corpus):
    blocks = list(split_query_blocks(make_items_df(spark, corpus[1]), 3_000))
    assert to_multiset(
        (n,) for block in blocks for n in block["item_id"].to_pylist()
    ) == to_multiset({(n,) for n, text in corpus[1] if extract_terms(text)})
    assert len(blocks) > 3 and all(
        len(block) == 1 or block.nbytes < 3_000 for block in blocks
    )


@pytest.mark.parametrize(
    "rows, items",
    [
        ([], [(1, "a")]),
        ([(1, None, "a"), (2, "?", "a")], [(1, "a")]),
        ([(1, "a", "a")], []),
    ],
)
def test_returns_no_hits_without_searchable_documents_or_queries(spark, rows, items):
    hits = search(documents(spark, rows), make_items_df(spark, items))
    assert (
        hits.columns == ["item_id", "rank", "doc_id", "score"] and hits.collect() == []
    )


@pytest.mark.parametrize("highest", [3, 1_000_000])
def test_dot_products_never_exceed_enclosing_ball_bounds(highest):
    rng = np.random.default_rng(42)
    tree = BallTree(to_sparse_rows(make_clustered_vectors(rng, 200, highest)), 2)
    query_vectors = to_sparse_rows(make_clustered_vectors(rng, 30, 9))
    for leaf in range(tree.leaves, 2 * tree.leaves):
        max_products = tree.leaf_products(query_vectors, np.full(30, leaf)).max(axis=1)
        for height in range(leaf.bit_length()):
            assert (
                max_products
                <= tree.upper_bounds(query_vectors, np.full(30, leaf >> height))
            ).all()


def test_search_prunes_most_leaves_for_clustered_vectors():
    rng = np.random.default_rng(43)
    vectors = make_clustered_vectors(rng, 2000, 1_000_000)
    weights = make_clustered_vectors(rng, 20, 9_000)
    tree = BallTree(to_sparse_rows(vectors), 16)
    top_scores = np.zeros((20, 5), dtype=np.int64)
    scored_leaves = []
    original_leaf_products = tree.leaf_products
    tree.leaf_products = lambda query_vectors, leaves: scored_leaves.extend(
        leaves
    ) or original_leaf_products(query_vectors, leaves)
    query, row, product = np.concatenate(
        list(tree.search(to_sparse_rows(weights), top_scores))
    ).T

    assert (top_scores == np.sort(weights @ vectors.T)[:, -5:]).all()
    assert (product == (weights @ vectors.T)[query, row]).all()
    assert len(scored_leaves) < 20 * tree.leaves / 4


def test_query_matches_duckdb(spark):
    sample_dir = get_sample_dir("sf0.01")
    hits = queries.benchmark_hits(spark, sample_dir)
    assert [dtype for _, dtype in hits.dtypes] == ["bigint", "int", "bigint", "bigint"]
    assert to_multiset(hits) == to_multiset(
        run_duckdb_query(statements.BENCHMARK_HITS, sample_dir)
    )
