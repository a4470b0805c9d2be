"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rosterlink.llm import parity_sketches, queries
from rosterlink.llm.jaccard_join import JaccardJoin
from rosterlink.llm.parity_sketches import ShingleSets, SimilarityConfig
from rosterlink.llm.sketch_buckets import FAN_OUT
from rosterlink.llm.statements import NEAR_COPIES
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_words,
    ascii_lower,
    collect_document_rows,
    run_duckdb_query,
    split_words,
)
from tests.support import to_multiset, get_sample_dir


def shingles(text, width=5):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def linked(a, b, threshold_percent=75):
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= threshold_percent * (
        len(a) + len(b) - overlap
    )


def make_adversarial_texts():
    """Return near-threshold pairs of many sizes, a chain, dense clusters and a shared passage."""
    rng, texts = random.Random(6), []
    for size in (*range(1, 24), 36, 60, 68, 69, 84, 132, 150, 260, 340):
        words = generate_words(rng, size)
        min_match_length = 4 + -(-3 * (size - 4) // 4)
        texts += [words, words[:min_match_length], words[-(min_match_length - 1) :]]
    chain_words = generate_words(rng, 400)
    texts += [chain_words[start : start + 74] for start in range(0, 300, 10)]
    original = generate_words(rng, 68)
    for base_words in (original, original[:55] + generate_words(rng, 13)):
        for _ in range(150):
            edit_positions = rng.sample(range(68), rng.randint(1, 3))
            texts.append(
                [
                    f"{w}{rng.random()}" if i in edit_positions else w
                    for i, w in enumerate(base_words)
                ]
            )
    passage = generate_words(rng, 40)
    texts += [passage + generate_words(rng, rng.randint(6, 28)) for _ in range(200)]
    texts += [["hot", "copy"]] * 100
    return [" ".join(words) for words in texts]


@pytest.fixture(scope="module")
def rows():
    texts = make_adversarial_texts()
    ids = random.Random(7).sample(range(len(texts)), len(texts))
    return [
        (doc_id, text, "a") for doc_id, text in zip(ids, texts)
    ] + make_edge_case_rows()


@pytest.fixture(scope="module")
def expected(rows):
    """Return the ID of each distinct shingle set, the similar pairs and each set's component ID."""
    set_ids = {}
    for doc_id, text, _ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        set_ids.setdefault(shingles(text), doc_id)
    pairs = [pair for pair in combinations(set_ids, 2) if linked(*pair)]
    components = dict(set_ids)
    while unmerged_pairs := [
        (a, b) for a, b in pairs if components[a] != components[b]
    ]:
        for a, b in unmerged_pairs:
            components[a] = components[b] = min(components[a], components[b])
    return set_ids, pairs, components


@pytest.fixture(scope="module", params=[FAN_OUT, 2], ids=["direct", "relayed"])
def join(spark, rows, request):
    """Return a join with tiles and shards small enough to trigger every skew mitigation."""
    docs = documents(spark, rows, "n_shingles", "component_id")
    return JaccardJoin(
        docs, tile_weight=20_000, shard_shingles=10_000, fan_out=request.param
    )


def test_components_match_brute_force(join, rows, expected):
    set_ids, _, components = expected
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text, _ in rows]
    assert to_multiset(join.components()) == to_multiset(
        (n, len(s), components[s], set_ids[s]) if s else (n, 0, n, n)
        for n, s in doc_shingles
    )


def test_links_match_brute_force(join, expected):
    set_ids, pairs, _ = expected
    links = [(set_ids[a], set_ids[b], len(a & b) / len(a | b)) for a, b in pairs]
    assert 0.75 in {jaccard for *_, jaccard in links}
    assert to_multiset(join.links()) == to_multiset(links)


def test_keeps_one_row_per_component(spark):
    rows = [
        *make_edge_case_rows(),
        (2, "a b c d e f g h", "a"),
        (1, "a b c d e f g", "a"),
    ]
    expected_rows = [
        row for index, row in enumerate(rows) if index not in (6, 7, 11, 13)
    ]
    assert to_multiset(
        collect_document_rows(
            JaccardJoin(documents(spark, rows)).one_of_each_component()
        )
    ) == to_multiset(expected_rows)


@pytest.mark.parametrize("fewest_blocks", [2, 64])
@pytest.mark.parametrize("width, percent", [(5, 75), (1, 50), (3, 90), (2, 100)])
def test_sketches_have_no_false_negatives(monkeypatch, width, percent, fewest_blocks):
    monkeypatch.setattr(parity_sketches, "_FEWEST_BLOCKS", fewest_blocks)
    texts = make_adversarial_texts()[:170] + ["same words here"] * 2
    reference_sets = [shingles(text, width) for text in texts]
    sets = ShingleSets(pa.array(texts), SimilarityConfig(width, percent))
    (set_indices, signatures), (bands, _), bits = (
        sets.signatures(),
        sets.bands(),
        sets.bit_sketches(),
    )
    assert sets.sizes.tolist() == [len(shingle_set) for shingle_set in reference_sets]
    for a, b in combinations(range(len(texts)), 2):
        if linked(reference_sets[a], reference_sets[b], percent):
            assert np.bitwise_count(bits[a] ^ bits[b]).sum() <= len(
                reference_sets[a] ^ reference_sets[b]
            )
            band = int(max(bands[a], bands[b]))
            band_signatures = {
                n: set(signatures[(set_indices == n) & (signatures % 2 == band % 2)])
                for n in (a, b)
            }
            tolerance = sets.tolerance(np.full(len(texts), band))
            assert len(band_signatures[a] & band_signatures[b]) >= max(
                1, *(len(band_signatures[n]) - tolerance[n] for n in band_signatures)
            )


def test_small_graph_is_not_coalesced_into_one_task(spark, monkeypatch):
    chain = [
        " ".join(f"word{n}" for n in range(start, start + 44))
        for start in range(0, 24, 4)
    ]
    docs = documents(
        spark, [(n, text, "a") for n, text in enumerate([*chain, "on its own"])]
    )
    monkeypatch.setattr(
        type(docs), "coalesce", lambda *_: pytest.fail("closed in one task")
    )
    components_df = JaccardJoin(docs).components().select("doc_id", "component_id")
    assert dict(components_df.collect()) == dict.fromkeys(range(6), 0) | {6: 6}


def test_near_misses_are_compared_with_cluster_under_single_pivot(spark, monkeypatch):
    rng = random.Random(3)
    original, texts = generate_words(rng, 200), []
    for num_edits in [0, *[1, 2, 4, 9] * 40]:
        edit_positions = rng.sample(range(200), num_edits)
        words = (
            f"{w}{rng.random()}" if n in edit_positions else w
            for n, w in enumerate(original)
        )
        texts.append(" ".join(words))
    docs = documents(spark, [(n, text, "a") for n, text in enumerate(texts)])
    join = JaccardJoin(docs, tile_weight=25_000)
    merge_inputs = []
    original_merged = join._merged
    monkeypatch.setattr(
        join,
        "_merged",
        lambda *args: merge_inputs.append(args[1]) or original_merged(*args),
    )
    cluster_ids = {
        row.doc_id for row in join.components().filter("component_id = 0").collect()
    }
    sets = [shingles(text) for text in texts]
    reachable = [0]
    for member in reachable:
        reachable += {
            n for n, shingle_set in enumerate(sets) if linked(shingle_set, sets[member])
        } - set(reachable)
    assert cluster_ids == set(reachable) != set(range(len(texts)))
    assert merge_inputs[1].select("pivot").distinct().count() == 1


def test_handles_empty_input(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []


def test_query_matches_duckdb(spark):
    sample_dir = get_sample_dir("sf0.001")
    assert to_multiset(queries.near_copies(spark, sample_dir)) == to_multiset(
        run_duckdb_query(NEAR_COPIES, sample_dir)
    )
