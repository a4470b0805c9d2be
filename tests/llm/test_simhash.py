"""Tests for SimHash fingerprints and the grid join against brute force. All texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import array, col, posexplode, xxhash64

from rosterlink.llm import queries
from rosterlink.llm.simhash import (
    StaggeredGrids,
    SimHashJoin,
    find_close_pairs,
    compute_fingerprints,
)
from rosterlink.session import create_local_df
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_words,
    ascii_lower,
    collect_document_rows,
    plan_uses_python,
    split_words,
)
from tests.support import to_multiset, get_sample_dir


def to_signed_int64(value):
    return value - 2**64 * (value >= 2**63)


def reference_simhash(text):
    words = split_words(ascii_lower(text))
    shingles = [
        words[n : n + 3] for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (np.array(hashes, "u8")[:, None] >> np.arange(64, dtype="u8") & 1).sum(
        axis=0
    )
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def reference_clusters(rows):
    """Return each row's ID, unsigned fingerprint and component ID using all-pairs comparison."""
    fingerprints = [reference_simhash(text) for _, text, *_ in rows]
    components = {fp: {fp} for fp in fingerprints}
    for left, right in combinations(components, 2):
        if (left ^ right).bit_count() <= 2:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    non_null_docs = [
        (row[0], fp) for row, fp in zip(rows, fingerprints) if row[0] is not None
    ]
    return [
        (
            row[0],
            row_fp,
            min(
                (n for n, fp in non_null_docs if fp in components[row_fp]), default=None
            ),
        )
        for row, row_fp in zip(rows, fingerprints)
    ]


def make_near_duplicate_chains():
    """Build chains of texts in which each differs from the previous one by a single word."""
    rng, rows = random.Random(31), []
    for _ in range(6):
        words = generate_words(rng, 900)
        for _ in range(25):
            words[rng.randrange(len(words))] = f"new{len(rows)}"
            rows.append((1000 - len(rows), " ".join(words), "a"))
    return rows


def make_fingerprints_df(spark, fingerprints):
    return create_local_df(
        spark, [(to_signed_int64(fp),) for fp in fingerprints], "fingerprint long"
    )


def test_components_match_brute_force(spark):
    short_texts = [
        "one",
        "One\tTWO",
        "one two",
        "one two three",
        "one two three four",
        "É é é",
    ]
    rows = [
        *make_near_duplicate_chains(),
        *make_edge_case_rows(),
        *((n, text, "a") for n, text in enumerate(short_texts)),
    ]
    docs = documents(spark, rows, "fingerprint", "component_id", "words", "hash")
    expected = [
        (n, to_signed_int64(fp), component)
        for n, fp, component in reference_clusters(rows)
    ]
    assert to_multiset(SimHashJoin(docs).components()) == to_multiset(expected)
    assert any(
        left[2] == right[2] and ((left[1] ^ right[1]) % 2**64).bit_count() > 2
        for left, right in combinations(expected[:150], 2)
    ), "some texts are only connected through others"
    assert not plan_uses_python(
        compute_fingerprints(spark.range(3).selectExpr("id doc_id", "string(id) text"))
    )


def test_deduplicates_to_one_row_per_component(spark):
    rows = [*make_near_duplicate_chains()[:50], *make_edge_case_rows()]
    expected = {
        row
        for row, (n, _, component) in zip(rows, reference_clusters(rows))
        if n == component
    }
    assert to_multiset(
        collect_document_rows(
            SimHashJoin(documents(spark, rows)).one_of_each_component()
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "grids, tile_rows",
    [
        (StaggeredGrids(), 2000),
        (StaggeredGrids(), 5),
        (StaggeredGrids(2, 8, 3), 50),
        (StaggeredGrids(3, 4, 5), 2000),
        (StaggeredGrids(0), 9),
    ],
)
def test_finds_each_close_pair_exactly_once(spark, grids, tile_rows):
    rng = random.Random(32)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    fingerprints = {
        centres[2] ^ 1 << i ^ 1 << j for i in range(64) for j in range(0, 64, 7)
    }
    for centre in centres:
        flips = (
            rng.sample([*range(6), 31, 32, 62, 63], rng.randint(0, 4))
            for _ in range(150)
        )
        fingerprints |= {centre ^ sum(1 << bit for bit in bits) for bits in flips}
    expected = [
        (
            *sorted((to_signed_int64(left), to_signed_int64(right))),
            (left ^ right).bit_count(),
        )
        for left, right in combinations(fingerprints, 2)
        if (left ^ right).bit_count() <= grids.max_distance
    ]
    assert to_multiset(
        find_close_pairs(make_fingerprints_df(spark, fingerprints), grids, tile_rows)
    ) == to_multiset(expected)


def test_point_hamming_distance_equals_manhattan_distance_of_segment_counts(spark):
    def count_segment_bits(fp):
        return np.array([(fp >> start & 15).bit_count() for start in range(0, 64, 4)])

    rng = random.Random(33)
    fingerprints_df = make_fingerprints_df(
        spark, [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    )
    points = fingerprints_df.select(
        "*", StaggeredGrids(segment_bits=4).point(col("fingerprint"))
    ).collect()
    for (left, left_point), (right, right_point) in combinations(points, 2):
        manhattan = np.abs(count_segment_bits(left) - count_segment_bits(right)).sum()
        assert ((left_point ^ right_point) % 2**64).bit_count() == manhattan
        assert manhattan <= ((left ^ right) % 2**64).bit_count()


def test_unrelated_fingerprints_rarely_share_a_cell(spark):
    points_df = spark.range(50_000).select(
        StaggeredGrids().point(xxhash64("id")).alias("point")
    )
    cells = array(*(col("point").bitwiseAND(mask) for mask in StaggeredGrids().walls()))
    cell_counts_df = points_df.select(posexplode(cells)).groupBy("pos", "col").count()
    assert cell_counts_df.filter("count > 1").count() < 100


def test_empty_input_and_invalid_grid_config(spark):
    assert SimHashJoin(documents(spark, [])).components().collect() == []
    for settings in ({"segment_bits": 3}, {"max_distance": 6}):
        with pytest.raises(ValueError):
            StaggeredGrids(**settings)


def test_query_matches_brute_force(spark):
    sample_dir = get_sample_dir("sf0.01")
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = reference_clusters(list(zip(*table.to_pydict().values())))
    assert to_multiset(queries.fingerprint_groups(spark, sample_dir)) == to_multiset(
        (n, f"{fp:016x}", component) for n, fp, component in expected
    )
