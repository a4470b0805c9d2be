"""Tests for name similarity scoring and the fuzzy name join. All names are synthetic."""

import random
from collections import defaultdict
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from rosterlink.functions.names import name_key, score_names
from rosterlink.operators import name_join, name_tiles
from rosterlink.operators.name_filters import indexed_signatures, probing_signatures
from rosterlink.operators.name_join import ANY_SCORE, NameJoin
from rosterlink.operators.name_tiles import CandidateNames
from rosterlink.operators.signature_join import signature_join
from rosterlink.session import create_local_df, materialize
from tests import brute_force
from tests.support import to_multiset, get_physical_plan

KNOWN_SCORES = [
    ("Maria Garcia", "GARCIA, maria", 100),
    ("Maria Garcia", "Maria Garcia-Lopez", 100),
    ("İbrahim Işık", "Ibrahim Işık", 100),
    ("Jon Smith", "John Smith", 95),
    ("José Diaz", "Jose Diaz", 94),
    ("Joan Smith", "John Smith", 90),
    ("Katherine Johnson", "Katharine Johnsen", 88),
    ("Liam O'Brien", "Liam Obrien", 87),
    ("Ana Lee", "Ann Lee", 86),
    ("Christopher Martinez", "Christophir Mertinex", 85),
    ("abcdexxx", "abcdeyyy", 62),
    ("abcdefgx", "abcdefgy", 88),
    ("Bob Stone", "Ann Lee", 25),
    ("---", "Ann Lee", 0),
    (None, None, 0),
]

STRATEGIES = {
    "by block": {},
    "by tile": {"max_block_pairs": 0, "tile_rows": 25},
    "by signature": {"max_block_pairs": 0, "min_signature_rows": 60, "tile_rows": 5},
    "by fine signature": {
        "max_block_pairs": 0,
        "min_signature_rows": 0,
        "fine_signatures": True,
    },
}


def random_name(rng: random.Random) -> str:
    letters = "aabcdeeilnorst1ŕя\U00020000"
    word_count = rng.choice([1, 2, 2, 2, 3, 4, 7])
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(word_count)
    )


def add_typos(name: str, rng: random.Random) -> str:
    for _ in range(rng.randint(0, 2 + len(name) // 6)):
        pos = rng.randrange(len(name) + 1)
        name = (
            name[:pos]
            + rng.choice(["", "", "a", "x", "x", " "])
            + name[pos + rng.randint(0, 1) :]
        )
    return name


def make_name_key(name: str) -> str:
    return " ".join(sorted(brute_force.words(name)))


@cache
def people_and_probes() -> tuple[list, list]:
    rng = random.Random(7)
    people = [(rng.choice([1, 1, 1, 2, None]), random_name(rng)) for _ in range(110)]
    people += [*people[:15], *people[:5], *people[:5], (1, "--"), (3, "lonely")]
    probes = [(block, add_typos(name, rng)) for block, name in people for _ in range(2)]
    # Modify every word so that these pairs can only be found through segment signatures.
    probes += [
        (block, " ".join(word + "x" for word in name.split())) for block, name in people
    ]
    return [(*person, 500 - n) for n, person in enumerate(people)], [
        *probes,
        (1, ""),
        (4, "stray"),
    ]


@cache
def all_scores() -> dict[tuple, list]:
    """Map each (block, probe key) to the (raw score, id) of every person in the block, best first."""
    people, probes = people_and_probes()
    scores = defaultdict(list)
    for block, key in {(block, make_name_key(name)) for block, name in probes if block}:
        for person_block, name, person_id in people:
            if person_block == block:
                scores[block, key].append((brute_force.raw_score(key, name), person_id))
    return {
        probe: sorted(candidates, key=lambda c: (-c[0], c[1]))
        for probe, candidates in scores.items()
    }


def expected_pairs(threshold: int, limit: int | None = None):
    return to_multiset(
        (*probe, person_id, raw_score)
        for probe, candidates in all_scores().items()
        for raw_score, person_id in candidates[:limit]
        if round(raw_score) > threshold
    )


def collect_pairs(df):
    return to_multiset(df.select("block", "name_key", "id", "raw_score"))


@pytest.fixture(scope="module")
def tables(spark):
    schemas = ("block INT, name STRING, id BIGINT", "block INT, name STRING")
    return [
        materialize(
            spark.createDataFrame(*data_and_schema).withColumn(
                "name_key", name_key(col("name"))
            )
        )
        for data_and_schema in zip(people_and_probes(), schemas)
    ]


def test_known_scores_match_in_both_directions(spark):
    pairs = [
        *KNOWN_SCORES,
        *((right, left, score) for left, right, score in KNOWN_SCORES),
    ]
    scored_df = score_names(
        spark.createDataFrame(pairs, "a STRING, b STRING, known INT"), "a", "b"
    )
    assert scored_df.filter("score != known OR passes != (known > 85)").collect() == []


def test_scores_match_brute_force_for_any_name_length(spark):
    rng = random.Random(1)
    names = [random_name(rng) for _ in range(300)] + [
        "a" * size for size in (31, 32, 33, 64, 700)
    ]
    pairs = [
        (name, other)
        for name in names
        for other in (add_typos(name, rng), rng.choice(names))
    ]
    scored_df = score_names(
        spark.createDataFrame(pairs, "a STRING, b STRING"), "a", "b"
    )
    expected = [(a, b, brute_force.raw_score(a, b)) for a, b in pairs]
    assert to_multiset(scored_df.select("a", "b", "raw_score")) == to_multiset(expected)


@pytest.mark.parametrize("threshold", [59, 80, 85, 95])
@pytest.mark.parametrize("strategy", STRATEGIES)
def test_join_returns_exactly_the_pairs_above_threshold(tables, strategy, threshold):
    people, probes = tables
    matches_df = NameJoin(people, ["block"], **STRATEGIES[strategy]).similar_people(
        probes, threshold
    )
    assert collect_pairs(matches_df) == expected_pairs(threshold)


@pytest.mark.parametrize("threshold", [ANY_SCORE, 70, 100])
@pytest.mark.parametrize("strategy", ["by block", "by signature"])
def test_best_returns_highest_score_and_breaks_ties_by_lowest_id(
    tables, strategy, threshold
):
    people, probes = tables
    best_df = NameJoin(people, ["block"], **STRATEGIES[strategy]).best(
        probes, threshold
    )
    assert collect_pairs(best_df) == expected_pairs(threshold, 1)


def test_closest_people_includes_people_with_duplicate_names(tables):
    people, probes = tables
    fuzzy_join = NameJoin(people, ["block"], tile_rows=5)
    similar_df = fuzzy_join.similar(probes, 40, enough=3)
    assert collect_pairs(fuzzy_join.closest_people(similar_df, 3)) == expected_pairs(
        40, 3
    )


@pytest.mark.parametrize(
    "threshold, limit", [(ANY_SCORE, 1), (30, 3), (59, 3), (70, None)]
)
def test_screening_keeps_top_candidates_regardless_of_length_and_ties(
    threshold, limit, monkeypatch
):
    monkeypatch.setattr(name_tiles, "_MIN_BANDED_PAIRS", 0)
    rng = random.Random(9)
    keys = sorted(
        {make_name_key(random_name(rng)) for _ in range(60)} | {"", "a" * 64, "ab" * 40}
    )
    keys += ["qqqx", "qqqy", "qqqz", "qqqw", "e " + "b" * 30]
    probe_keys = [make_name_key(add_typos(key, rng)) for key in keys] + [
        "",
        "qqq",
        "e",
        "ab" * 50,
    ]
    candidate_pairs = set(
        zip(*CandidateNames(keys).screen(probe_keys, threshold + 0.5, limit))
    )
    for row, probe_key in enumerate(probe_keys):
        scores = sorted(
            (-brute_force.raw_score(probe_key, key), n) for n, key in enumerate(keys)
        )
        assert {
            (row, n) for score, n in scores[:limit] if round(-score) > threshold
        } <= candidate_pairs


def test_screening_prunes_most_pairs_in_a_tile(district):
    keys = sorted({row.name_key for row in district.matcher.students.collect()})
    candidates = CandidateNames(keys[::2])
    compared = []
    common_lengths = candidates.patterns.common_lengths
    candidates.patterns.common_lengths = lambda *args: compared.extend(
        args[1]
    ) or common_lengths(*args)
    candidates.screen(keys[1::2], 59.5, 3)
    assert 0 < len(compared) < 0.2 * (len(keys) // 2) ** 2


def test_signatures_prune_most_pairs_in_a_block(district):
    names_df = (
        district.matcher.students.select("name_key").filter("name_key != ''").distinct()
    )
    index_df = indexed_signatures(names_df.toDF("found_key"), "found_key", 85)
    candidates_df = probing_signatures(names_df, "name_key", 85).join(
        index_df, "signature"
    )
    assert (
        candidates_df.filter("name_key != found_key").count()
        < 0.05 * names_df.count() ** 2
    )


def get_candidate_pairs(names_df, threshold: int, fine: bool):
    index_df = indexed_signatures(
        names_df.toDF("found_key"), "found_key", threshold, fine
    )
    probe_df = probing_signatures(names_df, "name_key", threshold, fine)
    return probe_df.join(index_df, "signature").select("name_key", "found_key")


def test_fine_signatures_reduce_false_positives(district):
    names_df = (
        district.matcher.students.select("name_key").filter("name_key != ''").distinct()
    )

    def get_false_positives(fine: bool) -> list[tuple]:
        pairs = get_candidate_pairs(names_df, 85, fine).distinct().collect()
        return [
            tuple(pair) for pair in pairs if round(brute_force.raw_score(*pair)) <= 85
        ]

    assert 3 * len(get_false_positives(fine=True)) < len(
        get_false_positives(fine=False)
    )


@pytest.mark.parametrize("threshold", [80, 85, 92])
def test_fine_signatures_have_full_recall_for_names_with_few_words(spark, threshold):
    rng = random.Random(threshold)
    words = [
        "".join(rng.choices("abc", k=rng.choice([1, 2, 3, 4, 5, 7, 14])))
        for _ in range(24)
    ]
    keys = {
        make_name_key(" ".join(rng.sample(words, rng.choice([1, 2, 2, 3, 4, 5]))))
        for _ in range(200)
    }
    names_df = spark.createDataFrame([(key,) for key in keys], "name_key STRING")
    expected = {
        (a, b)
        for a in keys
        for b in keys
        if round(brute_force.raw_score(a, b)) > threshold
    }
    assert len(expected) > 2 * len(keys)
    assert expected <= set(
        get_candidate_pairs(names_df, threshold, fine=True).distinct().collect()
    )


@pytest.mark.parametrize("threshold", [80, 85])
def test_fine_signatures_have_full_recall_for_names_sharing_several_words(
    spark, threshold
):
    rng = random.Random(threshold)
    words = [
        "de",
        "la",
        "y",
        "van",
        "der",
        "maria",
        "mario",
        "jose",
        "josefa",
        "cruz",
        "crus",
        "d",
    ]
    names = [" ".join(rng.sample(words, rng.randint(3, 8))) for _ in range(90)]
    keys = {
        make_name_key(variant)
        for name in names
        for variant in (name, add_typos(name, rng))
    } - {""}
    expected = {
        (a, b)
        for a in keys
        for b in keys
        if round(brute_force.raw_score(a, b)) > threshold
    }
    assert len(expected) > 2 * len(keys)
    names_df = create_local_df(
        spark, [(key,) for key in keys], "name_key STRING"
    ).repartition(4)
    assert expected <= set(
        get_candidate_pairs(names_df, threshold, fine=True).distinct().collect()
    )


def test_dissimilar_names_with_common_particle_share_only_extendable_signatures(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghiklmnoprstuvz", k=7)) for _ in range(400)]
    keys = [
        (make_name_key(f"{first} de la {last}"),)
        for first, last in zip(words[::2], words[1::2])
    ]
    names_df = create_local_df(spark, keys, "name_key STRING").repartition(4)
    index_df = indexed_signatures(
        names_df.toDF("found_key"), "found_key", 85, fine=True
    )
    non_extendable_df = probing_signatures(names_df, "name_key", 85, fine=True).filter(
        "remainder IS NULL"
    )
    pairs = non_extendable_df.join(index_df, "signature").select(
        "name_key", "found_key"
    )
    assert to_multiset(pairs.distinct()) == to_multiset(key * 2 for key in keys)


def get_extended_candidate_pairs(
    spark, keys, threshold: int, pairs_per_row: float, fine: bool = True
):
    names_df = create_local_df(
        spark, [(key,) for key in keys], "name_key STRING"
    ).repartition(4)
    index_df = indexed_signatures(
        names_df.toDF("found_key"), "found_key", threshold, fine
    )
    probe_df = probing_signatures(names_df, "name_key", threshold, fine)
    return signature_join(probe_df, index_df, [], pairs_per_row=pairs_per_row).drop(
        "signature"
    )


@pytest.mark.parametrize("threshold, fine", [(80, False), (85, True)])
def test_extending_all_signatures_preserves_full_recall(spark, threshold, fine):
    rng = random.Random(threshold)
    words = [
        "".join(rng.choices("abcя\U00020000", k=rng.randint(1, 7))) for _ in range(20)
    ]
    names = [
        " ".join(rng.sample(words, rng.choice([1, 2, 2, 3])))[:13] for _ in range(50)
    ]
    keys = {make_name_key(add_typos(name, rng)) for name in names for _ in range(3)} - {
        ""
    }
    expected = {
        (a, b)
        for a in keys
        for b in keys
        if round(brute_force.raw_score(a, b)) > threshold
    }
    assert len(expected) > 1.5 * len(keys)
    assert expected <= set(
        get_extended_candidate_pairs(spark, keys, threshold, 0, fine)
        .distinct()
        .collect()
    )


@pytest.mark.parametrize("shared", ["aaliyah", "de la"])
def test_names_sharing_a_frequent_word_produce_few_false_positives(spark, shared):
    rng = random.Random(2)
    suffixes = ["".join(rng.choices("bcdefghiklmnoprstuvz", k=5)) for _ in range(400)]
    keys = {make_name_key(f"{shared} {suffix}") for suffix in suffixes}
    pairs = get_extended_candidate_pairs(spark, keys, 85, 0.1).distinct().collect()
    false_positives = [
        pair for pair in pairs if round(brute_force.raw_score(*pair)) <= 85
    ]
    assert len(false_positives) < 0.02 * len(keys) ** 2


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_plan_uses_equi_join_with_pruning_condition(tables, strategy):
    people, probes = tables
    plan = get_physical_plan(
        NameJoin(people, ["block"], **STRATEGIES[strategy]).similar(probes)
    )
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert any("Join" in line and "bit_count" in line for line in plan.splitlines())


@pytest.mark.parametrize("threshold", [80, 85])
def test_fine_signature_join_shuffles_few_rows_with_full_recall(
    spark, monkeypatch, threshold
):
    rng = random.Random(threshold)
    words = [
        "".join(rng.choices("abcя1", k=rng.choice([1, 2, 4, 5, 7, 14])))
        for _ in range(24)
    ]
    names = [
        " ".join(rng.sample(words, rng.choice([1, 2, 2, 2, 3, 4, 7])))
        for _ in range(70)
    ]
    keys = sorted(
        {make_name_key(add_typos(name, rng)) for name in names for _ in range(3)} - {""}
    )
    people = create_local_df(spark, list(enumerate(keys)), "id LONG, name_key STRING")
    people = materialize(people.withColumn("block", lit(1)))
    shuffled_counts = []

    def spy_signature_join(probe_df, index_df, *args):
        shuffled_counts.append(probe_df.count() + index_df.count())
        return signature_join(probe_df, index_df, *args)

    monkeypatch.setattr(name_join, "signature_join", spy_signature_join)
    monkeypatch.setattr(name_join, "_INDEX_STRETCH", 1)
    fuzzy_join = NameJoin(
        people, ["block"], tile_rows=20, **STRATEGIES["by fine signature"]
    )
    expected = [
        (a, b)
        for a in keys
        for b in keys
        if round(brute_force.raw_score(a, b)) > threshold
    ]
    assert to_multiset(
        fuzzy_join.similar(people, threshold).select("name_key", "found_key")
    ) == to_multiset(expected)
    assert sum(shuffled_counts) < 40 * len(keys)
