"""Tests for the per-batch cost of record linkage. All names are synthetic."""

from dataclasses import replace

from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from rosterlink.functions.names import with_raw_score
from rosterlink.operators import name_join
from rosterlink.operators.name_filters import with_sketch
from rosterlink.plans.identities import Identities
from rosterlink.plans.matching import Matcher
from rosterlink.session import materialize
from tests.support import to_multiset, get_physical_plan

STUDENT_SCHEMA = "id LONG, fullname STRING, nm STRING"
PROBE_SCHEMA = "course_location STRING, name_key STRING"


def test_search_does_not_recompute_roster_sketches(spark, monkeypatch):
    matcher = Matcher(
        spark.createDataFrame([(1, "Katherine Johnson", "Central")], STUDENT_SCHEMA)
    )
    sketched_keys = []
    monkeypatch.setattr(
        name_join,
        "with_sketch",
        lambda df, key: sketched_keys.append(key) or with_sketch(df, key),
    )
    probes_df = spark.createDataFrame([("Central", "johnsen katharine")], PROBE_SCHEMA)
    assert [row.id for row in matcher.best(probes_df, "course_location").collect()] == [
        1
    ]
    assert sketched_keys == ["name_key"]


def test_only_oversized_blocks_are_tiled(spark, monkeypatch):
    students = [(n, f"Ann Lee{n}", f"School {n}") for n in range(50)]
    students += [(50, "Bob Stone", "Central"), (51, "Katherine Johnson", "Central")]
    matcher = Matcher(spark.createDataFrame(students, STUDENT_SCHEMA))
    materialized_counts = []
    monkeypatch.setattr(
        name_join,
        "materialize",
        lambda df: materialized_counts.append(df.count()) or materialize(df),
    )
    search = replace(matcher.names_by("course_location"), max_block_pairs=1)
    probes_df = spark.createDataFrame(
        [("Central", "bob stone"), ("School 7", "ann lee7")], PROBE_SCHEMA
    )
    assert sorted(row.id for row in search.best(probes_df).collect()) == [7, 50]
    assert materialized_counts == [1, 2]


def test_scoring_skips_token_comparison_for_equal_or_empty_keys(spark, monkeypatch):
    error_expr = raise_error("words were compared").cast("array<string>")
    monkeypatch.setattr(F, "array_except", lambda *_: error_expr)
    expected = [
        ("ann lee", "ann lee", 100.0),
        ("ann lee", "", 0.0),
        ("", "ann", 0.0),
        ("", "", 0.0),
    ]
    pairs_df = spark.createDataFrame(
        [row[:2] for row in expected], "a STRING, b STRING"
    )
    assert to_multiset(with_raw_score(pairs_df, "a", "b")) == to_multiset(expected)


def test_identities_scan_prunes_unused_columns(spark):
    df = spark.createDataFrame([("Ann Lee", 7)], "csv_fullname STRING, school_id LONG")
    school_ids_df = Identities(df, df.columns).table.select("school_id")
    assert "ReadSchema: struct<school_id:bigint>" in get_physical_plan(school_ids_df)
