"""Tests for record linkage with a skewed block (one very large school). All names are synthetic."""

from dataclasses import replace

from rosterlink.operators import name_join
from rosterlink.plans.matching import Matcher


def test_oversized_school_block_does_not_generate_signature_rows(spark, monkeypatch):
    monkeypatch.delattr(name_join, "probing_signatures")
    students = [(1, "Katherine Johnson", "Central"), (2, "Bob Stone", "Central")]
    matcher = Matcher(
        spark.createDataFrame(students, "id LONG, fullname STRING, nm STRING")
    )
    search = replace(
        matcher.names_by("course_location"), max_block_pairs=0, min_signature_rows=0
    )
    probes = [("Central", "johnsen katharine"), ("Central", "ann lee")]
    matches_df = search.best(
        spark.createDataFrame(probes, "course_location STRING, name_key STRING")
    )
    assert [(row.name_key, row.id) for row in matches_df.collect()] == [
        ("johnsen katharine", 1)
    ]
