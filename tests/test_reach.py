"""Tests for prefiltering the roster to the candidate students for a batch."""

import pytest

from rosterlink.operators.key_filters import KeyFilter
from rosterlink.plans.matching import prefilter_roster
from tests.support import get_physical_plan


@pytest.mark.parametrize("asked", [10, 900])
def test_prefilter_roster_returns_unique_candidates_without_shuffle(spark, asked):
    roster_df = spark.range(5_000).selectExpr(
        "id", "date_from_unix_date(int(id)) bd", "string(id) nm"
    )
    batch_df = spark.range(asked).selectExpr(
        "id AS school_id",
        "date_from_unix_date(int(2 * id)) AS birthdate",
        "string(3 * id) AS course_location",
    )
    candidates_df = prefilter_roster(roster_df, batch_df)
    assert "hashpartitioning(id" not in get_physical_plan(candidates_df)
    expected_ids = {n * step for n in range(asked) for step in (1, 2, 3)}
    assert sorted(row.id for row in candidates_df.collect()) == sorted(expected_ids)


def test_key_filter_keeps_key_that_follows_many_duplicates(spark):
    keys_df = spark.range(100, numPartitions=1).selectExpr("id DIV 99")
    filtered_df = KeyFilter(keys_df, max_pushed=2).apply(spark.range(5), "id")
    assert sorted(filtered_df.collect()) == [(0,), (1,)]
