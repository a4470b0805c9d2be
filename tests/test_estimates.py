"""Tests comparing approximate aggregates with exact results."""

from bisect import bisect_left, bisect_right

from rosterlink.plans.estimates import distinct_students, build_student_sketches
from rosterlink.queries import reports
from tests.support import to_multiset, run_named_query


def test_approx_distinct_students_is_exact_at_low_cardinality(spark, data_dir):
    estimates_df = reports.approx_distinct_students(spark, data_dir)
    assert to_multiset(estimates_df) == to_multiset(
        run_named_query("distinct_students", data_dir)
    )


def test_merged_sketches_count_each_student_once(spark):
    matches_df = spark.range(300_000).selectExpr(
        "string(id % 7) AS source_file",
        "timestamp_ntz'2026-01-05' AS received_at",
        "id % 100000 AS id",
    )
    overall = (
        distinct_students(build_student_sketches(matches_df))
        .filter("scope = 'all'")
        .first()
    )
    assert overall.linked_rows == 300_000
    assert abs(overall.students_estimate - 100_000) < 3_000


def test_score_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    exact_scores = dict(run_named_query("best_birthdate_scores", data_dir))
    estimates = reports.approx_score_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (location, percentile, len(scores))
        for location, scores in exact_scores.items()
        for percentile in (5, 10, 25, 50)
    )
    for location, percentile, record_count, score in estimates:
        assert score in exact_scores[location]
        assert (
            100 * bisect_left(exact_scores[location], score)
            <= (percentile + 1) * record_count
        )
        assert (
            100 * bisect_right(exact_scores[location], score)
            >= (percentile - 1) * record_count
        )
