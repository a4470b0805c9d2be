"""Compare every job expressible in SQL with its reference query, on tables with edge-case rows."""

import pytest

from rosterlink.queries import (
    clerical,
    enrollments,
    files,
    learning,
    linking,
    programs,
    reports,
    students,
)
from tests.support import assert_equals_sql, run_named_query

QUERIES = [
    students.build_roster,
    students.build_student_profiles,
    students.build_profiles_database_collation,
    students.roster_exclusions,
    students.lookup_misses,
    students.duplicate_students,
    students.student_identity_clusters,
    students.household_clusters,
    enrollments.prepare_enrollments,
    enrollments.cell_quality_profile,
    enrollments.grade_code_coverage,
    enrollments.approx_frequent_keys,
    enrollments.merge_snapshot_deltas,
    enrollments.enrollment_history,
    linking.match_enrollments,
    linking.score_name_pairs,
    linking.link_by_birthdate,
    linking.link_by_id,
    linking.link_by_location,
    linking.retry_rejects,
    linking.relink_changed_students,
    linking.contact_crosswalk,
    linking.contact_identity_clusters,
    programs.writeback_dry_run,
    programs.export_rejects,
    programs.open_programs,
    programs.next_sequence,
    programs.student_program_lookup,
    programs.program_integrity_audit,
    programs.program_reconciliation,
    programs.program_spells,
    programs.program_monthly_census,
    files.select_enrollment_files,
    files.ledger_audit,
    files.ignored_file_edits,
    reports.file_match_rates,
    reports.match_preview,
    reports.blocking_profile,
    reports.threshold_sweep,
    reports.participation_rollup,
    reports.participation_by_group,
    clerical.tier_conflicts,
    clerical.ambiguous_matches,
    clerical.near_miss_candidates,
    clerical.approx_unblocked_name_search,
    clerical.unmatched_person_clusters,
    clerical.review_sample,
    clerical.linked_field_discrepancies,
    clerical.stale_links,
    clerical.link_by_location_alias,
    clerical.programs_to_close,
    clerical.apply_link_reviews,
    learning.match_accuracy,
    learning.tune_threshold,
    learning.mine_location_aliases,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_equals_reference_sql(spark, data_dir, query):
    assert run_named_query(
        query.__name__, data_dir
    ), "the tables do not exercise this job"
    assert_equals_sql(query(spark, data_dir), query.__name__, data_dir)


def test_enroll_program_appended_records_equal_reference_sql(spark, data_dir):
    appended_df = programs.enroll_program(spark, data_dir)
    assert appended_df.filter("dts IS NULL").isEmpty()
    assert_equals_sql(appended_df.drop("dts"), "new_program_records", data_dir)
