"""Reports on linkage quality and student participation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlink.plans import estimates, match_reports, tiers
from rosterlink.plans.prepare import prepare
from rosterlink.plans.profiles import student_profiles
from rosterlink.queries.district import District
from rosterlink.session import materialize, new_work_folder, store
from rosterlink.sources.schemas import LINKAGE_FIELDS, ROW_KEY


def file_match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's linked row counts by tier and its number of distinct linked students."""
    return match_reports.compute_match_rates_per_file(District(spark, data_dir).matches)


def match_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link only the first five rows of every file, as a quick sanity check of a load."""
    district = District(spark, data_dir)
    raw_df = district.table("enrollment_rows").select(*ROW_KEY, *LINKAGE_FIELDS)
    matches_df = district.matcher.match(
        materialize(prepare(match_reports.get_first_rows_per_file(raw_df)))
    )
    return matches_df.select(
        *ROW_KEY, "csv_fullname", "match_type", "score", "notes", "id"
    )


def blocking_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and students per birthdate and location block, to estimate fuzzy matching cost."""
    district = District(spark, data_dir)
    return tiers.compute_block_sizes(district.rows, district.roster)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many links each tier would make, and how many change, at other thresholds."""
    district = District(spark, data_dir)
    return tiers.sweep_thresholds(district.rows, district.matcher)


def participation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the student participation rate by school and grade, by school and overall."""
    district = District(spark, data_dir)
    participants_df = match_reports.participants(district.links)
    return match_reports.compute_participation_by_school(
        district.matcher.students, participants_df
    )


def participation_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare participation and name mismatch rates by fluency, race and language."""
    district = District(spark, data_dir)
    profiles_df = student_profiles(district.table("stu"), district.lookups)
    return match_reports.compute_participation_by_group(
        profiles_df, match_reports.participants(district.links)
    )


def approx_distinct_students(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct linked students per file, per month and overall, from stored sketches."""
    sketches_df = estimates.build_student_sketches(District(spark, data_dir).matches)
    stored_df = store(sketches_df, output_dir or new_work_folder(spark, "sketches"))
    return estimates.distinct_students(stored_df)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower name score quantiles per location, to find sites with poor data entry."""
    district = District(spark, data_dir)
    return estimates.estimate_score_quantiles(district.rows, district.matcher)
