"""Jobs that build, audit and cluster the district's student records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlink.functions.text import EXACT_COLLATION, DATABASE_COLLATION
from rosterlink.plans import clusters, profiles, roster
from rosterlink.plans.stored_roster import StoredRoster
from rosterlink.queries.district import District
from rosterlink.session import new_work_folder


def build_roster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    collation: str = EXACT_COLLATION,
) -> DataFrame:
    """Build and store the roster used for all linking, with one cleaned row per student."""
    district = District(spark, data_dir)
    stored_roster = StoredRoster(
        spark, output_dir or new_work_folder(spark, "roster"), collation
    )
    stored_roster.rebuild(district.table("stu"), district.table("loc"))
    return stored_roster.read()


def build_student_profiles(
    spark: SparkSession, data_dir: str, collation: str = EXACT_COLLATION
) -> DataFrame:
    """Enrich each roster student with school, counselor, fluency, race and languages."""
    district = District(spark, data_dir)
    return profiles.student_profiles(district.table("stu"), district.lookups, collation)


def build_profiles_database_collation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build student profiles using a database collation that ignores case and trailing spaces."""
    return build_student_profiles(spark, data_dir, DATABASE_COLLATION)


def roster_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the student rows excluded from the roster, with the reason for each."""
    return roster.get_excluded_rows(District(spark, data_dir).table("stu"))


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per school, the students with a failed school, counselor or code lookup."""
    district = District(spark, data_dir)
    return profiles.count_lookup_outcomes(district.table("stu"), district.lookups)


def duplicate_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pairs of student records that may be duplicate registrations of the same child."""
    return clusters.find_duplicate_pairs(District(spark, data_dir).matcher)


def student_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster student IDs into the connected components formed by duplicate pairs."""
    return clusters.cluster_students(District(spark, data_dir).matcher)


def household_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster students into households by shared guardian email addresses and phone numbers."""
    return clusters.cluster_households(District(spark, data_dir).table("stu"))
