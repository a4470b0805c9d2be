"""Jobs that build the queues for clerical review and apply the review decisions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlink.plans import clusters, follow_ups, review_queues, tiers
from rosterlink.plans.reviewed_links import ReviewedLinks
from rosterlink.queries.district import MIDYEAR, District
from rosterlink.session import new_work_folder


def tier_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows whose birthdate, student number and location match different students."""
    district = District(spark, data_dir)
    return tiers.find_tier_conflicts(district.rows, district.matcher)


def ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List name-based links where a second candidate also met the threshold, with the margin."""
    district = District(spark, data_dir)
    return review_queues.find_ambiguous_links(district.rows, district.matcher)


def near_miss_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three candidate students for each unmatched row."""
    district = District(spark, data_dir)
    return review_queues.find_near_misses(district.rows, district.matcher)


def approx_unblocked_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the full roster for unmatched rows' names, without blocking on birthdate or school."""
    district = District(spark, data_dir)
    return review_queues.find_roster_wide_name_matches(district.rows, district.matcher)


def unmatched_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the unmatched rows that refer to the same child, so each child is reviewed once."""
    return clusters.cluster_unmatched_rows(District(spark, data_dir).matches)


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic sample of 100 rows per match type, weighted to estimate error rates."""
    return review_queues.stratified_sample(District(spark, data_dir).matches)


def linked_field_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incorrect or missing birthdates, student numbers and grades in the provider's data."""
    return review_queues.find_field_discrepancies(District(spark, data_dir).matches)


def stale_links(
    spark: SparkSession, data_dir: str, cutoff: date = MIDYEAR
) -> DataFrame:
    """List the links to the roster as of `cutoff` that would change with the current roster."""
    district = District(spark, data_dir)
    return follow_ups.find_changed_links(
        district.rows, district.matcher_as_of(cutoff), district.matcher
    )


def link_by_location_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose students for unmatched rows whose location is a learned alias of a school."""
    district = District(spark, data_dir)
    return follow_ups.link_by_location_aliases(
        district.rows, district.matcher, district.table("loc")
    )


def programs_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the students with an open program record whose enrollments have all ended."""
    district = District(spark, data_dir)
    enrollments_df = district.table("enrollment_rows")
    pgm_df = district.table("pgm")
    return follow_ups.find_ended_enrollments(enrollments_df, district.matcher, pgm_df)


def apply_link_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the links, then confirm, add, replace or remove them according to clerical review."""
    district = District(spark, data_dir)
    reviewed_links = ReviewedLinks(
        spark, output_dir or new_work_folder(spark, "reviewed-links")
    )
    reviewed_links.load(district.matches)
    reviewed_links.apply(district.table("link_reviews"), district.matcher.students)
    return reviewed_links.read()
