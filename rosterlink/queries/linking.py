"""Jobs that link enrollment rows to students."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlink.functions.names import NAME_THRESHOLD, score_names
from rosterlink.plans import clusters, contacts, tiers
from rosterlink.plans.matching import Matcher
from rosterlink.plans.roster import normalize_external_roster, filter_entered_before
from rosterlink.plans.stored_matches import StoredMatches
from rosterlink.plans.synced_roster import SyncedRoster
from rosterlink.queries.district import MIDYEAR, District
from rosterlink.session import new_work_folder, store
from rosterlink.sources.schemas import ROW_KEY
from rosterlink.sources.tables import read_table, spread

_MATCH_COLUMNS = (
    *ROW_KEY,
    "csv_fullname",
    "csv_gr",
    "match_type",
    "score",
    "notes",
    "id",
    "sc",
    "nm",
    "bd",
    "db_fullname",
    "db_gr",
)


def match_enrollments(
    spark: SparkSession,
    data_dir: str,
    threshold: int = NAME_THRESHOLD,
    roster: DataFrame | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Link each enrollment row to at most one student, trying birthdate, number, then location.

    The stored table has all enrollment and roster columns; only the main ones are returned. If
    `roster` is given, it overrides the roster built from the district's tables.
    """
    district = District(spark, data_dir)
    matcher = Matcher(
        district.roster if roster is None else normalize_external_roster(roster),
        threshold,
    )
    matches_df = store(
        matcher.match(district.rows), output_dir or new_work_folder(spark, "matches")
    )
    return matches_df.select(*_MATCH_COLUMNS)


def score_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reviewed name pair with the similarity metric used for all linking."""
    reviews_df = spread(read_table(spark, data_dir, "link_reviews"))
    scored_df = score_names(reviews_df, "form_name", "record_name")
    return scored_df.select("review_id", "raw_score", "score", "passes")


def link_by_birthdate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the first tier: the best name match among students with the same birthdate."""
    district = District(spark, data_dir)
    return tiers.birthdate_links(district.rows, district.matcher)


def link_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the second tier: an exact match on student number, regardless of name."""
    district = District(spark, data_dir)
    return tiers.link_by_student_number(district.rows, district.matcher)


def link_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the third tier: the best name match at the school that hosts the course."""
    district = District(spark, data_dir)
    return tiers.location_links(district.rows, district.matcher)


def retry_rejects(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = MIDYEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Store links to the roster as of `cutoff`, then retry unmatched rows on the current roster."""
    district = District(spark, data_dir)
    stored_matches = StoredMatches(
        spark, output_dir or new_work_folder(spark, "matches")
    )
    stored_matches.load(district.rows, district.matcher_as_of(cutoff))
    stored_matches.retry(district.matcher, attempt=2)
    return stored_matches.read()


def relink_changed_students(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = MIDYEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Link against the roster as of `cutoff`, then relink only rows affected by later changes."""
    district = District(spark, data_dir)
    base_dir = output_dir or new_work_folder(spark, "relinking")
    stu_df = district.table("stu")
    loc_df = district.table("loc")
    roster = SyncedRoster(spark, f"{base_dir}/roster")
    stored_matches = StoredMatches(spark, f"{base_dir}/matches")
    initial_version = roster.refresh(filter_entered_before(stu_df, cutoff), loc_df)
    stored_matches.load(district.rows, Matcher(roster.read()))
    roster.refresh(stu_df, loc_df)
    stored_matches.revise(
        roster.changes().filter(f"version > {initial_version}"),
        Matcher(roster.read()),
        attempt=2,
    )
    return stored_matches.read()


def contact_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each provider contact to a student by majority vote over the contact's linked rows."""
    return contacts.assign_students_by_majority(District(spark, data_dir).matches)


def one_to_one_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contacts to students one-to-one, so that twins do not link to the same student."""
    district = District(spark, data_dir)
    return contacts.assign_students_one_to_one(district.rows, district.matcher)


def contact_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contacts by shared student, to find duplicate contacts or ones shared by siblings."""
    return clusters.cluster_contacts(District(spark, data_dir).matches)
