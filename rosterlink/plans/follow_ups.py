"""Post-load reconciliation jobs, needed because a load only ever adds links and records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lower

from rosterlink.functions.names import round_score
from rosterlink.functions.text import trim_space
from rosterlink.operators.joins import lookup
from rosterlink.operators.name_join import NameJoin
from rosterlink.operators.ranking import last_per_key
from rosterlink.plans.enrollment_changes import (
    CHANGE_ORDER,
    ENROLLMENT_KEY,
    get_dated_changes,
)
from rosterlink.plans.identities import IDENTITY_COLUMNS, Identities
from rosterlink.plans.matching import Matcher
from rosterlink.plans.mining import find_location_aliases
from rosterlink.plans.prepare import prepare
from rosterlink.plans.programs import PROGRAM_CODE
from rosterlink.plans.roster import get_school_names
from rosterlink.plans.writeback import enrolled_students
from rosterlink.session import materialize, materialize_high_cardinality
from rosterlink.sources.schemas import LINKAGE_FIELDS, ROW_KEY

# The provider's statuses, in lower case, that mean a child no longer attends.
ENDED_STATUSES = ("withdrawn", "completed")


def find_ended_enrollments(
    raw_rows: DataFrame,
    matcher: Matcher,
    pgm: DataFrame,
    program_code: int = PROGRAM_CODE,
) -> DataFrame:
    """Find students with an open program record whose enrollments have all ended as of `ended_by`.

    An enrollment's latest row determines both its status and its student.
    """
    changes = get_dated_changes(raw_rows, [*LINKAGE_FIELDS, "enrollment_status"])
    latest_rows = materialize(
        prepare(last_per_key(changes, ENROLLMENT_KEY, CHANGE_ORDER))
    )
    has_ended = lower(trim_space(col("enrollment_status"))).isin(*ENDED_STATUSES)
    return (
        matcher.match(latest_rows)
        .groupBy("id")
        .agg(
            count("*").alias("enrollments"),
            count_if(has_ended).alias("ended"),
            F.max("as_of").alias("ended_by"),
        )
        .filter("ended = enrollments")
        .join(enrolled_students(pgm, program_code), "id", "left_semi")
        .drop("ended")
    )


def find_changed_links(
    rows: DataFrame, earlier_matcher: Matcher, current_matcher: Matcher
) -> DataFrame:
    """Find rows linked under an earlier roster that now link to another student or to none."""
    identities = Identities(
        materialize_high_cardinality(rows.select(*ROW_KEY, *IDENTITY_COLUMNS))
    )
    # Carry the earlier link through the second match to avoid joining the two results.
    earlier_links = earlier_matcher.link(identities.table).selectExpr(
        *identities.table.columns,
        "match_type AS earlier_match_type",
        "id AS earlier_id",
    )
    relinked = current_matcher.link(
        materialize_high_cardinality(earlier_links.filter("earlier_id IS NOT NULL"))
    )
    link_columns = ("earlier_match_type", "earlier_id", "match_type", "id")
    changed_rows = identities.to_few_rows(
        relinked.filter("NOT earlier_id <=> id"), *link_columns
    )
    return changed_rows.select(*ROW_KEY, *link_columns)


def link_by_location_aliases(
    rows: DataFrame, matcher: Matcher, loc: DataFrame
) -> DataFrame:
    """Link unmatched rows by resolving their location alias to a school and matching on name."""
    identities = Identities(rows)
    links = materialize(matcher.link(identities.table))
    school_aliases = (
        find_location_aliases(links, matcher.students, loc)
        .filter("accepted")
        .join(get_school_names(loc), "sc")
        .select("course_location", "nm")
    )
    unmatched = links.filter("id IS NULL").select(*IDENTITY_COLUMNS, "name_key")
    with_school = materialize(
        lookup(unmatched, school_aliases, "course_location", "inner")
    )
    best_matches = NameJoin(matcher.students, ["nm"]).best(
        with_school, matcher.threshold
    )
    alias_links = with_school.join(best_matches, ["nm", "name_key"]).withColumn(
        "score", round_score()
    )
    return identities.to_row_keys(alias_links, "nm", "id", "score")
