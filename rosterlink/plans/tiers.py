"""Run the three matching tiers independently and compare their results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from rosterlink.functions.names import passes, round_score, with_raw_score
from rosterlink.operators.joins import lookup
from rosterlink.plans.identities import Identities
from rosterlink.plans.matching import (
    BY_NUMBER,
    ROSTER_JOIN_KEYS,
    Matcher,
    is_name_mismatch,
    match_notes,
)
from rosterlink.session import materialize
from rosterlink.sources.schemas import ROW_KEY

SWEEP_THRESHOLDS = (70, 75, 80, 85, 90, 95)


def birthdate_links(enrollments: DataFrame, matcher: Matcher) -> DataFrame:
    """Link rows by birthdate and name (tier 1), counting the `candidates` with that birthdate."""
    candidate_counts = matcher.students.groupBy(col("bd").alias("birthdate")).agg(
        count("*").alias("candidates")
    )
    identities = Identities(enrollments, ["csv_fullname", "birthdate"])
    links = lookup(
        _link_by_name(identities, matcher, "birthdate"), candidate_counts, "birthdate"
    )
    return identities.to_row_keys(links, "id", "raw_score", "score", "candidates")


def link_by_student_number(enrollments: DataFrame, matcher: Matcher) -> DataFrame:
    """Link rows by student number (tier 2), flagging name mismatches."""
    identities = Identities(enrollments, ["csv_fullname", "school_id"])
    matches = matcher.by_number(
        identities.table, "id", "fullname AS db_fullname", "name_key AS db_key"
    )
    links = (
        with_raw_score(matches, "name_key", "db_key")
        .withColumns({"match_type": lit(BY_NUMBER), "score": round_score()})
        .withColumn("name_mismatch", is_name_mismatch(matcher.threshold))
        .withColumn("notes", match_notes(matcher.threshold))
    )
    return identities.to_row_keys(links, "id", "score", "name_mismatch", "notes")


def location_links(enrollments: DataFrame, matcher: Matcher) -> DataFrame:
    """Link rows by location and name (tier 3), flagging birthdate conflicts."""
    identities = Identities(enrollments, ["csv_fullname", "course_location"])
    links = _link_by_name(identities, matcher, "course_location")
    links_with_bd = links.join(matcher.students.select("id", "bd"), "id")
    return identities.to_rows(
        links_with_bd, "id", "raw_score", "score", "bd"
    ).selectExpr(
        *ROW_KEY,
        "id",
        "raw_score",
        "score",
        "(birthdate != bd) IS TRUE AS birthdate_conflict",
    )


def _link_by_name(
    identities: Identities, matcher: Matcher, blocking_key: str
) -> DataFrame:
    links = identities.table.join(
        matcher.best(identities.table, blocking_key), [blocking_key, "name_key"]
    )
    return links.withColumn("score", round_score())


def find_tier_conflicts(enrollments: DataFrame, matcher: Matcher) -> DataFrame:
    """Find rows that the tiers link to different students when run independently."""
    identities = Identities(enrollments)
    candidates = _get_birthdate_and_number_candidates(
        identities.table, matcher, matcher.threshold
    )
    candidates = _with_tier_candidate(
        candidates,
        candidates,
        matcher,
        "course_location",
        "location",
        matcher.threshold,
    )
    id_columns = ("birthdate_id", "number_id", "location_id")
    student_count = size(array_distinct(array_compact(array(*id_columns))))
    resolved = candidates.withColumns(
        {"chosen_id": coalesce(*id_columns), "students": student_count}
    )
    return identities.to_row_keys(
        resolved.filter("students > 1"), *id_columns, "chosen_id", "students"
    )


def sweep_thresholds(
    enrollments: DataFrame,
    matcher: Matcher,
    thresholds: Sequence[int] = SWEEP_THRESHOLDS,
) -> DataFrame:
    """For each threshold, count rows per outcome and rows whose link differs from the baseline.

    The baseline uses the matcher's own threshold. A tier's best candidate does not depend on the
    threshold, so a single search at the lowest threshold is enough.
    """
    min_threshold = min(*thresholds, matcher.threshold)
    max_threshold = max(*thresholds, matcher.threshold)
    candidates = _get_birthdate_and_number_candidates(
        Identities(enrollments).table, matcher, min_threshold
    )
    always_matched = col("number_id").isNotNull() | passes(
        max_threshold, "birthdate_score"
    ).eqNullSafe(True)
    unresolved = candidates.filter(~always_matched)
    candidates = _with_tier_candidate(
        candidates, unresolved, matcher, "course_location", "location", min_threshold
    )

    def get_accepted_ids(threshold: int) -> list[Column]:
        return [
            when(passes(threshold, "birthdate_score"), col("birthdate_id")),
            col("number_id"),
            when(passes(threshold, "location_score"), col("location_id")),
        ]

    def count_rows(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("records"))), lit(0))

    def count_outcomes(threshold: int) -> Column:
        birthdate_id, number_id, location_id = get_accepted_ids(threshold)
        student_id = coalesce(birthdate_id, number_id, location_id)
        return struct(
            lit(threshold).alias("threshold"),
            count_rows(birthdate_id.isNotNull()).alias("by_birthdate"),
            count_rows(birthdate_id.isNull() & number_id.isNotNull()).alias("by_id"),
            count_rows(
                birthdate_id.isNull() & number_id.isNull() & location_id.isNotNull()
            ).alias("by_location"),
            count_rows(student_id.isNull()).alias("unmatched"),
            count_rows(~student_id.eqNullSafe(baseline_id)).alias("changed_rows"),
        )

    baseline_id = coalesce(*get_accepted_ids(matcher.threshold))
    outcomes = candidates.agg(array(*map(count_outcomes, thresholds)).alias("outcomes"))
    return outcomes.select(inline("outcomes"))


def _get_birthdate_and_number_candidates(
    identities: DataFrame, matcher: Matcher, threshold: int
) -> DataFrame:
    """Return each identity with its candidates from the birthdate and student number tiers."""
    with_number_id = matcher.with_numbered_student(identities)
    candidates = _with_tier_candidate(
        with_number_id, identities, matcher, "birthdate", "birthdate", threshold
    )
    return materialize(candidates)


def _with_tier_candidate(
    candidates: DataFrame,
    probes: DataFrame,
    matcher: Matcher,
    blocking_key: str,
    prefix: str,
    threshold: int,
) -> DataFrame:
    best_matches = matcher.names_by(blocking_key).best(probes, threshold)
    renamed = best_matches.withColumnsRenamed(
        {"id": f"{prefix}_id", "raw_score": f"{prefix}_score"}
    )
    return lookup(candidates, renamed, [blocking_key, "name_key"])


def compute_block_sizes(enrollments: DataFrame, roster: DataFrame) -> DataFrame:
    """Count the rows, students and candidate pairs in each birthdate and location block."""
    blocking_keys = {"birthdate": "birthdate", "location": "course_location"}

    def unpivot_block_keys(columns: dict[str, str]) -> Column:
        entries = (f"'{tier}', string({column})" for tier, column in columns.items())
        return expr(f"stack({len(columns)}, {', '.join(entries)}) AS (tier, block_key)")

    enrollment_counts = (
        enrollments.select(unpivot_block_keys(blocking_keys), "csv_fullname")
        .filter("block_key IS NOT NULL")
        .groupBy("tier", "block_key")
        .agg(
            count("*").alias("records"),
            count_distinct("csv_fullname").alias("distinct_names"),
        )
    )
    roster_counts = (
        roster.select(
            unpivot_block_keys(
                {tier: ROSTER_JOIN_KEYS[c] for tier, c in blocking_keys.items()}
            )
        )
        .groupBy("tier", "block_key")
        .agg(count("*").alias("students"))
    )
    return (
        enrollment_counts.join(roster_counts, ["tier", "block_key"], "left")
        .fillna(0, "students")
        .withColumn("pairs", col("records") * col("students"))
    )
