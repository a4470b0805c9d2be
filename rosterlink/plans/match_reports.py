"""Summary reports on match results: per-file match rates and student participation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
)

from rosterlink.functions.names import NAME_THRESHOLD
from rosterlink.operators.joins import union_all
from rosterlink.operators.ranking import top_per_key
from rosterlink.plans.matching import (
    BY_BIRTHDATE,
    BY_LOCATION,
    BY_NUMBER,
    is_name_mismatch,
)

GROUP_ATTRIBUTES = ("ell", "resolved_race", "home_lang", "con_lang")


def compute_match_rates_per_file(
    matches: DataFrame, threshold: int = NAME_THRESHOLD
) -> DataFrame:
    """Compute each source file's match rate, matched rows per tier and distinct student count."""
    tiers = {
        "by_birthdate": BY_BIRTHDATE,
        "by_id": BY_NUMBER,
        "by_location": BY_LOCATION,
    }
    return (
        matches.groupBy("source_file")
        .agg(
            count("*").alias("total_rows"),
            *(
                count_if(col("match_type") == tier).alias(name)
                for name, tier in tiers.items()
            ),
            count("id").alias("matched_rows"),
            count_if(is_name_mismatch(threshold)).alias("name_mismatches"),
            count_distinct("id").alias("students"),
        )
        .withColumn("match_rate", col("matched_rows") / col("total_rows"))
    )


def get_first_rows_per_file(rows: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first `limit` rows of each file.

    Rows are matched independently, so a preview only needs to match these.
    """
    return top_per_key(rows, ["source_file"], ["row_no"], limit).drop("position")


def participants(links: DataFrame, threshold: int = NAME_THRESHOLD) -> DataFrame:
    """Return each linked student, with `id_only` true if all their rows have a name mismatch."""
    linked = links.filter("id IS NOT NULL")
    return linked.groupBy("id").agg(
        bool_and(is_name_mismatch(threshold)).alias("id_only")
    )


def compute_participation_by_school(
    roster: DataFrame, participants_df: DataFrame
) -> DataFrame:
    """Compute the participation rate by school and grade, by school, and overall."""
    grade_counts = (
        roster.join(participants_df, "id", "left")
        .groupBy("sc", "gr")
        .agg(count("*").alias("students"), count("id_only").alias("participants"))
    )
    totals = [coalesce(F.sum(c), lit(0)).alias(c) for c in ("students", "participants")]
    grouping_sets = {"grade": ["sc", "gr"], "school": ["sc"], "all": []}
    rollups = [
        grade_counts.groupBy(*keys).agg(lit(scope).alias("scope"), *totals)
        for scope, keys in grouping_sets.items()
    ]
    share = try_divide("participants", "students").alias("share")
    return union_all(rollups).select(
        "scope", "sc", "gr", "students", "participants", share
    )


def compute_participation_by_group(
    profiles: DataFrame,
    participants_df: DataFrame,
    attributes: Sequence[str] = GROUP_ATTRIBUTES,
) -> DataFrame:
    """Count students, participants and `id_only` participants for each value of each attribute."""
    return (
        profiles.join(participants_df, "id", "left")
        .unpivot("id_only", list(attributes), "attribute", "label")
        .groupBy("attribute", "label")
        .agg(
            count("*").alias("students"),
            count("id_only").alias("participants"),
            count_if("id_only").alias("id_only"),
        )
    )
