"""Derive nickname and location alias lookup tables from rows whose student is known."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, min_by, struct

from rosterlink.functions.names import NAME_THRESHOLD, name_key, passes, with_raw_score
from rosterlink.operators.joins import lookup
from rosterlink.plans.prepare import raw_cell
from rosterlink.plans.roster import get_school_names
from rosterlink.session import materialize


def find_nicknames(
    rows: DataFrame,
    roster: DataFrame,
    threshold: int = NAME_THRESHOLD,
    min_students: int = 2,
) -> DataFrame:
    """Find first names dissimilar to the roster's, where student number and birthdate match.

    `share` is the fraction of matched students with that formal name who appear under the variant.
    """
    raw_names = rows.select(raw_cell("first_name"), "school_id", "birthdate").distinct()
    students = roster.selectExpr("id AS school_id", "bd AS birthdate", "fn").filter(
        "bd IS NOT NULL"
    )
    name_pairs = materialize(
        lookup(raw_names, students, ["school_id", "birthdate"], "inner")
        .select(
            name_key(col("fn")).alias("formal_name"),
            name_key(col("first_name")).alias("variant"),
            "school_id",
        )
        .distinct()
    ).filter("formal_name != '' AND variant != ''")
    formal_name_counts = name_pairs.groupBy("formal_name").agg(
        count_distinct("school_id").alias("bearers")
    )
    frequent_pairs = (
        name_pairs.groupBy("formal_name", "variant")
        .agg(count("*").alias("students"))
        .filter(col("students") >= min_students)
    )
    dissimilar_pairs = with_raw_score(frequent_pairs, "formal_name", "variant").filter(
        ~passes(threshold)
    )
    return lookup(dissimilar_pairs, formal_name_counts, "formal_name").selectExpr(
        "formal_name", "variant", "students", "students / bearers AS share"
    )


def find_location_aliases(
    links: DataFrame, roster: DataFrame, loc: DataFrame, min_votes: int = 3
) -> DataFrame:
    """Map each unrecognized location to the most common school among its linked students.

    `links` has `course_location`, a student `id` and the number of `records` for each link.
    """
    known_locations = get_school_names(loc).selectExpr("nm AS course_location")
    unknown_location_links = (
        links.filter("course_location IS NOT NULL")
        .groupBy("course_location", "id")
        .agg(F.sum("records").alias("records"))
        .join(known_locations, "course_location", "left_anti")
    )
    votes = (
        lookup(unknown_location_links, roster.select("id", "sc"), "id")
        .groupBy("course_location", "sc")
        .agg(F.sum("records").alias("records"), count("id").alias("votes"))
    )
    return (
        votes.groupBy("course_location")
        .agg(
            F.sum("records").alias("records"),
            F.sum("votes").alias("students"),
            min_by("sc", struct(-col("votes"), "sc")).alias("sc"),
            F.max("votes").alias("votes"),
        )
        .withColumn("accepted", expr(f"votes >= {min_votes} AND 2 * votes > students"))
    )
