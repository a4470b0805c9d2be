"""Map contacts (the provider's identifier for a child) to district students."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from rosterlink.operators.assignment import assign_one_to_one
from rosterlink.operators.joins import lookup
from rosterlink.plans.identities import Identities
from rosterlink.plans.matching import Matcher
from rosterlink.session import materialize


def assign_students_by_majority(matches: DataFrame) -> DataFrame:
    """Assign each contact the student its rows link to most often, breaking ties by lowest id."""
    vote_counts = (
        matches.filter("contact_id IS NOT NULL")
        .groupBy("contact_id", "id")
        .agg(count("id").alias("votes"), count("*").alias("records"))
    )
    return vote_counts.groupBy("contact_id").agg(
        min_by("id", struct(-col("votes"), "id")).alias("id"),
        F.max("votes").alias("votes"),
        count("id").alias("students"),
        F.sum("votes").alias("linked_rows"),
        F.sum("records").alias("total_rows"),
    )


def assign_students_one_to_one(rows: DataFrame, matcher: Matcher) -> DataFrame:
    """Match contacts one-to-one to students with the same birthdate, highest name score first.

    Unlike row-by-row linking, this does not link twins with similar names to the same record.
    """
    rows_with_contact = rows.filter("contact_id IS NOT NULL")
    contacts = Identities(
        rows_with_contact, ["contact_id", "csv_fullname", "birthdate"]
    ).table
    name_join = matcher.names_by("birthdate")
    # Students with the same name and birthdate are interchangeable: one `lot`, keyed by lowest id.
    candidates = materialize(
        name_join.similar(contacts, matcher.threshold).withColumnRenamed("id", "lot")
    )
    bids = (
        contacts.join(candidates, ["birthdate", "name_key"])
        .groupBy(col("contact_id").alias("bidder"), "lot")
        .agg(F.max("raw_score").alias("score"))
    )
    lots = candidates.selectExpr("birthdate", "found_key AS name_key", "lot").distinct()
    students = lookup(name_join.people, lots, ["birthdate", "name_key"], "inner")
    assignments = assign_one_to_one(bids, students.selectExpr("id AS item", "lot"))
    return assignments.toDF("contact_id", "id", "raw_score")
