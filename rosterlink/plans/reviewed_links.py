"""Stored links with manual review corrections applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rosterlink.plans.evaluation import get_final_verdicts
from rosterlink.sinks.keyed_table import KeyedTable
from rosterlink.sources.schemas import ROW_KEY


class ReviewedLinks:
    """Stores the automatic `matched_id` and the final, post-review `id` for each enrollment row.

    `action` is `confirmed`, `added`, `replaced`, `removed` or `unchanged`, and `review_id`
    identifies the review that determined it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ROW_KEY)

    def load(self, matches: DataFrame) -> None:
        """Overwrite the table with unreviewed match results."""
        review_defaults = ("'unchanged' AS action", "bigint(NULL) AS review_id")
        self.table.replace(
            matches.selectExpr(*ROW_KEY, "id AS matched_id", "id", *review_defaults)
        )

    def apply(self, reviews: DataFrame, roster: DataFrame) -> None:
        """Apply the full history of `reviews` to the links, upserting only the rows that change.

        Each row is linked to its most recently approved student on the roster. If there is none,
        the original link is removed if a review rejected it.
        """
        stored = self.table.read()
        roster_ids = roster.selectExpr("id AS student_id", "true AS on_roster")
        verdicts = get_final_verdicts(reviews).join(roster_ids, "student_id", "left")
        latest_review = "max(struct(reviewed_at, review_id, student_id))"
        rejects_link = "NOT is_match AND student_id = matched_id"
        decisions = (
            verdicts.join(stored.select(*ROW_KEY, "matched_id"), list(ROW_KEY))
            .groupBy(*ROW_KEY, "matched_id")
            .agg(
                expr(
                    f"{latest_review} FILTER (WHERE is_match AND on_roster) AS approval"
                ),
                expr(f"max(review_id) FILTER (WHERE {rejects_link}) AS veto"),
            )
        )
        action = """
            CASE WHEN approval IS NULL THEN if(veto IS NULL, 'unchanged', 'removed')
                 WHEN matched_id IS NULL THEN 'added'
                 WHEN matched_id = approval.student_id THEN 'confirmed' ELSE 'replaced' END"""
        corrected = decisions.selectExpr(
            *ROW_KEY,
            "matched_id",
            "coalesce(approval.student_id, if(veto IS NULL, matched_id, NULL)) AS id",
            f"{action} AS action",
            "coalesce(approval.review_id, veto) AS review_id",
        )
        self.table.upsert(corrected.subtract(stored))

    def read(self) -> DataFrame:
        """Return the current link for each enrollment row."""
        return self.table.read()
