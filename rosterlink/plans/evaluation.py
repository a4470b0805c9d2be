"""Evaluate links and score thresholds against clerical review decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, desc, expr, try_divide

from rosterlink.operators.ranking import last_per_key
from rosterlink.plans.matching import MATCH_TYPES
from rosterlink.session import create_local_df, materialize
from rosterlink.sources.schemas import ROW_KEY


def get_final_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the latest review with a decision for each (row, student) pair."""
    decided_reviews = reviews.filter("is_match IS NOT NULL").select(
        *ROW_KEY, "student_id", "is_match", "reviewed_at", "review_id"
    )
    return last_per_key(
        decided_reviews, [*ROW_KEY, "student_id"], ["reviewed_at", "review_id"]
    )


def compute_accuracy_by_tier(matches: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the confusion matrix and precision of links against reviews for every match type."""
    is_linked = col("id").eqNullSafe(col("student_id"))
    is_match = col("is_match")
    confusion_counts = (
        get_final_verdicts(reviews)
        .join(matches.select(*ROW_KEY, "match_type", "id"), list(ROW_KEY))
        .groupBy("match_type")
        .agg(
            count_if(is_linked & is_match).alias("confirmed"),
            count_if(is_linked & ~is_match).alias("refuted"),
            count_if(~is_linked & is_match).alias("missed"),
            count_if(~is_linked & ~is_match).alias("rightly_avoided"),
        )
    )
    match_types = create_local_df(
        matches.sparkSession, [(name,) for name in MATCH_TYPES], "match_type STRING"
    )
    precision = try_divide("confirmed", col("confirmed") + col("refuted"))
    counts_by_type = match_types.join(confusion_counts, "match_type", "left").fillna(0)
    return counts_by_type.withColumn("link_precision", precision)


def compute_threshold_curve(scored_reviews: DataFrame) -> DataFrame:
    """Compute error counts and F1 for every threshold from 0 to 99, given each review's `score`.

    The reviews are first reduced to a histogram, which has about 200 rows at any scale. If several
    thresholds tie on F1, the highest is marked as the best.
    """
    histogram = scored_reviews.groupBy("score", "is_match").count()
    # A zero-count bin ensures that every threshold has a row, even when there are no reviews.
    empty_bin = create_local_df(
        histogram.sparkSession, [(0, True, 0)], histogram.schema
    )
    f1_sql = "try_divide(2 * true_positives, 2 * true_positives + false_positives + false_negatives)"
    curve = materialize(
        histogram.union(empty_bin)
        .withColumn("threshold", expr("explode(sequence(0, 99))"))
        .groupBy("threshold")
        .agg(
            expr("sum(if(score > threshold AND is_match, count, 0)) AS true_positives"),
            expr(
                "sum(if(score > threshold AND NOT is_match, count, 0)) AS false_positives"
            ),
            expr(
                "sum(if(score <= threshold AND is_match, count, 0)) AS false_negatives"
            ),
        )
        .withColumn("f1", expr(f"coalesce({f1_sql}, 0)"))
    )
    best_row = curve.orderBy(desc("f1"), desc("threshold")).first()
    return curve.withColumn("is_best", col("threshold") == best_row.threshold)
