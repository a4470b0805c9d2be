"""Jobs that evaluate and improve linking, using clerical review labels or unsupervised methods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlink.functions.names import score_names
from rosterlink.plans import evaluation, mining
from rosterlink.plans.link_model import (
    ROW_COLUMNS,
    LinkModel,
    is_held_out,
    build_review_evidence,
)
from rosterlink.plans.match_weights import estimate_match_weights
from rosterlink.plans.prepare import prepare
from rosterlink.queries.district import District
from rosterlink.session import (
    materialize,
    new_work_folder,
    materialize_high_cardinality,
)
from rosterlink.sources.schemas import LINKAGE_FIELDS, ROW_KEY
from rosterlink.sources.tables import read_table, spread


def match_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true positives, false positives and false negatives per tier against review labels."""
    district = District(spark, data_dir)
    reviews_df = district.table("link_reviews")
    raw_df = district.table("enrollment_rows").select(*ROW_KEY, *LINKAGE_FIELDS)
    reviewed_rows_df = materialize(
        prepare(raw_df.join(reviews_df, list(ROW_KEY), "left_semi"))
    )
    return evaluation.compute_accuracy_by_tier(
        district.matcher.match(reviewed_rows_df), reviews_df
    )


def tune_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every name similarity threshold against the review labels, and flag the best."""
    reviews_df = spread(read_table(spark, data_dir, "link_reviews"))
    return evaluation.compute_threshold_curve(
        score_names(reviews_df, "form_name", "record_name")
    )


def learn_link_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a link model, then reload it and score the held-out reviews."""
    district = District(spark, data_dir)
    features_df = build_review_evidence(
        district.table("link_reviews"), district.rows, district.matcher
    )
    model_dir = output_dir or new_work_folder(spark, "link-model")
    LinkModel.train(features_df.filter(~is_held_out())).save(model_dir)
    predictions_df = LinkModel.load(model_dir).predict(
        features_df.filter(is_held_out())
    )
    return predictions_df.select("review_id", "student_id", "probability", "predicted")


def learned_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a link model and use it to link each enrollment row to the most probable student."""
    district = District(spark, data_dir)
    enrollments_df = materialize_high_cardinality(
        district.rows.select(*ROW_KEY, *ROW_COLUMNS)
    )
    features_df = build_review_evidence(
        district.table("link_reviews"), enrollments_df, district.matcher
    )
    model = LinkModel.train(features_df.filter(~is_held_out()))
    return model.link(enrollments_df, district.matcher).select(
        *ROW_KEY, "id", "probability"
    )


def learn_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate match weights for name, student number, location and grade, without labels."""
    district = District(spark, data_dir)
    return estimate_match_weights(district.rows, district.matcher)


def mine_nicknames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract nicknames from enrollments that match a student on number and birthdate."""
    district = District(spark, data_dir)
    return mining.find_nicknames(district.rows, district.roster)


def mine_location_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the school for each unknown location from the students linked at that location."""
    district = District(spark, data_dir)
    return mining.find_location_aliases(
        district.links, district.matcher.students, district.table("loc")
    )
