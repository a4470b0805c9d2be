"""Tests that the link model scores each candidate pair once. All student data is synthetic."""

from rosterlink.plans import link_model
from rosterlink.plans.link_model import EVIDENCE_RANGES, LinkModel
from rosterlink.plans.matching import Matcher
from rosterlink.plans.prepare import prepare
from rosterlink.session import create_empty_df
from tests.support import enrollment_rows


def test_candidate_found_by_three_blocking_keys_is_scored_once(spark, monkeypatch):
    student_exprs = (
        "7L id",
        "'Ann Lee' fullname",
        "'Ann' fn",
        "DATE'2015-01-02' bd",
        "'Elm' nm",
        "3L gr",
    )
    matcher = Matcher(spark.range(1).selectExpr(*student_exprs))
    fields = "first_name last_name birthdate school_id course_location grade"
    df = prepare(
        enrollment_rows(spark, fields, [("Ann", "Lee", "1/2/2015", "7", "Elm", "3")])
    )
    feature_schema = ", ".join(f"{feature} INT" for feature in EVIDENCE_RANGES)
    model = LinkModel.train(
        create_empty_df(spark, f"{feature_schema}, is_match BOOLEAN")
    )
    pair_counts = []
    original_with_evidence = link_model._with_evidence

    def spy_with_evidence(pairs_df, matcher):
        pair_counts.append(pairs_df.count())
        return original_with_evidence(pairs_df, matcher)

    monkeypatch.setattr(link_model, "_with_evidence", spy_with_evidence)
    assert [row.id for row in model.link(df, matcher).collect()] == [7]
    assert sum(pair_counts) == 1
