"""Tests for the machine learning jobs, using held-out accuracy and brute-force references."""

from collections import defaultdict
from math import prod

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, expr

from rosterlink.functions.text import MISSING_MARKERS
from rosterlink.plans.link_model import LinkModel, is_held_out, build_review_evidence
from rosterlink.queries import learning
from rosterlink.queries.district import District
from rosterlink.sources.schemas import ROW_KEY
from tests import brute_force
from tests.support import to_multiset, get_sample_dir, run_named_query


@pytest.fixture(scope="module")
def larger(spark):
    return District(spark, get_sample_dir("sf0.01"))


@pytest.mark.parametrize(
    "size, least_area, least_accuracy", [("sf0.01", 0.9, 0.85), ("sf0.1", 0.95, 0.9)]
)
def test_classifier_meets_auc_and_accuracy_on_held_out_reviews(
    spark, size, least_area, least_accuracy
):
    district = District(spark, get_sample_dir(size))
    reviews = district.table("link_reviews")
    predictions = learning.learn_link_classifier(spark, district.data_dir)
    on_roster_df = reviews.join(district.roster, expr("student_id = id"), "left_semi")
    held_out_df = on_roster_df.filter(is_held_out())
    assert to_multiset(predictions.select("review_id")) == to_multiset(
        held_out_df.select("review_id")
    )
    labeled_df = predictions.join(reviews.filter("is_match IS NOT NULL"), "review_id")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    assert (
        evaluator.evaluate(
            labeled_df.withColumn("label", col("is_match").cast("double"))
        )
        >= least_area
    )
    assert (
        labeled_df.selectExpr("avg(int(predicted = is_match))").first()[0]
        >= least_accuracy
    )


def test_learned_links_agree_with_held_out_labels(spark, larger):
    reviews = larger.table("link_reviews").filter(
        is_held_out() & col("is_match").isNotNull()
    )
    labeled_df = reviews.join(larger.roster, expr("student_id = id"), "left_semi").join(
        learning.learned_linking(spark, larger.data_dir), list(ROW_KEY)
    )
    assert (
        labeled_df.selectExpr("avg(int(is_match = (id <=> student_id)))").first()[0]
        >= 0.85
    )


def test_learned_links_match_exhaustive_candidate_scoring(district):
    rows, matcher = district.rows, district.matcher
    model = LinkModel.train(
        build_review_evidence(district.table("link_reviews"), rows, matcher)
    )
    join_condition = expr("birthdate = bd OR school_id = id OR course_location = nm")
    candidates = rows.join(matcher.students, join_condition).selectExpr(
        "struct(source_file, row_no) AS review_id",
        *ROW_KEY,
        "id AS student_id",
        "true AS is_match"
    )
    scored_df = model.predict(build_review_evidence(candidates, rows, matcher))
    best = {}
    for pair in scored_df.filter("predicted").collect():
        rank_key = (pair.probability, -pair.student_id)
        best[pair.review_id] = max(rank_key, best.get(pair.review_id, rank_key))
    links = (
        model.link(rows, matcher)
        .filter("id IS NOT NULL")
        .select(*ROW_KEY, "probability", "id")
    )
    assert to_multiset(links) == to_multiset(
        (*row_key, prob, -neg_id) for row_key, (prob, neg_id) in best.items()
    )


def test_match_weights_equal_reference_em_fit(spark, data_dir):
    pattern_counts = {
        row[:4]: row[4] for row in run_named_query("agreement_patterns", data_dir)
    }

    def likelihood(pattern, rates):
        return prod(
            {True: r, False: 1 - r, None: 1}[agrees]
            for agrees, r in zip(pattern, rates)
        )

    def estimate_rates(weights):
        agreeing = [
            sum(w for p, w in weights.items() if p[field]) for field in range(4)
        ]
        return [
            (1 + agreeing[field]) / (2 + sum_non_null_weights(weights, field))
            for field in range(4)
        ]

    def sum_non_null_weights(weights, field):
        return sum(
            weight for pattern, weight in weights.items() if pattern[field] is not None
        )

    prior, m, u = 0.1, [0.9] * 4, [0.1] * 4
    for _ in range(25):
        non_match_odds = {
            p: (1 - prior) * likelihood(p, u) / (prior * likelihood(p, m))
            for p in pattern_counts
        }
        match_counts = {
            p: count / (1 + non_match_odds[p]) for p, count in pattern_counts.items()
        }
        prior = (1 + sum(match_counts.values())) / (2 + sum(pattern_counts.values()))
        m, u = estimate_rates(match_counts), estimate_rates(
            {p: pattern_counts[p] - match_counts[p] for p in pattern_counts}
        )

    assert to_multiset(learning.learn_match_weights(spark, data_dir)) == to_multiset(
        (name, m[field], u[field], prior, sum_non_null_weights(pattern_counts, field))
        for field, name in enumerate(["name", "school_id", "location", "grade"])
    )


def test_mined_nicknames_match_brute_force(spark, larger):
    ids_by_pair = defaultdict(set)
    ids_by_formal = defaultdict(set)
    matched_df = larger.rows.join(
        larger.roster, expr("school_id = id AND birthdate = bd")
    )
    for row in matched_df.collect():
        formal, variant = (
            " ".join(sorted(brute_force.words(n))) for n in (row.fn, row.first_name)
        )
        if formal and variant and row.first_name not in MISSING_MARKERS:
            ids_by_pair[formal, variant].add(row.id)
            ids_by_formal[formal].add(row.id)
    expected = [
        (formal, variant, len(ids), len(ids) / len(ids_by_formal[formal]))
        for (formal, variant), ids in ids_by_pair.items()
        if len(ids) > 1 and round(brute_force.raw_score(formal, variant)) <= 85
    ]
    assert expected and to_multiset(
        learning.mine_nicknames(spark, larger.data_dir)
    ) == to_multiset(expected)
