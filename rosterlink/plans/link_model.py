"""Record linkage with a model trained on clerical review labels that combines all evidence."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, lit, when

from rosterlink.functions.names import name_key, round_score, with_raw_score
from rosterlink.operators.joins import lookup, tiled_join, union_all
from rosterlink.operators.key_filters import prefilter_by_keys
from rosterlink.operators.ranking import first_per_key
from rosterlink.plans.identities import IDENTITY_COLUMNS, Identities
from rosterlink.plans.matching import Matcher
from rosterlink.session import (
    create_local_df,
    materialize,
    materialize_high_cardinality,
)
from rosterlink.sources.schemas import ROW_KEY

# The model's input columns for a pair, each with its (min, max) range. For three-valued
# comparisons, 1 means agreement, -1 disagreement, and 0 that the value is missing on one side.
EVIDENCE_RANGES = {
    "score": (0, 100),
    "same_first_name": (0, 1),
    "same_birthdate": (-1, 1),
    "same_number": (-1, 1),
    "same_location": (0, 1),
    "same_grade": (-1, 1),
}

_FEATURES = {
    "name": "score / 100",
    "close_name": "greatest(score - 70, 0) / 30",
    "equal_name": "int(score = 100)",
    "first_name_agrees": "same_first_name * score / 100",
    "birthdate_agrees": "int(same_birthdate = 1)",
    "birthdate_differs": "int(same_birthdate = -1)",
    "number_agrees": "int(same_number = 1)",
    "number_differs": "int(same_number = -1)",
    "location_agrees": "same_location",
    "grade_agrees": "int(same_grade = 1)",
    "grade_differs": "int(same_grade = -1)",
    "number_and_birthdate": "int(same_number = 1 AND same_birthdate = 1)",
    "number_and_location": "int(same_number = 1) * same_location",
    "birthdate_and_location": "int(same_birthdate = 1) * same_location",
    "birthdate_and_grade": "int(same_birthdate = 1) * same_grade",
}

# Blocking keys other than student number, each mapped to a predicate for the pairs it is
# responsible for. The predicates are mutually exclusive.
_BLOCKING_RULES = {
    ("birthdate", "course_location"): "same_birthdate = 1 AND same_location = 1",
    ("birthdate",): "same_birthdate = 1 AND same_location < 1",
    ("course_location",): "same_birthdate < 1 AND same_location = 1",
}

# The columns of a prepared row that the model requires.
ROW_COLUMNS = (*IDENTITY_COLUMNS, "first_name", "csv_gr")

MIN_PROBABILITY = 0.5


def is_held_out(student_id: str = "student_id") -> Column:
    """Return whether a review is in the holdout set: all reviews of one in five students."""
    return col(student_id) % 5 == 0


def build_review_evidence(
    reviews: DataFrame, rows: DataFrame, matcher: Matcher
) -> DataFrame:
    """Compute the evidence columns for each review whose row and roster student both exist."""
    reviewed_pairs = lookup(
        reviews.select("review_id", *ROW_KEY, "student_id", "is_match"),
        prefilter_by_keys(rows.select(*ROW_KEY, *ROW_COLUMNS), reviews, ROW_KEY),
        ROW_KEY,
        "inner",
    ).withColumns({"id": col("student_id"), "name_key": name_key(col("csv_fullname"))})
    evidence = _with_evidence(
        _with_row_attributes(materialize(reviewed_pairs), matcher), matcher
    )
    return materialize(
        evidence.select("review_id", "student_id", "is_match", *EVIDENCE_RANGES)
    )


@dataclass(frozen=True)
class LinkModel:
    """A logistic regression predicting match probability from the `EVIDENCE_RANGES` columns."""

    pipeline: PipelineModel

    @classmethod
    def train(cls, evidence: DataFrame) -> LinkModel:
        """Fit the model on the pairs that have an `is_match` label.

        Identical pairs are aggregated into one weighted example, which bounds the size of the
        training set. The best and worst possible pairs are added as synthetic examples, so the fit
        stays well defined even with very few labels.
        """
        extremes = [
            (*values, bool(label))
            for label, values in enumerate(zip(*EVIDENCE_RANGES.values()))
        ]
        labelled_pairs = evidence.filter("is_match IS NOT NULL").select(
            *EVIDENCE_RANGES, "is_match"
        )
        synthetic_pairs = create_local_df(
            evidence.sparkSession, extremes, labelled_pairs.schema
        )
        examples = (
            labelled_pairs.union(synthetic_pairs)
            .groupBy(labelled_pairs.columns)
            .count()
        )
        stages = [
            VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
            LogisticRegression(weightCol="count", regParam=0.001, tol=1e-5),
        ]
        training_df = _with_features(examples).withColumn(
            "label", col("is_match").cast("double")
        )
        return cls(Pipeline(stages=stages).fit(materialize(training_df)))

    @classmethod
    def load(cls, path: str) -> LinkModel:
        """Load a model written by `save`."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.pipeline.save(path)

    def predict(self, evidence: DataFrame) -> DataFrame:
        """Add the match `probability` and `predicted`, true if it is at least `MIN_PROBABILITY`."""
        scored = self.pipeline.transform(_with_features(evidence))
        probability = vector_to_array(col("probability"))[1]
        return scored.select(
            *evidence.columns,
            probability.alias("probability"),
            (probability >= MIN_PROBABILITY).alias("predicted"),
        )

    def link(self, rows: DataFrame, matcher: Matcher) -> DataFrame:
        """Add the `id` and `probability` of each prepared row's best predicted match, if any.

        Candidates share the row's student number, birthdate or location. The result is equivalent
        to scoring all of them, but the search is pruned. Candidates found by student number or by a
        name score above the threshold are scored first. Lower-scoring names are then searched only
        for rows where they could still rank first, and only down to the minimum name score that the
        model can accept.
        """
        identities = Identities(rows, ROW_COLUMNS)
        probes = materialize_high_cardinality(
            _with_row_attributes(identities.table, matcher)
        )
        initial_candidates = [
            probes.filter("number_is_known").withColumn("id", col("school_id")),
            _find_name_candidates(probes, matcher, ("birthdate",), matcher.threshold),
            _find_name_candidates(
                probes, matcher, ("course_location",), matcher.threshold
            ),
        ]
        initial_matches = materialize_high_cardinality(
            lookup(
                probes,
                _select_most_probable(self._weighed(initial_candidates, matcher)),
                ROW_COLUMNS,
            )
        )

        low_score_candidates = []
        for blocking_keys, (min_score, *upper_bounds) in self._faint_limits(
            matcher
        ).items():
            upper_bound = when(col("number_is_known"), upper_bounds[0]).otherwise(
                upper_bounds[1]
            )
            unresolved = initial_matches.filter(
                coalesce("probability", lit(0)) <= upper_bound
            )
            unresolved_probes = unresolved.select(probes.columns)
            low_score_candidates.append(
                _find_name_candidates(
                    unresolved_probes, matcher, blocking_keys, min_score - 1
                )
            )
        pairs = initial_matches.filter("id IS NOT NULL").select(
            *ROW_COLUMNS, "id", "probability"
        )
        if low_score_candidates:
            pairs = pairs.unionByName(self._weighed(low_score_candidates, matcher))
        return identities.to_rows(
            _select_most_probable(pairs), "id", "probability", how="left"
        )

    def _weighed(self, candidates: list[DataFrame], matcher: Matcher) -> DataFrame:
        """Deduplicate the candidate pairs, as most are found repeatedly, and add `probability`."""
        pairs = self.predict(_with_evidence(union_all(candidates).distinct(), matcher))
        return pairs.select(*ROW_COLUMNS, "id", "probability")

    def _faint_limits(self, matcher: Matcher) -> dict[tuple[str, ...], Row]:
        """Return pruning bounds per blocking rule for name scores at or below the threshold.

        The bounds are the minimum accepted score, the maximum probability when the row's number
        belongs to another student, and the maximum probability when it is not in the roster. Rules
        with no accepted pairs are omitted. There are only about ten thousand combinations of
        evidence values, so the model is evaluated on them exhaustively.
        """
        evidence_grid = matcher.students.sparkSession.range(1)
        for column, (low, high) in EVIDENCE_RANGES.items():
            evidence_grid = evidence_grid.withColumn(
                column, expr(f"explode(sequence({low}, {high}))")
            )
        predictions = self.predict(
            evidence_grid.filter(col("score") <= matcher.threshold)
        )
        bounds_df = predictions.filter("predicted AND same_number < 1").selectExpr(
            *(
                f"""struct(min(score) FILTER (WHERE {predicate}),
                           max(probability) FILTER (WHERE {predicate} AND same_number = -1),
                           max(probability) FILTER (WHERE {predicate} AND same_number = 0))"""
                for predicate in _BLOCKING_RULES.values()
            )
        )
        bounds_by_rule = zip(_BLOCKING_RULES, bounds_df.first())
        return {
            blocking_keys: bounds
            for blocking_keys, bounds in bounds_by_rule
            if bounds[0] is not None
        }


def _select_most_probable(pairs: DataFrame) -> DataFrame:
    best_pairs = first_per_key(pairs, ROW_COLUMNS, [-col("probability"), "id"])
    return best_pairs.filter(col("probability") >= MIN_PROBABILITY)


def _find_name_candidates(
    probes: DataFrame, matcher: Matcher, blocking_keys: tuple[str, ...], threshold: int
) -> DataFrame:
    join_keys = [*blocking_keys, "name_key"]
    candidates = matcher.names_by(*blocking_keys).similar_people(probes, threshold)
    return tiled_join(
        probes, materialize(candidates.select(*join_keys, "id")), join_keys
    )


def _with_row_attributes(rows: DataFrame, matcher: Matcher) -> DataFrame:
    """Add `number_is_known` and `first_key`, which do not depend on the candidate student."""
    flagged_rows = matcher.by_number(rows, "true AS number_is_known", how="left")
    return flagged_rows.withColumn("first_key", name_key(col("first_name")))


def _with_evidence(pairs: DataFrame, matcher: Matcher) -> DataFrame:
    students = matcher.students.select(
        "id",
        "bd",
        "nm",
        "gr",
        col("name_key").alias("db_key"),
        name_key(col("fn")).alias("fn"),
    )
    scored = with_raw_score(pairs.join(students, "id"), "name_key", "db_key")
    # A student number that is not in the roster is treated as a typo and is neutral. One that
    # belongs to another student counts as disagreement.
    comparisons = {
        "same_first_name": "int(first_key = fn AND fn != '')",
        "same_birthdate": "coalesce(2 * int(birthdate = bd) - 1, 0)",
        "same_number": "if(number_is_known, 2 * int(school_id = id) - 1, 0)",
        "same_location": "if(course_location = nm, 1, 0)",
        "same_grade": "coalesce(2 * int(csv_gr = gr) - 1, 0)",
    }
    evidence = {name: expr(comparison) for name, comparison in comparisons.items()}
    return scored.withColumns({"score": round_score(), **evidence})


def _with_features(evidence: DataFrame) -> DataFrame:
    return evidence.withColumns(
        {name: expr(expression) for name, expression in _FEATURES.items()}
    )
