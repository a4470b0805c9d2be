"""Approximate statistics from fixed-size sketches, for tables too large to count on every run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
)

from rosterlink.operators.joins import union_all
from rosterlink.operators.name_join import ANY_SCORE
from rosterlink.plans.identities import Identities
from rosterlink.plans.matching import Matcher

# 2^14 registers give distinct counts a standard error of 0.8 percent, in at most 16 kB.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / this value.
_QUANTILE_ACCURACY = 1_000

KEY_FIELDS = ("school_id", "birthdate", "course_location")


def build_student_sketches(matches: DataFrame) -> DataFrame:
    """Count linked rows and build a HyperLogLog sketch of their ids per file and arrival month."""
    month = date_format("received_at", "yyyy-MM").alias("month")
    return matches.groupBy("source_file", month).agg(
        count("id").alias("linked_rows"),
        hll_sketch_agg("id", _SKETCH_BITS).alias("sketch"),
    )


def distinct_students(sketches: DataFrame) -> DataFrame:
    """Merge `build_student_sketches` output into estimates per file, per month and overall."""
    aggregates = [
        coalesce(F.sum("linked_rows"), lit(0)).alias("linked_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("students_estimate"),
    ]
    rollups = [
        sketches.groupBy(lit(scope).alias("scope"), col(label_col).alias("label")).agg(
            *aggregates
        )
        for scope, label_col in (("file", "source_file"), ("month", "month"))
    ]
    overall = sketches.agg(
        lit("all").alias("scope"), lit("all").alias("label"), *aggregates
    )
    return union_all([*rollups, overall])


def estimate_score_quantiles(
    rows: DataFrame, matcher: Matcher, percentiles: Sequence[int] = (5, 10, 25, 50)
) -> DataFrame:
    """Estimate quantiles of each row's best name score per course location, blocking on birthdate."""
    identities = Identities(rows, ["csv_fullname", "birthdate", "course_location"])
    with_location = identities.table.filter("course_location IS NOT NULL")
    best_matches = matcher.names_by("birthdate").best(with_location, ANY_SCORE)
    probabilities = [percentile / 100 for percentile in percentiles]
    location_quantiles = (
        identities.to_rows(
            with_location.join(best_matches, ["birthdate", "name_key"]), "raw_score"
        )
        .groupBy("course_location")
        .agg(
            count("*").alias("records"),
            percentile_approx("raw_score", probabilities, _QUANTILE_ACCURACY).alias(
                "score_estimate"
            ),
        )
        .withColumn("percentile", lit(list(percentiles)))
    )
    return location_quantiles.select(
        "course_location", "records", inline(arrays_zip("percentile", "score_estimate"))
    ).select("course_location", "percentile", "records", "score_estimate")


def find_frequent_keys(
    rows: DataFrame, fields: Sequence[str] = KEY_FIELDS, min_share: float = 0.0035
) -> DataFrame:
    """Find each field's values that occur in at least `min_share` of all rows, such as placeholders.

    The first pass keeps 1 / `min_share` counters per field (Misra and Gries, 1982) and has no false
    negatives. The second pass counts only those candidates, so the long tail is never shuffled.
    """
    string_values = rows.select(*(col(field).cast("string") for field in fields))
    candidates = string_values.freqItems(list(fields), min_share).first()
    total_rows = rows.count()
    candidate_columns = [
        when(
            col(field).isin([value for value in values if value is not None]),
            col(field),
        )
        for field, values in zip(fields, candidates)
    ]
    return (
        string_values.select(candidate_columns)
        .toDF(*fields)
        .unpivot([], list(fields), "field", "key_value")
        .groupBy("field", "key_value")
        .agg(count("key_value").alias("rows_estimate"))
        .filter(col("rows_estimate") >= min_share * total_rows)
        .withColumn("total_rows", lit(total_rows).cast("bigint"))
    )
