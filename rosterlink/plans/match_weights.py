"""Unsupervised estimation of per-field match weights.

Fits the Fellegi-Sunter (1969) model by expectation maximization over all row-student pairs that
share a birthdate. The fit needs only the number of pairs per agreement pattern, which is derived
from group sizes without generating the pairs.
"""

from __future__ import annotations

from collections import Counter
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from rosterlink.plans.identities import IDENTITY_COLUMNS, Identities
from rosterlink.plans.matching import Matcher
from rosterlink.session import create_local_df, materialize

FIELDS = ("name", "school_id", "location", "grade")

# Bit flags of the fields compared by exact equality. Bit i of a mask represents `FIELDS[i]`.
_EXACT_BITS = {field: 1 << FIELDS.index(field) for field in FIELDS[1:]}
_NAME_BIT = 1


def estimate_match_weights(
    rows: DataFrame, matcher: Matcher, iterations: int = 25
) -> DataFrame:
    """Estimate each field's agreement probability among matches (`m`) and non-matches (`u`)."""
    counts = count_agreement_patterns(rows, matcher)
    pair_counts = np.array(list(counts.values()), dtype=float)
    bits = (
        np.array(list(counts), dtype=int).reshape(-1, 2, 1) >> np.arange(len(FIELDS))
        & 1
    )
    known, agrees = bits[:, 0], bits[:, 1]

    def likelihood(probabilities: np.ndarray) -> np.ndarray:
        return np.prod(
            probabilities**agrees * (1 - probabilities) ** (known - agrees), axis=1
        )

    prior = 0.1
    m = np.full(len(FIELDS), 0.9)
    u = np.full(len(FIELDS), 0.1)
    for _ in range(iterations):
        joint_match = prior * likelihood(m)
        joint_non_match = (1 - prior) * likelihood(u)
        expected_matches = pair_counts * joint_match / (joint_match + joint_non_match)
        expected_non_matches = (
            pair_counts * joint_non_match / (joint_match + joint_non_match)
        )
        prior = (1 + expected_matches.sum()) / (2 + pair_counts.sum())
        m = (1 + expected_matches @ agrees) / (2 + expected_matches @ known)
        u = (1 + expected_non_matches @ agrees) / (2 + expected_non_matches @ known)

    known_pairs = [
        sum(count for (mask, _), count in counts.items() if mask >> bit & 1)
        for bit in range(len(FIELDS))
    ]
    return create_local_df(
        rows.sparkSession,
        list(
            zip(
                FIELDS,
                m.tolist(),
                u.tolist(),
                [float(prior)] * len(FIELDS),
                known_pairs,
            )
        ),
        "field STRING, m DOUBLE, u DOUBLE, match_prior DOUBLE, known_pairs BIGINT",
    )


def count_agreement_patterns(
    rows: DataFrame, matcher: Matcher
) -> dict[tuple[int, int], int]:
    """Count same-birthdate pairs by their bitmasks of non-null fields and of agreeing fields."""
    provider_df = Identities(rows, [*IDENTITY_COLUMNS, "csv_gr"]).table.toDF(
        "name", "birthdate", "school_id", "location", "grade", "records", "name_key"
    )
    roster_df = matcher.students.select(
        "fullname", "bd", "id", "nm", "gr", lit(1).cast("bigint"), "name_key"
    ).toDF(*provider_df.columns)
    similar_names = materialize(
        matcher.names_by("birthdate")
        .similar(provider_df, matcher.threshold)
        .select("birthdate", "name_key", "found_key")
    )
    # Replace each row's name key with every similar student name key, so that fuzzy name
    # agreement can also be counted with an equi-join.
    rekeyed_df = provider_df.join(similar_names, ["birthdate", "name_key"]).withColumn(
        "name_key", col("found_key")
    )
    cumulative_counts = _count_agreeing_pairs(
        provider_df, roster_df, ["birthdate"], 0
    ).union(
        _count_agreeing_pairs(
            rekeyed_df, roster_df, ["birthdate", "name_key"], _NAME_BIT
        )
    )

    # Apply inclusion-exclusion per field to turn "agrees on at least" into "agrees on exactly".
    counts = Counter(
        {
            (known_mask, agree_mask): int(n)
            for known_mask, agree_mask, n in cumulative_counts.collect()
        }
    )
    for bit, (known_mask, agree_mask) in product(range(len(FIELDS)), list(counts)):
        if not agree_mask >> bit & 1:
            counts[known_mask, agree_mask] -= counts[known_mask, agree_mask | 1 << bit]
    return dict(sorted((+counts).items()))


def _count_agreeing_pairs(
    provider_df: DataFrame, roster_df: DataFrame, keys: list[str], implied_mask: int
) -> DataFrame:
    """Count pairs with equal `keys`, by non-null fields and each subset of fields they agree on."""
    known_mask_sql = " + ".join(
        f"if({f} IS NULL, 0, {1 << bit})" for bit, f in enumerate(FIELDS)
    )
    subsets_sql = f"explode(sequence(0, {sum(_EXACT_BITS.values())}, 2))"
    values_sql = ", ".join(
        f"if((agreeing & {bit}) = 0, NULL, {f})" for f, bit in _EXACT_BITS.items()
    )

    def compute_group_sizes(df: DataFrame, prefix: str) -> DataFrame:
        return (
            df.filter("birthdate IS NOT NULL")
            .selectExpr(
                "*", f"{known_mask_sql} AS {prefix}_known", f"{subsets_sql} AS agreeing"
            )
            .filter(f"(agreeing & ~{prefix}_known) = 0")
            .groupBy(
                *keys,
                "agreeing",
                expr(f"struct({values_sql}) AS values"),
                f"{prefix}_known",
            )
            .agg(F.sum("records").cast("decimal(19,0)").alias(f"{prefix}_size"))
        )

    return (
        compute_group_sizes(provider_df, "left")
        .join(compute_group_sizes(roster_df, "right"), [*keys, "agreeing", "values"])
        .groupBy(expr("left_known & right_known"), col("agreeing") + implied_mask)
        .agg(F.sum(col("left_size") * col("right_size")))
    )
