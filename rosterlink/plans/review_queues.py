"""Queues for manual (clerical) review of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, desc, expr, least, lit, sha2

from rosterlink.functions.names import round_score
from rosterlink.operators.joins import lookup, tiled_join, union_all
from rosterlink.operators.name_join import NameJoin
from rosterlink.operators.ranking import top_per_key
from rosterlink.plans.identities import IDENTITY_COLUMNS, Identities
from rosterlink.plans.matching import BY_BIRTHDATE, BY_LOCATION, Matcher
from rosterlink.session import materialize
from rosterlink.sources.schemas import ROW_KEY

_FUZZY_TIERS = {BY_BIRTHDATE: "birthdate", BY_LOCATION: "course_location"}


def find_ambiguous_links(enrollments: DataFrame, matcher: Matcher) -> DataFrame:
    """Find fuzzy links where another student (e.g. a twin) passed the threshold in that tier."""
    identities = Identities(enrollments)
    links = materialize(matcher.link(identities.table))
    ambiguous = []
    for match_type, blocking_key in _FUZZY_TIERS.items():
        tier_links = links.filter(col("match_type") == match_type)
        runners_up = _find_runners_up(
            matcher.names_by(blocking_key), tier_links, matcher.threshold
        )
        ambiguous.append(
            lookup(tier_links, runners_up, [blocking_key, "name_key"], "inner")
        )
    queue = union_all(ambiguous).withColumn(
        "margin", col("raw_score") - col("runner_up")
    )
    return identities.to_row_keys(
        queue, "match_type", "id", "runner_up_id", "passing", "margin"
    )


def _find_runners_up(
    name_join: NameJoin, probes: DataFrame, threshold: int
) -> DataFrame:
    keys = [*name_join.block, "name_key"]
    similar_names = materialize(name_join.similar(probes, threshold))
    counts = similar_names.groupBy(*keys).agg(F.sum("namesakes").alias("passing"))
    runners_up = name_join.closest_people(similar_names, 2).filter("position = 2")
    return runners_up.selectExpr(
        *keys, "id AS runner_up_id", "raw_score runner_up"
    ).join(counts, keys)


def find_near_misses(
    enrollments: DataFrame, matcher: Matcher, min_score: int = 60, top_n: int = 3
) -> DataFrame:
    """Return the top-scoring students sharing a birthdate or location with each unmatched row."""
    identities = Identities(enrollments)
    unmatched = _get_unmatched_identities(identities, matcher)
    tier_candidates = []
    for blocking_key in _FUZZY_TIERS.values():
        name_join = matcher.names_by(blocking_key)
        closest = name_join.closest_people(
            name_join.similar(unmatched, min_score - 1, top_n), top_n
        )
        shortlist = closest.select(
            blocking_key, "name_key", "id", "raw_score", "bd", "nm"
        )
        tier_candidates.append(unmatched.join(shortlist, [blocking_key, "name_key"]))
    candidates = union_all(tier_candidates).distinct()
    order_by = [desc("raw_score"), "id"]
    details = {
        "score": round_score(),
        "same_birthdate": expr("(bd = birthdate) IS TRUE"),
        "same_location": expr("(nm = course_location) IS TRUE"),
    }
    ranked = top_per_key(
        candidates, IDENTITY_COLUMNS, order_by, top_n, "candidate_no"
    ).withColumns(details)
    return identities.to_row_keys(ranked, "candidate_no", "id", *details)


def find_roster_wide_name_matches(
    enrollments: DataFrame, matcher: Matcher
) -> DataFrame:
    """For each unmatched name, find all roster students who pass the similarity threshold.

    The whole roster is a single block, so fine signatures are always used. No matches are missed.
    """
    has_name = col("name_key") != ""
    unmatched = _get_unmatched_identities(Identities(enrollments), matcher)
    names = unmatched.select("csv_fullname", "name_key", has_name.alias("has_name"))
    students = matcher.students.select("id", "name_key", has_name.alias("has_name"))
    name_join = NameJoin(
        students,
        ["has_name"],
        max_block_pairs=0,
        min_signature_rows=0,
        fine_signatures=True,
    )
    matches = materialize(name_join.similar_people(names, matcher.threshold))
    pairs = tiled_join(matches, names.drop("has_name").distinct(), ["name_key"])
    return pairs.select("csv_fullname", "id", round_score().alias("score"))


def _get_unmatched_identities(identities: Identities, matcher: Matcher) -> DataFrame:
    links = matcher.link(identities.table)
    return materialize(links.filter("id IS NULL").select(*IDENTITY_COLUMNS, "name_key"))


def stratified_sample(matches: DataFrame, size: int = 100) -> DataFrame:
    """Deterministically sample up to `size` rows per match type, with a sampling `weight`."""
    population = materialize(matches.select(*ROW_KEY, "match_type", "id", "score"))
    hashed = population.withColumn("lot", sha2(concat_ws(":", *ROW_KEY), 256))
    weights = population.groupBy("match_type").agg(
        (count("*") / least(count("*"), lit(size))).alias("weight")
    )
    sample = top_per_key(hashed, ["match_type"], ["lot"], size)
    return sample.join(weights, "match_type").select(*population.columns, "weight")


def find_field_discrepancies(matches: DataFrame) -> DataFrame:
    """Find fields of linked rows that are missing or differ from the district's values."""
    comparisons = """
        stack(3, 'birthdate', string(birthdate), string(bd),
                 'school_id', string(school_id), string(id),
                 'grade', string(csv_gr), string(db_gr))
        AS (field, provider_value, district_value)"""
    return (
        matches.selectExpr(*ROW_KEY, "id", comparisons)
        .filter("district_value IS NOT NULL AND NOT provider_value <=> district_value")
        .select(*ROW_KEY, "field", "id", "provider_value", "district_value")
    )
