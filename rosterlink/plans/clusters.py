"""Cluster related records: the ids, contacts or rows of one child, and households.

Records that share a value are connected to one representative instead of pairwise, so the number
of edges stays linear in the number of rows regardless of group size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    posexplode,
    regexp_replace,
    struct,
    when,
)

from rosterlink.functions.names import NAME_THRESHOLD, name_key, round_score
from rosterlink.functions.text import trim_space
from rosterlink.operators.components import with_component
from rosterlink.operators.joins import lookup, tiled_join
from rosterlink.operators.name_join import NameJoin
from rosterlink.plans.matching import Matcher
from rosterlink.plans.roster import select_best_eligible_rows
from rosterlink.session import materialize
from rosterlink.sources.schemas import ROW_KEY

# An e-mail address or phone number shared by more students than this is treated as a placeholder.
MAX_FAMILY_SIZE = 20


def find_duplicate_pairs(matcher: Matcher) -> DataFrame:
    """Return all pairs of students with the same birthdate and a name score above the threshold."""
    name_join = matcher.names_by("birthdate")
    keys = ["birthdate", "name_key"]
    students = name_join.people.filter("birthdate IS NOT NULL").selectExpr(
        *keys, "id AS id_a", "sc"
    )
    candidates = name_join.similar_people(
        name_join.people, matcher.threshold
    ).selectExpr(*keys, "raw_score", "id AS id_b", "sc AS other_sc")
    return tiled_join(
        students, materialize(candidates), keys, expr("id_a < id_b")
    ).select(
        "id_a",
        "id_b",
        round_score().alias("score"),
        expr("sc = other_sc AS same_school"),
    )


def cluster_students(matcher: Matcher) -> DataFrame:
    """Return the lowest id and size of each student's component in the `find_duplicate_pairs` graph."""
    name_join = matcher.names_by("birthdate")
    keys = ["birthdate", "name_key"]
    similar_names = materialize(name_join.similar(name_join.people, matcher.threshold))
    # Every name matches itself, and that self-match carries the lowest student id for the name.
    representatives = similar_names.filter("name_key = found_key").selectExpr(
        *keys, "id AS first_namesake"
    )
    members = name_join.people.select(*keys, "id").union(
        similar_names.select(*keys, "id")
    )
    edges = lookup(members, representatives, keys, "inner").select(
        "id", "first_namesake"
    )
    return _with_component_aggregates(
        with_component(matcher.students.select("id"), "id", edges),
        F.min("id").alias("cluster_id"),
        count("*").alias("cluster_size"),
    )


def cluster_households(
    stu: DataFrame, max_family_size: int = MAX_FAMILY_SIZE
) -> DataFrame:
    """Cluster roster students into households by shared guardian e-mail address or phone number."""
    students = materialize(
        select_best_eligible_rows(stu, "pem", "tl").drop("precedence")
    )
    normalized_details = array(
        lower(trim_space(col("pem"))), regexp_replace("tl", "[^0-9]", "")
    )
    guardian_details = students.select(
        "id", posexplode(normalized_details).alias("kind", "value")
    ).filter("value != ''")
    shared_details = (
        guardian_details.groupBy("kind", "value")
        .agg(F.min("id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders").between(2, max_family_size))
    )
    edges = lookup(guardian_details, shared_details, ["kind", "value"], "inner").select(
        "id", "first_holder"
    )
    return _with_component_aggregates(
        with_component(students.select("id"), "id", edges),
        F.min("id").alias("household_id"),
        count("*").alias("household_size"),
    )


def cluster_contacts(matches: DataFrame) -> DataFrame:
    """Assign each contact to its connected component in the graph of contact-student links."""
    links = materialize(
        matches.select("contact_id", "id").dropna(subset="contact_id").distinct()
    )
    contact_node = _node_id("contact", "contact_id")
    student_node = _node_id("student", "id")
    edges = links.filter("id IS NOT NULL").select(contact_node, student_node)
    clusters = _with_component_aggregates(
        with_component(links.withColumn("node", contact_node), "node", edges),
        F.min("contact_id").alias("cluster_contact"),
        count_distinct("contact_id").alias("contacts"),
        count_distinct("id").alias("students"),
    )
    return clusters.drop("id", "node").distinct()


def cluster_unmatched_rows(
    matches: DataFrame, threshold: int = NAME_THRESHOLD
) -> DataFrame:
    """Cluster unmatched rows that share a contact, or a birthdate and a similar name."""
    unmatched = materialize(
        matches.filter("id IS NULL").select(
            *ROW_KEY,
            "contact_id",
            "birthdate",
            name_key(col("csv_fullname")).alias("name_key"),
        )
    )
    contact_node = _node_id("contact", "contact_id")
    child_node = when(col("name_key") != "", _node_id("child", "birthdate", "name_key"))
    name_join = NameJoin(unmatched.withColumnRenamed("row_no", "id"), ["birthdate"])
    similar_names = name_join.similar(unmatched, threshold)
    edges = (
        unmatched.select(contact_node.alias("source"), child_node.alias("target"))
        .dropna()
        .union(
            similar_names.select(
                child_node, _node_id("child", "birthdate", "found_key")
            )
        )
    )
    nodes = unmatched.select(
        *ROW_KEY,
        coalesce(contact_node, child_node, _node_id("row", *ROW_KEY)).alias("node"),
    )
    clusters = _with_component_aggregates(
        with_component(nodes, "node", edges),
        F.min(struct(*ROW_KEY)).alias("lead"),
        count("*").alias("cluster_rows"),
    )
    return clusters.selectExpr(
        *ROW_KEY,
        "lead.source_file AS lead_file",
        "lead.row_no AS lead_row_no",
        "cluster_rows",
    )


def _node_id(node_type: str, *columns: str) -> Column:
    """Build a string node id prefixed with its node type; null if any column is null."""
    return concat(lit(node_type), *(concat(lit(" "), column) for column in columns))


def _with_component_aggregates(members: DataFrame, *aggregates: Column) -> DataFrame:
    """Replace each row's `component` with aggregates over that component."""
    members = materialize(members)
    component_stats = members.groupBy("component").agg(*aggregates)
    return lookup(members, component_stats, "component").drop("component")
