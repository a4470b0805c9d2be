"""Tests for tiered matching and write-back on a worked example. All people are fictional."""

from datetime import datetime

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from rosterlink.operators.joins import HOT_KEY_ROWS
from rosterlink.plans.matching import (
    BY_BIRTHDATE,
    BY_LOCATION,
    BY_NUMBER,
    NO_MATCH,
    Matcher,
)
from rosterlink.plans.prepare import prepare
from rosterlink.plans.roster import ROSTER_COLUMNS, normalize_external_roster
from rosterlink.plans.stored_matches import StoredMatches
from rosterlink.queries import linking, programs
from rosterlink.session import materialize
from rosterlink.sinks.append_table import ParquetTable
from rosterlink.sources.schemas import SCHEMAS
from tests import brute_force
from tests.support import to_multiset, enrollment_rows, get_physical_plan, table

STUDENTS = [
    ("1", "Maria", "Garcia-Lopez", "2015-03-07", "North"),
    ("2.0", "John", "Smith", "1/2/2014", "North"),
    ("3", "Joan", "Smith", "2014-01-02", "South"),
    ("4", "Ann", "Lee", "2016-05-09", "South"),
    ("4", "Ann", "Lee", "2016-05-09", "West"),
    ("5", "Christopher", "Martinez", "2013-11-30", "North"),
    ("6", "Liam", "O'Brien", None, "South  "),
    ("none", "Bob", "Stone", None, "South"),
]

ENROLLMENT_ROWS = [
    ("MARIA", "garcia", "3/7/2015", "2", "North", "9/2/2025"),
    ("Jon", "Smith", "1/2/2014", None, "South", "9/3/2025"),
    ("Ana", "Lee", "5/9/2016", None, None, "9/4/2025"),
    ("Christophir", "Mertinex", "11/30/2013", "5", "North", "9/5/2025"),
    ("Christophir", "Mertinex", "11/30/2013", None, "North", "9/5/2025"),
    ("liam", "obrien", "unknown", "abc", " South ", None),
    ("Liam", "Obrien", None, None, "south", "9/8/2025"),
    ("Joan", "Smith", None, "3.0", None, "someday"),
    (None, "Stone", None, "4", None, "8/1/2025"),
    ("Ann", "Lee", "5/9/2016", None, None, "someday"),
]

PROGRAM_RECORDS = [
    {"pid": 1, "cd": 194, "sq": 1, "del": 0},
    {"pid": 2, "cd": 194, "sq": 2, "del": 0, "eed": datetime(2025, 6, 1)},
    {"pid": 2, "cd": 101, "sq": 7, "del": 0},
    {"pid": 3, "cd": 194, "sq": 1, "del": 1},
]

EXPECTED_NEW_RECORDS = [
    (2, 8, datetime(2025, 9, 3)),
    (4, 1, datetime(2025, 9, 4)),
    (5, 1, datetime(2025, 9, 5)),
    (6, 1, None),
]

EXPECTED_REJECTS = [(5, "no_match"), (7, "no_match"), (10, "bad_start_date")]


@pytest.fixture(scope="module")
def roster(spark):
    students_df = spark.createDataFrame(STUDENTS, ["id", "fn", "ln", "bd", "nm"])
    null_columns = {
        c: lit(None).cast("string")
        for c in ROSTER_COLUMNS
        if c not in students_df.columns
    }
    return materialize(normalize_external_roster(students_df.withColumns(null_columns)))


@pytest.fixture(scope="module")
def rows(spark):
    fields = "first_name last_name birthdate school_id course_location start_date"
    return materialize(prepare(enrollment_rows(spark, fields, ENROLLMENT_ROWS)))


@pytest.fixture
def pgm(spark, tmp_path):
    pgm_table = ParquetTable(spark, f"{tmp_path}/pgm", SCHEMAS["pgm"])
    pgm_table.append(table(spark, "pgm", PROGRAM_RECORDS))
    return pgm_table


def collect_inserted_records(pgm_table):
    return to_multiset(
        pgm_table.read().filter("dts IS NOT NULL").select("pid", "sq", "esd")
    )


def test_first_matching_tier_takes_precedence(rows, roster):
    matches = (
        Matcher(roster).match(rows.withColumn("notes", lit("mine"))).orderBy("row_no")
    )
    format_mismatch = "Name mismatch (score: {}). CSV: '{}', DB: '{}'.".format
    assert matches.select("match_type", "id", "score", "notes").collect() == [
        (BY_BIRTHDATE, 1, 100, "Name match score: 100."),
        (BY_BIRTHDATE, 2, 95, "Name match score: 95."),
        (BY_BIRTHDATE, 4, 86, "Name match score: 86."),
        (
            BY_NUMBER,
            5,
            85,
            format_mismatch(85, "Christophir Mertinex", "Christopher Martinez"),
        ),
        (NO_MATCH, None, None, ""),
        (BY_LOCATION, 6, 87, "Name match score: 87."),
        (NO_MATCH, None, None, ""),
        (BY_NUMBER, 3, 100, ""),
        (BY_NUMBER, 4, 0, format_mismatch(0, "", "Ann Lee")),
        (BY_BIRTHDATE, 4, 100, "Name match score: 100."),
    ]
    assert len(set(matches.columns)) == len(matches.columns)
    assert {"csv_notes", "raw_birthdate", "remarks", "pem", "db_gr"} <= set(
        matches.columns
    )


@pytest.mark.parametrize(
    "number, student", [("5", 5), ("999999", None), ("NULL", None)]
)
def test_skewed_school_id_is_spread_across_partitions(
    spark, roster, settings, number, student
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    probes = spark.range(2 * HOT_KEY_ROWS).selectExpr(
        "id AS name", f"bigint({number}) AS school_id"
    )
    joined_df = Matcher(roster).by_number(probes, "id", how="left")
    partition_counts = joined_df.groupBy("id", spark_partition_id()).count().collect()
    assert {row.id for row in partition_counts} == {student}
    assert sum(row["count"] for row in partition_counts) == 2 * HOT_KEY_ROWS
    assert max(row["count"] for row in partition_counts) < HOT_KEY_ROWS


def test_match_enrollments_accepts_custom_threshold_and_roster(spark, data_dir, roster):
    matches = linking.match_enrollments(spark, data_dir, threshold=100, roster=roster)
    assert set(matches.select("match_type", "id").collect()) == {
        (BY_NUMBER, 6),
        (NO_MATCH, None),
    }


def test_retry_preserves_existing_links_and_is_idempotent(
    spark, rows, roster, tmp_path
):
    stored_matches = StoredMatches(spark, str(tmp_path))
    stored_matches.load(rows.filter("row_no <= 3"), Matcher(roster.filter("id = 3")))
    for attempt in (2, 3):
        stored_matches.retry(Matcher(roster.filter("id < 4")), attempt)
        links = stored_matches.read().select("row_no", "id", "attempt")
        assert to_multiset(links) == to_multiset(
            [(1, 1, 2), (2, 3, 1), (3, None, None)]
        )


def test_one_to_one_links_equal_greedy_matching(spark, data_dir, district):
    rows = district.rows.filter("contact_id IS NOT NULL")
    pairs = rows.join(district.roster, expr("birthdate = bd"))
    scores = {}
    for pair in pairs.collect():
        raw_score = brute_force.raw_score(pair.csv_fullname, pair.fullname)
        scores[pair.contact_id, pair.id] = max(
            raw_score, scores.get((pair.contact_id, pair.id), 0)
        )
    expected = brute_force.match_pairs_greedily(
        (*pair, s) for pair, s in scores.items() if round(s) > 85
    )
    assert to_multiset(linking.one_to_one_links(spark, data_dir)) == to_multiset(
        expected
    )


def test_student_lookup_accepts_string_id_and_pushes_down_filter(spark, data_dir):
    history = programs.student_program_lookup(spark, data_dir, "1")
    assert history.count() == 5
    assert "EqualTo(pid,1)" in get_physical_plan(history)
    assert programs.student_program_lookup(spark, data_dir, 123).isEmpty()
