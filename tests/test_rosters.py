"""Tests for syncing a roster with its source tables and building it with a database collation."""

import random

import pytest
from pyspark.sql.functions import col, expr, lit

from rosterlink.functions.text import DATABASE_COLLATION
from rosterlink.plans.matching import Matcher, prefilter_roster
from rosterlink.plans.profiles import LookupTables, student_profiles
from rosterlink.plans.roster import (
    ROSTER_SOURCE_COLUMNS,
    build_clean_roster,
    get_excluded_rows,
)
from rosterlink.plans.stored_matches import StoredMatches
from rosterlink.plans.stored_roster import StoredRoster
from rosterlink.plans.synced_roster import SyncedRoster
from tests.support import to_multiset, table


def make_student_row(student_id, student_number, **overrides):
    return {
        "id": student_id,
        "sc": 1,
        "sn": student_number,
        "gr": 3,
        "del": 0,
        "sp": "",
        **overrides,
    }


def diff_rosters(version, before, after):
    """Yield the expected change log entries between two roster snapshots."""
    old, new = ({row.id: row for row in roster} for roster in (before, after))
    for student_id in old.keys() | new.keys():
        if old.get(student_id) != new.get(student_id):
            change_type = (
                "added"
                if student_id not in old
                else "changed" if student_id in new else "removed"
            )
            yield (version, student_id, change_type, *(old | new)[student_id][1:])


@pytest.fixture
def synced(spark, tmp_path):
    return SyncedRoster(spark, f"{tmp_path}/roster")


def test_roster_and_change_log_track_inserts_updates_and_deletes(
    spark, district, synced
):
    rng = random.Random(8)
    stu_rows, schools = (
        district.table(name).toArrow().to_pylist() for name in ("stu", "loc")
    )
    edited_rows = [dict(row) for row in rng.sample(stu_rows, len(stu_rows) * 2 // 3)]
    for column in sorted(set(ROSTER_SOURCE_COLUMNS) - {"sc", "sn"}):
        for row in rng.sample(edited_rows, 4):
            row[column] = rng.choice(stu_rows)[column]
    edited_schools = [{**schools[0], "nm": "New Name"}, *schools[2:]]
    snapshots = [
        (stu_rows[::2], schools),
        (stu_rows, schools),
        (edited_rows, schools),
        (edited_rows, edited_schools),
    ]

    before, expected_log = [], []
    for version, (stu, loc) in enumerate(
        [*snapshots, ([], edited_schools), snapshots[0]], 1
    ):
        stu = table(spark, "stu", stu)
        loc = table(spark, "loc", loc)
        assert synced.refresh(stu, loc) == version
        after = build_clean_roster(stu, loc).collect()
        assert to_multiset(synced.read()) == to_multiset(after)
        before, expected_log = after, [
            *expected_log,
            *diff_rosters(version, before, after),
        ]
        if version == 3:
            synced.students.compact()
    assert to_multiset(synced.changes()) == to_multiset(expected_log)


def test_refresh_skips_shuffle_when_unchanged_and_writes_only_changed_students(
    spark, district, synced, tmp_path
):
    stu = district.table("stu")
    loc = district.table("loc")
    synced.refresh(stu, loc)
    files_before = set(tmp_path.rglob("*"))
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "unchanged")
    assert SyncedRoster(spark, synced.folder).refresh(stu, loc) == 1
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert set(tmp_path.rglob("*")) == files_before

    edited_df = stu.withColumns(
        {"fn": expr("if(id = 6, 'Anna', fn)"), "tl": lit("not needed")}
    )
    assert synced.refresh(edited_df, loc) == 2
    assert spark.read.parquet(f"{synced.folder}/students/batch=2").select(
        "id"
    ).collect() == [(6,)]
    stage_counts = [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup("unchanged")
    ]
    assert stage_counts == [1]


def test_refresh_recovers_from_failure_before_change_log_write(
    spark, synced, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    stu = table(spark, "stu", [make_student_row(1, 1), make_student_row(2, 2)])
    loc = table(spark, "loc", [])
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(SyncedRoster, "_complete_log", raise_connection_error)
        synced.refresh(stu, loc)
    for _ in range(2):
        assert synced.refresh(stu.filter("id = 1"), loc, version=5) == 5
    change_log = sorted(synced.changes().select("version", "id", "change").collect())
    assert change_log == [(1, 1, "added"), (1, 2, "added"), (5, 2, "removed")]


def test_prefiltered_roster_gives_same_matches_as_full_roster(district):
    batch_df = district.rows.filter("source_file LIKE '%odd%' OR row_no = 1")
    candidates_df = prefilter_roster(district.roster, batch_df)
    assert candidates_df.count() < 0.8 * district.roster.count()
    assert to_multiset(Matcher(candidates_df).match(batch_df)) == to_multiset(
        district.matcher.match(batch_df)
    )


def test_stored_matches_apply_change_log_and_write_only_changed_links(
    spark, district, synced, tmp_path
):
    stu = district.table("stu")
    loc = district.table("loc")
    renamed_df = stu.filter("id != 1").withColumn(
        "ln", expr("if(id % 20 = 7, 'Renamed', ln)")
    )
    transferred_df = renamed_df.withColumn("sc", expr("if(id % 20 = 3, 900, sc)"))
    synced.refresh(stu, loc)
    stored_matches = StoredMatches(spark, f"{tmp_path}/matches")
    stored_matches.load(district.rows, district.matcher)
    rows_before = to_multiset(stored_matches.read().drop("attempt"))
    synced.refresh(transferred_df, loc)
    matcher = Matcher(synced.read())
    stored_matches.revise(synced.changes().filter("version = 2"), matcher, attempt=2)

    after_df = stored_matches.read().drop("attempt")
    assert to_multiset(after_df) == to_multiset(
        matcher.match(district.rows).select(after_df.columns)
    )
    written_count = spark.read.parquet(f"{tmp_path}/matches/batch=2").count()
    assert 0 < written_count == (to_multiset(after_df) - rows_before).total()


def test_database_collation_determines_exclusions_and_row_selection(spark, tmp_path):
    programs = ["k", "N  ", " K", "K\t", "  ", None]
    stu_rows = [
        make_student_row(n, n, sp=program) for n, program in enumerate(programs)
    ]
    stu_rows += [
        make_student_row(7, 10, tg="B", fn="upper"),
        make_student_row(7, 11, tg="a", fn="lower"),
    ]
    stu_rows += [
        make_student_row(8, 12, tg="X  ", fn="padded"),
        make_student_row(8, 13, tg="X", fn="bare"),
    ]
    stu = table(spark, "stu", stu_rows)
    loc = table(spark, "loc", [])

    def collect_first_names(roster_df):
        return dict(roster_df.select("id", "fn").collect())

    assert collect_first_names(build_clean_roster(stu, loc)) == dict.fromkeys(
        range(5)
    ) | {7: "upper", 8: "bare"}
    expected_collated = dict.fromkeys([2, 3, 4]) | {7: "lower", 8: "padded"}
    stored = StoredRoster(spark, f"{tmp_path}/stored", DATABASE_COLLATION)
    for parity in (0, 1):
        stored.add(stu.filter(col("sn") % 2 == parity), loc)
    SyncedRoster(spark, f"{tmp_path}/synced").refresh(stu, loc)
    synced = SyncedRoster(spark, f"{tmp_path}/synced", DATABASE_COLLATION)
    synced.refresh(stu, loc)
    assert (
        collect_first_names(stored.read())
        == collect_first_names(synced.read())
        == expected_collated
    )
    excluded_df = get_excluded_rows(stu, DATABASE_COLLATION).filter(
        "reason = 'special_program'"
    )
    assert sorted(excluded_df.select("id").collect()) == [(0,), (1,)]


def test_database_collation_matches_padded_codes_without_duplicates(spark):
    codes = [("stu ", "hl", "en", "third"), ("STU", "HL", "en", "second")]
    codes += [
        ("STU", "HL", "EN ", "first"),
        ("STU", "HL", "", "blank"),
        ("STU", "HL", "01", "one"),
    ]
    cod = table(
        spark, "cod", [dict(zip(("tc", "fc", "cd", "de"), code)) for code in codes]
    )
    lookups = LookupTables(
        *(table(spark, name, []) for name in ("loc", "tch", "sup")), cod
    )
    expected = {
        "en": "first",
        "eN  ": "first",
        "   ": "blank",
        " en": None,
        "1": None,
        None: None,
    }
    stu = table(
        spark,
        "stu",
        [make_student_row(n, n, cl=code) for n, code in enumerate(expected)],
    )

    profiles_df = student_profiles(stu, lookups, DATABASE_COLLATION)
    assert profiles_df.dtypes == student_profiles(stu, lookups).dtypes
    assert to_multiset(profiles_df.select("cl", "con_lang")) == to_multiset(
        expected.items()
    )
    exact_matches_df = student_profiles(stu, lookups).select("cl", "con_lang").dropna()
    assert exact_matches_df.collect() == [("en", "second")]
