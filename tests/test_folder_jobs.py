"""End-to-end tests for the folder jobs in batch and streaming modes."""

import csv
from datetime import date

import pytest

from rosterlink.plans.attendance import AttendanceLoader, aggregate_monthly_attendance
from rosterlink.plans.ingest import FolderExporter, FolderLoader
from rosterlink.plans.matching import LiveMatcher
from rosterlink.session import create_local_df
from rosterlink.sinks.append_table import ParquetTable
from rosterlink.sinks.ledger import Ledger
from rosterlink.sources.csv_files import ReadOptions
from rosterlink.sources.schemas import SCHEMAS
from rosterlink.streaming.folders import start_load_stream, start_export_stream
from rosterlink.streaming.runner import StreamRun
from tests.odd_tables import HEADER
from tests.support import (
    MATCH_COLUMNS,
    assert_equals_sql,
    to_multiset,
    expected_status_rows,
    write_inbox_files,
    parse_inbox_files,
    copy_tables_with_file_records,
)


def read_exported_csv_rows(export_dir):
    (part_file,) = export_dir.glob("part-*")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_rerun_recovers_from_failure_before_ledger_write(
    loader, pgm, district, data_dir, tmp_path, monkeypatch
):
    inbox = write_inbox_files(data_dir, tmp_path / "inbox")
    files = [file for file in parse_inbox_files(data_dir) if file.for_loader]
    records_dir = copy_tables_with_file_records(files, data_dir, tmp_path / "expected")

    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Ledger, "record", raise_connection_error)
        loader.run(inbox)

    assert to_multiset(loader.run(inbox)) == to_multiset(
        expected_status_rows(files, records_dir)
    )
    rerun_statuses = dict(loader.run(inbox).select("file_path", "status").collect())
    assert rerun_statuses == {
        file.path: "failed" if file.reason else "skipped" for file in files
    }

    assert to_multiset(loader.read_status()) == to_multiset(
        expected_status_rows(files, records_dir)
    )
    assert to_multiset(loader.ledger.lines.read()) == to_multiset(
        (f.path,) for f in files if not f.reason
    )
    inserted_df = pgm.read().exceptAll(district.table("pgm")).drop("dts")
    assert_equals_sql(inserted_df, "new_program_records", records_dir)
    assert_equals_sql(
        loader.read_matches().select(MATCH_COLUMNS), "match_enrollments", records_dir
    )

    matched_rows = read_exported_csv_rows(
        tmp_path / "out/matched/export=matched_enrollment_plain.csv"
    )
    assert matched_rows[0][-5:] == HEADER.split(",")
    assert matched_rows[1][-5:] == [
        "Ann",
        "Lee",
        "3/7/2015",
        "",
        'two\r\nlines, "quoted"after',
    ]
    rejected_rows = read_exported_csv_rows(
        tmp_path / "out/rejects/export=rejected_enrollment_plain.csv"
    )
    assert [row[1:4] for row in rejected_rows] == [
        ["row_no", "reason", "Contact: First Name"],
        ["2", "no_match", " José"],
        ["3", "no_match", ""],
        ["4", "no_match", " "],
    ]


def test_missing_folder_loads_nothing(loader, tmp_path):
    assert loader.run(f"{tmp_path}/absent").isEmpty()
    assert loader.read_status().isEmpty()


@pytest.mark.parametrize("damage", ["not parquet", "wrong column"])
def test_unreadable_ledger_fails_the_run(
    spark, loader, data_dir, tmp_path, settings, damage
):
    settings({"spark.sql.files.ignoreCorruptFiles": "true"})
    ledger_dir = tmp_path / "out/ledger"
    if damage == "not parquet":
        ledger_dir.mkdir(parents=True)
        (ledger_dir / "part-0.parquet").write_text("made-up garbage")
    else:
        spark.range(1).write.parquet(str(ledger_dir))
    with pytest.raises(Exception, match="ledger"):
        loader.run(write_inbox_files(data_dir, tmp_path / "inbox"))
    assert not (tmp_path / "out/matched").exists()


def test_backfill_selects_files_by_prefix_and_overwrites_exports(
    district, data_dir, tmp_path
):
    inbox = write_inbox_files(data_dir, tmp_path / "inbox")
    exporter = FolderExporter(district.matcher, f"{tmp_path}/out")
    for _ in range(2):
        status_df = exporter.run(inbox)
    files = [
        f
        for f in parse_inbox_files(data_dir)
        if f.for_loader and f.path.startswith("enrollment_")
    ]
    assert to_multiset(status_df.select("file_path", "reason")) == to_multiset(
        (f.path, f.reason) for f in files
    )
    matches_df = exporter.read_matches()
    assert matches_df.filter("export || '.csv' != 'matched_' || source_file").isEmpty()
    records_dir = copy_tables_with_file_records(files, data_dir, tmp_path / "expected")
    assert_equals_sql(
        matches_df.select(MATCH_COLUMNS), "match_enrollments", records_dir
    )


def test_export_stream_distinguishes_backlog_from_new_files(
    district, data_dir, tmp_path
):
    inbox = tmp_path / "inbox"
    runner = StreamRun(f"{tmp_path}/progress")
    exporter = FolderExporter(district.matcher, f"{tmp_path}/out")
    inbox.mkdir()
    for name in ("enrollment_old.csv", "Enrollment old.csv"):
        (inbox / name).write_text(f"{HEADER}\nAnn,Lee,3/7/2015")
    start_export_stream(exporter, str(inbox), runner).awaitTermination()

    (inbox / "year=2025").mkdir()
    ignored_paths = (
        "enrollment_old.csv",
        "year=2025/enrollment_old.csv",
        "club_enrollment.csv",
    )
    for name in ("Enrollment new.csv", *ignored_paths):
        (inbox / name).write_text(f"{HEADER}\nAna,Lee,3/7/2015")
    write_inbox_files(
        data_dir,
        inbox,
        lambda path: path in ("enrollment_cr.csv", "enrollment_empty.csv"),
    )
    start_export_stream(exporter, str(inbox), runner).awaitTermination()

    assert to_multiset(
        exporter.read_matches().select("source_file", "id")
    ) == to_multiset(
        [("enrollment_old.csv", 1), ("Enrollment new.csv", 6), ("enrollment_cr.csv", 6)]
    )
    failed_df = (
        exporter.status.read().filter("status = 'failed'").select("file_path", "reason")
    )
    assert failed_df.collect() == [("enrollment_empty.csv", "empty")]


def test_streamed_files_are_loaded_once_and_failures_can_be_retried(
    loader, pgm, district, data_dir, tmp_path
):
    inbox = tmp_path / "inbox"
    runner = StreamRun(f"{tmp_path}/progress")
    for parity in (0, 1):
        write_inbox_files(data_dir, inbox, lambda path: len(path) % 2 == parity)
        start_load_stream(loader, str(inbox), runner).awaitTermination()

    files = [file for file in parse_inbox_files(data_dir) if file.for_loader]
    expected = list(
        expected_status_rows(
            files, copy_tables_with_file_records(files, data_dir, tmp_path / "expected")
        )
    )
    status_rows = loader.read_status().collect()
    assert to_multiset(row[:6] for row in status_rows) == to_multiset(
        row[:6] for row in expected
    )
    expected_inserts = sum(row[6] or 0 for row in expected)
    assert sum(row.inserted_rows or 0 for row in status_rows) == expected_inserts
    assert pgm.read().count() == district.table("pgm").count() + expected_inserts

    (inbox / "enrollment_cut.csv").write_text(f"{HEADER}\nNull,Tag,,10")
    retried_df = loader.run(str(inbox)).filter("status = 'processed'")
    assert retried_df.select("file_path", "inserted_rows").collect() == [
        ("enrollment_cut.csv", 1)
    ]


def test_loader_detects_charset_and_date_format_per_file(district, pgm, tmp_path):
    (tmp_path / "inbox").mkdir()
    text = f'{HEADER}\nАнна,Ёлкина,25.12.2014,," после\r\nуроков "\nAnn,Lee,7.3.15'
    contents = {
        "a": text.encode("windows-1251"),
        "b": text.encode("utf-16be"),
        "c": bytes(99),
    }
    for name, content in contents.items():
        (tmp_path / f"inbox/enrollment_{name}.csv").write_bytes(content)
    options = ReadOptions(guess_charsets=True, dates_by_file=True)
    loader = FolderLoader(district.matcher, pgm, f"{tmp_path}/out", options=options)
    loader.run(f"{tmp_path}/inbox")

    status_df = loader.status.read().orderBy("file_path").select("charset", "reason")
    assert status_df.collect() == [
        ("windows-1251", None),
        ("utf-16be", None),
        (None, "not_text"),
    ]
    records_df = loader.read_exported_records().selectExpr(
        "typed.first_name", "cells[4]", "id"
    )
    assert to_multiset(records_df) == to_multiset(
        [("Анна", " после\r\nуроков ", None), ("Ann", None, 1)] * 2
    )
    outcomes = [row.outcome for row in sorted(loader.read_outcomes().collect())]
    assert outcomes == ["no_match", "insert", "no_match", "repeat"]
    assert loader.ledger.lines.read().count() == 2


def test_ledger_trims_imported_paths_but_not_recorded_paths(spark, tmp_path):
    def make_paths_df(*paths):
        return create_local_df(spark, [(path,) for path in paths], "file_path STRING")

    ledger = Ledger(spark, f"{tmp_path}/ledger")
    ledger.record(make_paths_df(" a.csv"))
    ledger.adopt(make_paths_df(" b.csv", ""))
    processed_flags = dict(
        ledger.mark(make_paths_df(" a.csv", "a.csv", " b.csv", "b.csv")).collect()
    )
    assert processed_flags == {
        " a.csv": True,
        "a.csv": False,
        " b.csv": False,
        "b.csv": True,
    }


def test_loader_refreshes_roster_delivers_files_and_reports_missing_columns(
    spark, district, pgm, data_dir, tmp_path, caplog
):
    stu = ParquetTable(spark, f"{tmp_path}/stu", SCHEMAS["stu"])
    loc = ParquetTable(spark, f"{data_dir}/loc.parquet", SCHEMAS["loc"])
    loader = FolderLoader(
        LiveMatcher(spark, stu, loc), pgm, f"{tmp_path}/out", deliver=True
    )
    (tmp_path / "inbox").mkdir()
    first_file = "enrollment.csv"
    second_file = f"enrollment_{'é' * 118}.csv"
    for name, student_filter in ((first_file, "id != 6"), (second_file, "id = 6")):
        stu.append(district.table("stu").filter(student_filter))
        (tmp_path / "inbox" / name).write_text(f"{HEADER},ID\nN/A, x ,,6")
        loader.run(f"{tmp_path}/inbox")

    expected_links = to_multiset(
        [(f"matched_{first_file}", None), (f"matched_{second_file}", 6)]
    )
    assert to_multiset(loader.read_matches().select("export", "id")) == expected_links
    delivered_rows = loader.read_delivered().collect()
    assert to_multiset((row.export, row.id) for row in delivered_rows) == expected_links
    assert delivered_rows[0].own_cells == ["", " x ", "", "6", "", ""]
    header = (
        (tmp_path / f"out/delivered/matched_{first_file}").read_text().splitlines()[0]
    )
    assert next(csv.reader([header]))[:7] == [
        *HEADER.split(","),
        "csv_6_ID",
        "csv_fullname",
    ]
    assert to_multiset(loader.read_notices().drop("field")) == to_multiset(
        (name, effect, 1, int(name == first_file))
        for name in (first_file, second_file)
        for effect in ("no_grade", "no_location_tier", "no_start_date")
    )
    assert (
        f"{first_file} has no column for grade, course_location, start_date."
        in caplog.text
    )


def test_attendance_is_deduplicated_by_day_and_invalid_records_are_rejected(
    spark, tmp_path
):
    valid_records = (
        "c1,9/1/2025,N\nc2,2025-09-01 15:00,Y\nc1,9/2/2025,N\nc1,10/1/25,N\n"
    )
    invalid_records = (
        "c3,9/1/2025,Y\n,9/1/2025,Y\nc1,soon,Y\nc1,9/1/2025,y\nc1,9/1/2025\n"
    )
    header = "Contact ID,Session Date,Present\n"
    (tmp_path / "attendance_a.csv").write_text(header + valid_records + invalid_records)
    (tmp_path / "attendance_again.csv").write_text(
        header + valid_records, encoding="utf-16"
    )
    (tmp_path / "attendance_loose.csv").write_text(header.lower() + valid_records)
    (tmp_path / "Attendance_other.csv").write_text(header + valid_records)
    contacts = [("c1", 7), ("c2", 7), ("c3", None)]
    crosswalk_df = create_local_df(spark, contacts, "contact_id STRING, id LONG")
    loader = AttendanceLoader(spark, f"{tmp_path}/out")
    for _ in range(2):
        status_df = loader.run(str(tmp_path), crosswalk_df)

    assert to_multiset(row[2:] for row in status_df.collect()) == to_multiset(
        [(None, 9), (None, 4), ("missing_column", None)]
    )
    assert to_multiset(
        aggregate_monthly_attendance(loader.accepted.read())
    ) == to_multiset([(7, date(2025, 9, 1), 6, 2, 1), (7, date(2025, 10, 1), 2, 1, 0)])
    reasons = [row.reason for row in sorted(loader.rejected.read().collect())]
    assert reasons == [*["unknown_contact"] * 2, "bad_date", *["bad_presence"] * 2]
