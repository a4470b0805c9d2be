"""Jobs that read and append to the students' program records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlink.operators.joins import join_nullable_id
from rosterlink.plans import programs, writeback
from rosterlink.plans.prepare import prepare
from rosterlink.plans.programs import PROGRAM_CODE
from rosterlink.queries.district import District
from rosterlink.session import materialize, new_work_folder
from rosterlink.sinks.append_table import ParquetTable
from rosterlink.sources.schemas import ROW_KEY, SCHEMAS
from rosterlink.sources.tables import read_table, spread


def enroll_program(
    spark: SparkSession, data_dir: str, code: int = PROGRAM_CODE
) -> DataFrame:
    """Enroll the linked students in a working copy of `pgm`, and return the inserted records."""
    district = District(spark, data_dir)
    work_dir = new_work_folder(spark, "enrollment")
    pgm_table = _create_working_copy(district, work_dir)
    snapshot_df = pgm_table.read()
    writeback.enroll_rows(district.rows, district.matcher, pgm_table, work_dir, code)
    return pgm_table.added_since(snapshot_df)


def enroll_regional_rows(
    spark: SparkSession, data_dir: str, code: int = PROGRAM_CODE
) -> DataFrame:
    """Link and enroll rows from sites with regional date formats, in a working copy of `pgm`.

    Each returned row includes its parsed dates and outcome. Rows that resulted in an insert also
    include the new record's sequence number and start date.
    """
    district = District(spark, data_dir)
    work_dir = new_work_folder(spark, "regional-enrollment")
    pgm_table = _create_working_copy(district, work_dir)
    snapshot_df = pgm_table.read()
    regional_df = prepare(spread(district.table("regional_rows")), dates_by_file=True)
    outcomes_df = writeback.match_and_enroll(
        regional_df, district.matcher, pgm_table, work_dir, code
    ).select(
        *ROW_KEY,
        "csv_fullname",
        "birthdate",
        "start_ts",
        "match_type",
        "score",
        "id",
        "outcome",
    )
    keyed_df = outcomes_df.selectExpr("*", "if(outcome = 'insert', id, NULL) AS pid")
    inserted_df = pgm_table.added_since(snapshot_df).select("pid", "sq", "esd")
    return join_nullable_id(keyed_df, inserted_df, "pid").drop("pid")


def writeback_dry_run(
    spark: SparkSession, data_dir: str, code: int = PROGRAM_CODE
) -> DataFrame:
    """Return the write-back outcome for each enrollment row, without applying any changes."""
    district = District(spark, data_dir)
    links_df = materialize(district.matches.select(*ROW_KEY, "id", "bad_start"))
    enrolled_df = writeback.enrolled_students(district.table("pgm"), code)
    return writeback.with_outcome(links_df, enrolled_df).drop("bad_start")


def export_rejects(
    spark: SparkSession,
    data_dir: str,
    code: int = PROGRAM_CODE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a CSV of rejected rows for each source file, for the provider to correct."""
    outcomes_df = materialize(writeback_dry_run(spark, data_dir, code))
    rejects_dir = output_dir or new_work_folder(spark, "rejects")
    writeback.write_rejects(outcomes_df, District(spark, data_dir).rows, rejects_dir)
    return writeback.read_rejects(spark, rejects_dir)


def open_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List, per program, the students whose open records would block a new enrollment."""
    return programs.summarize_open_records(read_table(spark, data_dir, "pgm"))


def next_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last and next program record sequence numbers for each roster student."""
    district = District(spark, data_dir)
    return programs.get_sequence_numbers(district.roster, district.table("pgm"))


def student_program_lookup(
    spark: SparkSession, data_dir: str, student_id: int | str | None = None
) -> DataFrame:
    """Return one student's program records. Defaults to the student with the most records."""
    pgm_df = read_table(spark, data_dir, "pgm")
    if student_id is None:
        student_id = programs.find_student_with_most_records(pgm_df)
    return (
        pgm_df.limit(0)
        if student_id is None
        else programs.get_student_records(pgm_df, student_id)
    )


def program_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with duplicate sequence numbers, invalid dates or duplicate open records."""
    district = District(spark, data_dir)
    return programs.find_integrity_violations(
        district.table("pgm"), district.table("stu")
    )


def program_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the students listed by the provider with those who have an open record."""
    district = District(spark, data_dir)
    return programs.reconcile(
        district.links, district.table("pgm"), district.matcher.students
    )


def program_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping or adjacent records per student and program into continuous spells."""
    return programs.build_spells(read_table(spark, data_dir, "pgm"))


def program_monthly_census(
    spark: SparkSession,
    data_dir: str,
    first_month: date = date(2021, 8, 1),
    last_month: date = date(2026, 7, 1),
) -> DataFrame:
    """Count each program's students, entries and exits for every month in the given range."""
    return programs.compute_monthly_census(
        program_spells(spark, data_dir), first_month, last_month
    )


def _create_working_copy(district: District, work_dir: str) -> ParquetTable:
    pgm_table = ParquetTable(district.spark, f"{work_dir}/pgm", SCHEMAS["pgm"])
    pgm_table.append(district.table("pgm"))
    return pgm_table
