"""Jobs that use only the staged enrollment rows: parsing, quality profiling and delta merges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rosterlink.plans import date_conventions, enrollment_changes, estimates, prepare
from rosterlink.queries.district import MIDYEAR, District
from rosterlink.session import new_work_folder
from rosterlink.sources.schemas import ROW_KEY
from rosterlink.sources.tables import read_table, spread


def prepare_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw cells of every enrollment row into the typed values used for linking."""
    return District(spark, data_dir).rows.select(*ROW_KEY, *prepare.PREPARED_COLUMNS)


def cell_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing cells and cells that parse to null, per file and field."""
    return prepare.summarize_cell_quality(District(spark, data_dir).rows)


def grade_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the grade codes in use and whether the basic and extended mappings cover them."""
    return prepare.summarize_grade_codes(read_table(spark, data_dir, "enrollment_rows"))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the student numbers, birthdates and locations frequent enough to distort links."""
    return estimates.find_frequent_keys(District(spark, data_dir).rows)


def guess_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse birthdates and start dates, including free-form ones, using per-file conventions."""
    enrollments_df = spread(read_table(spark, data_dir, "enrollment_rows"))
    return date_conventions.parse_dates_by_file_convention(enrollments_df)


def guess_regional_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates from sites that use regional formats, such as day-first."""
    regional_df = spread(read_table(spark, data_dir, "regional_rows"))
    return date_conventions.parse_dates_by_file_convention(regional_df)


def merge_snapshot_deltas(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = MIDYEAR,
    output_dir: str | None = None,
) -> DataFrame:
    """Store a snapshot of the enrollments received before `cutoff`, then merge in later deltas."""
    enrollments_df = read_table(spark, data_dir, "enrollment_rows")
    table_dir = output_dir or new_work_folder(spark, "enrollments")
    snapshot = enrollment_changes.CurrentEnrollments(spark, table_dir)
    snapshot.merge(enrollments_df.filter(col("received_at") < cutoff))
    snapshot.merge(enrollments_df.filter(col("received_at") >= cutoff))
    return snapshot.read()


def enrollment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each enrollment's location and status, with validity intervals."""
    return enrollment_changes.build_enrollment_history(
        read_table(spark, data_dir, "enrollment_rows")
    )
