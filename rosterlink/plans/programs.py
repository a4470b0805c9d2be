"""Queries and integrity checks for student program records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from rosterlink.operators.joins import union_all
from rosterlink.operators.runs import merge_day_ranges

# The code of the provider's after-school program.
PROGRAM_CODE = 194


def is_open() -> Column:
    """Return true for records with no end date, including soft-deleted ones."""
    return col("eed").isNull()


def summarize_open_records(pgm: DataFrame) -> DataFrame:
    """Summarize open records per student and program. An open record blocks a new enrollment."""
    return (
        pgm.filter(is_open() & col("cd").isNotNull())
        .groupBy("pid", "cd")
        .agg(
            count("*").alias("open_records"),
            F.min("esd").alias("first_start"),
            bool_and(col("del").eqNullSafe(1)).alias("only_deleted"),
        )
    )


def summarize_student_records(
    pgm: DataFrame, program_code: int = PROGRAM_CODE
) -> DataFrame:
    """Return total `records`, the program's `open_records` and the max sequence number per `pid`.

    Sequence numbers are shared across programs, and closed or deleted records retain theirs.
    """
    return pgm.groupBy("pid").agg(
        count("*").alias("records"),
        count_if(is_open() & (col("cd") == program_code)).alias("open_records"),
        F.max("sq").alias("last_sq"),
    )


def next_sq() -> Column:
    """Return the sequence number after `last_sq`, or 1 if the student has none."""
    return coalesce("last_sq", lit(0)) + 1


def get_sequence_numbers(students: DataFrame, pgm: DataFrame) -> DataFrame:
    """Return the last and next sequence numbers for each student `id`."""
    last_numbers = summarize_student_records(pgm).selectExpr("pid AS id", "last_sq")
    return (
        students.select("id")
        .join(last_numbers, "id", "left")
        .withColumn("next_sq", next_sq())
    )


def get_student_records(pgm: DataFrame, student_id: int | str) -> DataFrame:
    """Return all records for a student. The predicate is pushed down to Parquet or the database."""
    return pgm.filter(col("pid") == int(student_id))


def find_student_with_most_records(pgm: DataFrame) -> int | None:
    """Return the student id with the most records (lowest id on a tie), or None for empty input."""
    top_row = pgm.groupBy("pid").count().orderBy(desc("count"), "pid").first()
    return None if top_row is None else top_row.pid


def find_integrity_violations(pgm: DataFrame, stu: DataFrame) -> DataFrame:
    """Count records that violate write-back constraints, per student and violation type."""
    known_ids = stu.selectExpr("id AS pid", "true AS is_known").distinct()
    row_checks = {
        "missing_sq": col("sq").isNull(),
        "deleted_open": is_open() & (col("del") == 1),
        "ends_before_start": col("eed") < col("esd"),
    }
    row_violations = (
        pgm.groupBy("pid")
        .agg(
            count("*").alias("all"),
            *(count_if(c).alias(name) for name, c in row_checks.items()),
        )
        .join(known_ids, "pid", "left")
        .withColumn("unknown_student", when(col("is_known"), 0).otherwise(col("all")))
        .unpivot("pid", ["unknown_student", *row_checks], "problem", "records")
        .filter("records > 0")
    )

    def count_duplicates(records: DataFrame, column: str, problem: str) -> DataFrame:
        duplicates = (
            records.dropna(subset=column)
            .groupBy("pid", column)
            .count()
            .filter("count > 1")
        )
        return duplicates.groupBy("pid").agg(
            lit(problem).alias("problem"), F.sum("count").alias("records")
        )

    duplicate_sq = count_duplicates(pgm, "sq", "repeated_sq")
    duplicate_open = count_duplicates(pgm.filter(is_open()), "cd", "several_open")
    return union_all([row_violations, duplicate_sq, duplicate_open])


def reconcile(
    links: DataFrame,
    pgm: DataFrame,
    roster: DataFrame,
    program_code: int = PROGRAM_CODE,
) -> DataFrame:
    """Classify each student as enrolled according to the provider, the district, or both.

    `links` must contain the student `id` and the number of enrollment `records` for each link.
    """
    sources = [
        links.filter("id IS NOT NULL").selectExpr("id", "records AS linked"),
        pgm.filter(is_open() & (col("cd") == program_code)).selectExpr(
            "pid AS id", "true AS open"
        ),
        roster.selectExpr("id", "true AS listed"),
    ]
    state = (
        when(col("open_records") == 0, "provider_only")
        .when(col("linked_rows") == 0, "district_only")
        .otherwise("both")
    )
    return (
        union_all(sources)
        .groupBy("id")
        .agg(
            coalesce(F.sum("linked"), lit(0)).alias("linked_rows"),
            count("open").alias("open_records"),
            (count("listed") > 0).alias("on_roster"),
        )
        .filter("linked_rows > 0 OR open_records > 0")
        .select("id", state.alias("state"), "linked_rows", "open_records", "on_roster")
    )


def build_spells(pgm: DataFrame) -> DataFrame:
    """Merge non-deleted records into contiguous date ranges (spells) per student and program."""
    ranges = (
        pgm.filter("del = 0 AND cd IS NOT NULL AND esd IS NOT NULL")
        .selectExpr("pid", "cd", "date(esd) AS start_day", "date(eed) AS end_day")
        .filter("end_day IS NULL OR end_day >= start_day")
    )
    return merge_day_ranges(ranges, ["pid", "cd"])


def compute_monthly_census(
    spells: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count enrolled students, entries and exits per program and month in the given period.

    Spells are pre-aggregated by start and end month before being exploded into months. A student
    with two spells in the same month is counted only for the earlier one.
    """
    prev_end_month = lag("end_month").over(
        Window.partitionBy("pid", "cd").orderBy("start_day")
    )
    spell_counts = (
        spells.withColumns(
            {
                "start_month": trunc("start_day", "month"),
                "end_month": trunc("end_day", "month"),
            }
        )
        .withColumn("resumes", prev_end_month.eqNullSafe(col("start_month")))
        .groupBy("cd", "start_month", "end_month", "resumes")
        .count()
    )
    range_start = greatest("start_month", lit(first_month.replace(day=1)))
    range_end = least("end_month", lit(last_month.replace(day=1)))
    months = explode(sequence(range_start, range_end, expr("INTERVAL 1 MONTH")))
    return (
        spell_counts.filter(range_start <= range_end)
        .withColumn("month_start", months)
        .groupBy("cd", "month_start")
        .agg(
            expr(
                "sum(if(resumes AND month_start = start_month, 0, count)) AS students"
            ),
            expr("sum(if(month_start = start_month, count, 0)) AS entries"),
            expr("sum(if(month_start = end_month, count, 0)) AS exits"),
        )
    )
