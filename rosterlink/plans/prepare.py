"""Parse raw enrollment fields into typed columns and report data quality metrics."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    nullif,
    struct,
)

from rosterlink.functions.names import name_key
from rosterlink.functions.parsing import (
    BASIC_GRADES,
    EXTENDED_GRADES,
    grade_level,
    parse_date_lenient,
    lenient_timestamp,
    whole_number,
)
from rosterlink.functions.text import full_name, null_if_missing, title_case, trim_space
from rosterlink.plans.date_conventions import with_file_dates
from rosterlink.sources.schemas import LINKAGE_FIELDS

PREPARED_COLUMNS = (
    "csv_fullname",
    "birthdate",
    "school_id",
    "csv_gr",
    "course_location",
    "start_ts",
    "bad_start",
)

# Raw columns whose names collide with a prepared column are renamed with a `raw_` prefix.
RAW_COLUMN_NAMES = {
    field: f"raw_{field}" for field in LINKAGE_FIELDS if field in PREPARED_COLUMNS
}


def prepare(
    df: DataFrame,
    grade_map: Mapping[str, int] = EXTENDED_GRADES,
    dates_by_file: bool = False,
) -> DataFrame:
    """Add the typed columns used for linking and write-back, preserving all input columns.

    Fields absent from `df` are added as nulls. `bad_start` distinguishes an unparseable start date
    from a missing one. With `dates_by_file`, dates are parsed using the conventions of each
    `source_file`, which requires all rows of that file and their `received_at`.
    """
    defaults = {field: lit(None).cast("string") for field in LINKAGE_FIELDS}
    df = df.withColumns(
        {name: default for name, default in defaults.items() if name not in df.columns}
    )
    if dates_by_file:
        df = with_file_dates(df, "_dates")
        birthdate = col("_dates.birthdate")
        start_ts = col("_dates.start_ts")
    else:
        birthdate = parse_date_lenient(_raw_column("birthdate"))
        start_ts = lenient_timestamp(_cell("start_date"))
    typed = df.withColumnsRenamed(RAW_COLUMN_NAMES).withColumns(
        {
            "csv_fullname": title_case(
                full_name(_cell("first_name"), _cell("last_name"))
            ),
            "birthdate": birthdate,
            "school_id": whole_number(_raw_column("school_id")),
            "csv_gr": grade_level(_cell("grade"), grade_map),
            "course_location": nullif(trim_space(_cell("course_location")), lit("nan")),
            "start_ts": start_ts,
            "bad_start": _cell("start_date").isNotNull() & start_ts.isNull(),
        }
    )
    return typed.drop("_dates") if dates_by_file else typed


def raw_cell(field: str) -> Column:
    """Return a prepared row's raw field under its original name, with missing markers as null."""
    return _cell(field).alias(field)


def _raw_column(field: str) -> Column:
    return col(RAW_COLUMN_NAMES.get(field, field))


def _cell(field: str) -> Column:
    return null_if_missing(_raw_column(field))


def summarize_cell_quality(prepared: DataFrame) -> DataFrame:
    """Count missing, invalid and valid cells per file and field."""
    parsed_columns = {"grade": "csv_gr", "start_date": "start_ts"}

    def is_valid(field: str) -> Column:
        if field in ("first_name", "last_name"):
            return name_key(_cell(field)) != ""
        return col(parsed_columns.get(field, field)).isNotNull()

    def count_cells(field: str) -> Column:
        non_null_count = count(_cell(field))
        valid_count = count_if(is_valid(field))
        return struct(
            lit(field).alias("field"),
            (count("*") - non_null_count).alias("missing_cells"),
            (non_null_count - valid_count).alias("invalid_cells"),
            valid_count.alias("valid_cells"),
        )

    field_counts = array(*(count_cells(field) for field in LINKAGE_FIELDS))
    counts_by_file = prepared.groupBy("source_file").agg(field_counts.alias("fields"))
    return counts_by_file.select("source_file", inline("fields"))


def summarize_grade_codes(enrollments: DataFrame) -> DataFrame:
    """Count records and files per raw grade code, and show its basic and extended grade levels."""
    return (
        enrollments.filter(_cell("grade").isNotNull())
        .groupBy("grade")
        .agg(count("*").alias("records"), count_distinct("source_file").alias("files"))
        .select(
            "grade",
            grade_level(col("grade"), BASIC_GRADES).alias("basic_gr"),
            grade_level(col("grade"), EXTENDED_GRADES).alias("extended_gr"),
            "records",
            "files",
        )
    )
