"""Build the roster by deduplicating school enrollment records to one clean row per student.

`collation` controls how excluded special programs are matched and how tags are sorted. It never
changes the returned string values.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, to_date, when

from rosterlink.functions.parsing import parse_date_lenient, whole_number
from rosterlink.functions.text import (
    EXACT_COLLATION,
    collate_text,
    full_name,
    trim_space,
)
from rosterlink.operators.joins import lookup
from rosterlink.operators.ranking import first_per_key

# Grade codes and special programs whose students are never linked.
EXCLUDED_GRADES = (14, 17, 18)
EXCLUDED_SPECIAL_PROGRAMS = ("K", "N")

ROSTER_COLUMNS = (
    "id",
    "sc",
    "nm",
    "ln",
    "fn",
    "gr",
    "bd",
    "pem",
    "sem",
    "ad",
    "cy",
    "st",
    "zc",
    "fullname",
)

# Student table columns required to build the roster.
ROSTER_SOURCE_COLUMNS = (
    "id",
    "sc",
    "sn",
    "ln",
    "fn",
    "gr",
    "bd",
    "pem",
    "sem",
    "ad",
    "cy",
    "st",
    "zc",
    "del",
    "sp",
    "ld",
    "ed",
    "tg",
)


def is_eligible(collation: str = EXACT_COLLATION) -> Column:
    """Return the roster eligibility predicate. Null inputs can yield null, which drops the row."""
    return (
        (col("del") == 0)
        & ~col("gr").isin(*EXCLUDED_GRADES)
        & ~collate_text(col("sp"), collation).isin(*EXCLUDED_SPECIAL_PROGRAMS)
    )


def precedence(collation: str = EXACT_COLLATION) -> Column:
    """Return a sort key for a student's rows: active first, earliest entry, tag, school, number."""
    return struct(
        col("ld").isNotNull().alias("has_left"),
        col("ed").isNull().alias("entry_unknown"),
        "ed",
        collate_text(col("tg"), collation).alias("tg"),
        "sc",
        "sn",
    )


def select_best_eligible_rows(
    stu: DataFrame, *columns: str, collation: str = EXACT_COLLATION
) -> DataFrame:
    """Select `id`, `columns` and `precedence` from each student's top-ranked eligible row."""
    sort_key = precedence(collation).alias("precedence")
    eligible = stu.filter(is_eligible(collation)).select("id", *columns, sort_key)
    return first_per_key(eligible, ["id"], ["precedence"])


def get_school_names(loc: DataFrame) -> DataFrame:
    """Return each school code `sc` with its trimmed name `nm`."""
    return loc.select(col("cd").alias("sc"), trim_space(col("nm")).alias("nm"))


def build_ranked_roster(
    stu: DataFrame, loc: DataFrame, collation: str = EXACT_COLLATION
) -> DataFrame:
    """Build the roster, retaining `precedence` so that new rows can be ranked against it."""
    source_columns = [
        column for column in ROSTER_COLUMNS if column not in ("id", "nm", "fullname")
    ]
    return (
        select_best_eligible_rows(stu, *source_columns, collation=collation)
        .join(get_school_names(loc), "sc", "left")
        .withColumns({"bd": to_date("bd"), "fullname": full_name(col("fn"), col("ln"))})
        .select(*ROSTER_COLUMNS, "precedence")
    )


def build_clean_roster(
    stu: DataFrame, loc: DataFrame, collation: str = EXACT_COLLATION
) -> DataFrame:
    """Build the roster with one row per eligible student, including students who have left."""
    return build_ranked_roster(stu, loc, collation).drop("precedence")


def filter_entered_before(stu: DataFrame, cutoff_date: date) -> DataFrame:
    """Keep student rows whose entry date is null or before `cutoff_date`."""
    return stu.filter(col("ed").isNull() | (col("ed") < cutoff_date))


def normalize_external_roster(students: DataFrame) -> DataFrame:
    """Convert an external student list, such as a CSV extract, to the roster schema.

    Requires all roster columns except `fullname`. Numbers and birthdates may be strings. Rows
    without a valid id are dropped, and duplicate ids are resolved to the row that sorts first.
    """
    is_string_bd = dict(students.select("bd").toDF("bd").dtypes)["bd"] == "string"
    typed = students.withColumns(
        {
            **{
                column: whole_number(col(column).cast("string"))
                for column in ("id", "sc", "gr")
            },
            "bd": parse_date_lenient(col("bd")) if is_string_bd else to_date("bd"),
            "nm": trim_space(col("nm")),
            "fullname": full_name(col("fn"), col("ln")),
        }
    )
    valid_rows = typed.select(*ROSTER_COLUMNS).filter(col("id").isNotNull())
    return first_per_key(valid_rows, ["id"], ROSTER_COLUMNS)


def get_excluded_rows(stu: DataFrame, collation: str = EXACT_COLLATION) -> DataFrame:
    """Return student rows excluded from the roster, with the reason and the retained row's key."""
    special_program = collate_text(col("sp"), collation)
    reason = (
        when(col("del") != 0, "deleted")
        .when(col("gr").isin(*EXCLUDED_GRADES), "grade")
        .when(special_program.isin(*EXCLUDED_SPECIAL_PROGRAMS), "special_program")
        .when(is_eligible(collation).isNull(), "null_value")
        .otherwise("superseded")
    )
    best_rows = select_best_eligible_rows(stu, collation=collation)
    retained_keys = best_rows.selectExpr(
        "id", "precedence.sc AS kept_sc", "precedence.sn AS kept_sn"
    )
    joined = lookup(
        stu.select("sc", "sn", "id", reason.alias("reason")), retained_keys, "id"
    )
    return joined.filter("NOT (sc <=> kept_sc AND sn <=> kept_sn)")
