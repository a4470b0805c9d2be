"""Tests for write-back efficiency and for enrolling rows with per-file date formats."""

import re
from datetime import date

import pytest

from rosterlink.operators.key_filters import KeyFilter
from rosterlink.queries import enrollments, programs
from rosterlink.queries.sql import load_statement
from rosterlink.sinks.append_table import BucketedTable
from rosterlink.sources.schemas import SCHEMAS
from tests.support import (
    diff_rows,
    connect_duckdb,
    enrollment_rows,
)


@pytest.fixture
def bucketed(spark, district, tmp_path):
    table = BucketedTable(
        spark, f"pgm_{tmp_path.name}", SCHEMAS["pgm"], "pid", buckets=4
    )
    table.create(district.table("pgm"), f"{tmp_path}/pgm")
    return table


def links(spark, count):
    columns = (
        "'a' source_file",
        "id row_no",
        "id",
        "false bad_start",
        "localtimestamp() start_ts",
    )
    return spark.range(1, count + 1).selectExpr(*columns)


def count_shuffles_above_scan(plan):
    """Count the Exchange operators between the plan's only Parquet scan and its root."""
    (scan,) = re.findall(r"(?m)^.*FileScan parquet", plan)
    depth, shuffle_count = len(scan), 0
    for line in reversed(plan[: plan.index(scan) + len(scan)].splitlines()):
        operator = line.lstrip(" :+-")
        if len(line) - len(operator) < depth:
            depth = len(line) - len(operator)
            shuffle_count = shuffle_count + operator.startswith("Exchange")
    return shuffle_count


@pytest.mark.parametrize(
    "count, words, most_strangers",
    [(0, 9, 0), (50, 9, 0), (5_000, 750, 3_000), (5_000, 9, 95_000)],
)
def test_key_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, count, words, most_strangers
):
    keys_df = spark.range(-1, count).selectExpr("int(nullif(id, -1) * 20)")
    filtered_df = KeyFilter(keys_df, words=words).apply(spark.range(100_000), "id")
    assert filtered_df.filter(f"id % 20 = 0 AND id < {20 * count}").count() == count
    assert filtered_df.count() <= count + most_strangers


def test_enroll_regional_rows_equals_reference_sql_given_inferred_dates(
    spark, data_dir
):
    conn = connect_duckdb(data_dir)
    conn.register("dates", enrollments.guess_regional_dates(spark, data_dir).toArrow())
    conn.execute("""CREATE OR REPLACE VIEW enrollment_rows AS
           SELECT regional_rows.* REPLACE (
               dates.birthdate::VARCHAR AS birthdate,
               if(start_format = 'unreadable', 'unreadable', start_ts::VARCHAR) AS start_date)
           FROM regional_rows JOIN dates USING (source_file, row_no)""")
    expected = conn.sql(load_statement("enrolled_rows"))
    assert (
        diff_rows(programs.enroll_regional_rows(spark, data_dir).toArrow(), expected)
        == {}
    )
