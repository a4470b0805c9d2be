"""Tests for cleaning and parsing individual cell values."""

from datetime import datetime

from pyspark.sql.functions import col

from rosterlink.functions.file_names import FileNameRule
from rosterlink.functions.parsing import (
    BASIC_GRADES,
    grade_level,
    lenient_timestamp,
    whole_number,
)
from rosterlink.functions.text import null_if_missing, title_case, trim_space
from rosterlink.plans.prepare import prepare


def assert_column_mapping(spark, column_fn, expected: dict):
    df = spark.createDataFrame([(cell,) for cell in expected], "cell STRING")
    assert dict(df.select("cell", column_fn(col("cell"))).collect()) == expected


def test_whole_number_parses_exactly_or_returns_null(spark):
    valid = {
        "-7": -7,
        "007": 7,
        "\xa07.0\t": 7,
        "7.": 7,
        "7E+2": 700,
        "1.00E+06": 10**6,
    }
    valid |= {"1200e-2": 12, "+.5e1": 5, "-0.0": 0, "0E+99999": 0, "100.010e3": 100010}
    valid |= {"9223372036854775807.0": 2**63 - 1, "-9223372036854775808": -(2**63)}
    valid |= {"0" * 50 + "1." + "0" * 50: 1}
    invalid = [
        "7.5",
        "7." + "0" * 40 + "1",
        "6." + "9" * 40,
        "1e-30",
        "9223372036854775808",
        "1E+19",
    ]
    invalid += [
        "1E+999999999",
        "1E-999999999",
        "1,000",
        "S12",
        "1 2",
        "٧",
        ".",
        "e5",
        "",
        "inf",
        None,
    ]
    assert_column_mapping(spark, whole_number, valid | dict.fromkeys(invalid))


def test_lenient_timestamp_parses_three_date_formats_with_optional_time(spark):
    valid = {
        "2015-03-07": datetime(2015, 3, 7),
        " 03/7/2015 8:05": datetime(2015, 3, 7, 8, 5),
        "3/7/68T23:59:59": datetime(2068, 3, 7, 23, 59, 59),
        "3/7/69": datetime(1969, 3, 7),
        "2/29/00": datetime(2000, 2, 29),
        "9/28/2025 2:30": datetime(2025, 9, 28, 2, 30),
        "1/1/0015": datetime(15, 1, 1),
    }
    invalid = [
        "2/29/2015",
        "13/1/2015",
        "00/00/0000",
        "2015-3-7",
        "3/7/015",
        "3/7",
        "42070",
        "today",
    ]
    invalid += [
        "3/7/2015 24:00",
        "3/7/2015 8:5",
        "3/7/2015 8:05:60",
        "3/7/2015  8:05",
        "",
        None,
    ]
    assert_column_mapping(spark, lenient_timestamp, valid | dict.fromkeys(invalid))


def test_title_case_capitalizes_after_every_non_letter(spark):
    expected = {
        "o'brien-LEE": "O'Brien-Lee",
        " ann  2nd\tx ": " Ann  2Nd\tX ",
        "ÉVA юн": "Éva Юн",
    }
    expected["İPEK ÇELİK"] = "İpek Çelik"
    assert_column_mapping(
        spark, title_case, expected | {"LEEⅢ ⅲ": "LeeⅢ ⅲ", "": "", None: None}
    )


def test_trim_space_strips_unicode_whitespace(spark):
    assert_column_mapping(
        spark,
        trim_space,
        {"\t\xa0a b\N{IDEOGRAPHIC SPACE}\n": "a b", " ": "", None: None},
    )


def test_null_if_missing_requires_exact_marker(spark):
    assert_column_mapping(
        spark, null_if_missing, {"": None, "N/A": None, " N/A": " N/A", "none": "none"}
    )


def test_grade_level_maps_codes_to_levels(spark):
    assert_column_mapping(
        spark, grade_level, {"0K": 0, "-1JK": -1, "10": 10, "11": None, "03": None}
    )
    assert_column_mapping(
        spark, lambda code: grade_level(code, BASIC_GRADES), {"00JK": -1, "10": None}
    )


def test_file_name_rules_are_increasingly_permissive(spark):
    def count_matching_rules(_):
        return sum(rule.accepts("cell").cast("int") for rule in FileNameRule)

    expected = {"enrollment_.csv": 3, "ENROLLMENT1.CSV": 2, "~enrollment_1.csv": 1}
    rejected = [
        "attendance.csv",
        "a/enrollment_1.csv",
        "enrollment_1.csv.bak",
        "enrollment.cſv",
    ]
    assert_column_mapping(
        spark, count_matching_rules, expected | dict.fromkeys(rejected, 0)
    )


def test_prepare_treats_missing_optional_columns_as_null(spark):
    df = spark.createDataFrame([("ann", "LEE")], "first_name STRING, last_name STRING")
    row = prepare(df).first()
    assert (row.csv_fullname, row.school_id, row.csv_gr) == ("Ann Lee", None, None)
    assert (row.course_location, row.start_ts, row.bad_start) == (None, None, False)
