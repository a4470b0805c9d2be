"""Tests for input reuse when comparing links across two rosters. All students are synthetic."""

from pyspark.sql.functions import udf

from rosterlink.plans.follow_ups import find_changed_links
from rosterlink.plans.matching import BY_NUMBER, NO_MATCH, Matcher
from rosterlink.plans.prepare import prepare


def test_rows_are_prepared_once_for_both_rosters(spark):
    udf_calls = spark.sparkContext.accumulator(0)
    name_udf = udf(lambda row_no: udf_calls.add(1) or f"Quix Zzyzx{row_no}", "string")
    raw_df = spark.range(5).selectExpr(
        "'a.csv' source_file", "id row_no", "string(id) school_id"
    )
    prepared_df = prepare(raw_df).withColumn("csv_fullname", name_udf("row_no"))
    roster_df = spark.range(3).selectExpr(
        "id", "'Ann Lee' fullname", "date(NULL) bd", "'Elm' nm"
    )
    changed_df = find_changed_links(
        prepared_df, Matcher(roster_df), Matcher(roster_df.filter("id != 1"))
    )
    assert changed_df.collect() == [("a.csv", 1, BY_NUMBER, 1, NO_MATCH, None)]
    assert udf_calls.value == 5
