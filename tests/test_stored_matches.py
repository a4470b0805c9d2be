"""Tests that storing matches avoids redundant processing. All student data is synthetic."""

from pyspark.sql.functions import expr, lit, udf

from rosterlink.operators.joins import salted_lookup
from rosterlink.plans import identities
from rosterlink.plans.matching import Matcher
from rosterlink.plans.prepare import prepare
from rosterlink.plans.stored_matches import StoredMatches


def test_load_evaluates_input_rows_once(spark, district, tmp_path):
    call_count = spark.sparkContext.accumulator(0)
    name_udf = udf(lambda row_no: call_count.add(1) or f"Quix Zzyzx{row_no}", "string")
    df = prepare(spark.range(5).selectExpr("'a.csv' AS source_file", "id AS row_no"))
    stored_matches = StoredMatches(spark, f"{tmp_path}/matches")
    stored_matches.load(
        df.withColumn("csv_fullname", name_udf("row_no")), district.matcher
    )
    assert (stored_matches.read().count(), call_count.value) == (5, 5)


def test_revise_joins_only_rows_with_changed_links(spark, tmp_path, monkeypatch):
    name_expr = "if(id = 0, 'Ann Lee', 'Quix Zzyzx')"
    roster_df = spark.range(2).selectExpr(
        "id", f"{name_expr} AS fullname", "DATE'2015-01-02' AS bd", "'Central' AS nm"
    )
    df = prepare(
        spark.range(20).selectExpr("'a' source_file", "id row_no", "'1/2/15' birthdate")
    )
    df = df.withColumn("csv_fullname", expr("if(row_no < 2, 'Ann Lee', 'Quix Zzyzx')"))
    stored_matches = StoredMatches(spark, f"{tmp_path}/matches")
    lookup_row_counts = []
    stored_matches.load(df, Matcher(roster_df.filter("id = 1")))

    def spy_salted_lookup(input_df, *args):
        lookup_row_counts.append(input_df.count())
        return salted_lookup(input_df, *args)

    monkeypatch.setattr(identities, "salted_lookup", spy_salted_lookup)
    stored_matches.revise(
        roster_df.filter("id = 0").withColumn("change", lit("added")),
        Matcher(roster_df),
        2,
    )
    links = stored_matches.read().orderBy("row_no").select("id", "attempt").collect()
    assert (links, lookup_row_counts) == ([(0, 2)] * 2 + [(1, 1)] * 18, [2])
