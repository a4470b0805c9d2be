"""Tests for converting names to title case. All names are synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rosterlink.functions.text import title_case


def test_converts_only_names_not_already_in_title_case(spark, monkeypatch):
    title_cased = ["Ann Lee", "Liam O'Brien-Day", "J R Ewing"]
    miscased = ["ann Lee", "Ann LEE", "Ann McKay", "Liam O'brien", "Ann Lee\nx"]
    names_df = spark.createDataFrame(
        [(name,) for name in title_cased + miscased], "name STRING"
    )

    def apply_title_case():
        return [row[0] for row in names_df.select(title_case(F.col("name"))).collect()]

    assert apply_title_case() == [name.title() for name in title_cased + miscased]
    monkeypatch.setattr(F, "initcap", lambda col: lit("?"))
    assert [name for name in apply_title_case() if "?" not in name] == title_cased
