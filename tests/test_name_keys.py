"""Tests for the name keys of simple names. All names are synthetic."""

from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from rosterlink.functions.names import name_key


def test_name_key_skips_split_for_simple_two_word_names(spark, monkeypatch):
    monkeypatch.setattr(F, "split", lambda *_: array(lit("split")))
    expected_keys = {
        "Zed ABEL": "abel zed",
        "Li li": "li",
        "Ann Anna": "ann anna",
        "A B C": "split",
    }
    names_df = spark.createDataFrame([(name,) for name in expected_keys], "name STRING")
    assert (
        dict(names_df.select("name", name_key(col("name"))).collect()) == expected_keys
    )
