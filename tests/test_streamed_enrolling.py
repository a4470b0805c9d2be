"""Tests for key prefiltering in streaming enrollment. All test data is synthetic."""

from rosterlink.operators.key_filters import prefilter_by_keys
from tests.support import to_multiset


def test_prefilter_handles_null_keys_and_mixed_integer_types(spark):
    df = spark.range(10_000).selectExpr("id", "if(id % 2 = 0, 'a', NULL) AS file")
    keys_df = df.filter("id < 2000").selectExpr("int(id) AS id", "file")
    assert to_multiset(prefilter_by_keys(df, keys_df, ["file", "id"])) == to_multiset(
        keys_df
    )
