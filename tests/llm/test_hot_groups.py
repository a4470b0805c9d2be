"""Tests for skewed groups large enough to be salted, with no broadcast of unbounded tables."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, spark_partition_id

from rosterlink.llm import (
    corpus,
    exact_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    sanitising,
)
from rosterlink.operators.joins import HOT_KEY_ROWS, spread_lookup

HOT = HOT_KEY_ROWS + 1_000
NUM_ROWS = HOT + 1_000


@pytest.fixture(autouse=True)
def shuffled_joins(monkeypatch, settings):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def make_skewed_documents(
    spark, hot_text, other_text="'page ' || id", source="string(id % 7)"
):
    """Build documents whose first `HOT` rows have `hot_text`.

    The text and source arguments are SQL expressions over `id`.
    """
    text_expr = f"if(id < {HOT}, {hot_text}, {other_text})"
    return spark.range(NUM_ROWS).selectExpr(
        "id AS doc_id", f"{text_expr} AS text", f"{source} AS source"
    )


def test_hot_key_is_spread_across_partitions(spark):
    df = spark.range(NUM_ROWS).selectExpr("id", f"if(id < {HOT}, NULL, id) AS key")
    groups_df = df.groupBy("key").agg(count("*").alias("size"))
    for joined_df in (
        corpus.skew_join_groups(df, groups_df, ["key"], "size", ["id"]),
        spread_lookup(df, groups_df, "key", ["id"]),
    ):
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == NUM_ROWS
        assert max(partition_sizes) < 0.6 * HOT


def test_exact_dedup_keeps_one_row_of_hot_group(spark):
    deduped_df = exact_dedup.drop_duplicate_texts(
        make_skewed_documents(spark, "if(id % 2 = 0, 'Same text', 'same TEXT')")
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == list(
        range(HOT - 1, NUM_ROWS)
    )


def test_near_dedup_keeps_one_row_of_hot_cluster(spark):
    prefix = " ".join(f"word{n}" for n in range(24))
    deduped_df = jaccard_join.drop_near_duplicates(
        make_skewed_documents(spark, f"'{prefix} ' || id")
    )
    assert sorted(row.doc_id for row in deduped_df.collect()) == [
        0,
        *range(HOT, NUM_ROWS),
    ]


@pytest.mark.parametrize("listed", [0, line_dedup.MAX_INLINED_LINES])
def test_hot_lines_are_removed_by_distinct_site_count(spark, listed):
    text_expr = "concat_ws('\\n', 'seven', if(id % 7 < 5, 'five', ''), if(id % 7 < 4, 'four', ''))"
    cleaned_df = line_dedup.remove_boilerplate(
        make_skewed_documents(spark, text_expr), listed_lines=listed
    )
    removed_by_id = {row.doc_id: row.removed_lines for row in cleaned_df.collect()}
    assert removed_by_id == {
        n: [] if n >= HOT else [0, 1] if n % 7 < 5 else [0] for n in range(NUM_ROWS)
    }


def test_hot_source_meets_mix_target(spark):
    docs = make_skewed_documents(
        spark, "'two words'", source=f"if(id < {HOT}, NULL, 'small')"
    )
    plan = mixing.plan_mix(docs, mixing.cyclic_weights([1]))
    source_totals_df = (
        mixing.summarize_mix_plan(plan)
        .groupBy("source", "target")
        .agg(count("*"), F.sum("taken"))
    )
    hot_target = 2 * NUM_ROWS - 6_000
    assert set(source_totals_df.collect()) == {
        ("small", 6_000, 1_000, 6_000),
        (None, hot_target, HOT, hot_target),
    }


def test_hot_entity_and_identifying_term_are_redacted_in_all_rows(spark):
    # The email address and name are fictitious.
    docs = make_skewed_documents(spark, "'page n' || id || ' Quillon help@example.org'")
    counts_df = sanitising.sanitise(docs).agg(
        count("*"),
        count_if(col("text").endswith("[EMAIL]")),
        count_if(col("text").rlike("Quillon|example")),
    )
    assert counts_df.first() == (NUM_ROWS, HOT, 0)
