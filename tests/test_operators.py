"""Tests for the generic operators against brute-force references and under data skew."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count, desc, expr, spark_partition_id

from rosterlink.operators import assignment
from rosterlink.operators.assignment import assign_one_to_one
from rosterlink.operators.components import with_component
from rosterlink.operators.joins import (
    join_nullable_id,
    lookup,
    salted_lookup,
    tiled_join,
)
from rosterlink.operators.ranking import first_per_key, top_per_key, with_row_number
from rosterlink.operators.runs import build_value_versions
from tests import brute_force
from tests.support import to_multiset, get_physical_plan

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "13",
}


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(3)
    nodes = range(700)
    edges = [(n, n + 1) for n in range(200)] + [(300, leaf) for leaf in range(201, 400)]
    edges += [(rng.randrange(400, 650), rng.randrange(400, 650)) for _ in range(150)]
    edges += [(660, 660), (661, 662), (662, 661)]
    components_df = with_component(spark.range(700), "id", spark.createDataFrame(edges))
    assert brute_force.partition(
        components_df.collect()
    ) == brute_force.connected_components(nodes, edges)


def test_connected_components_scale_to_very_long_chain(spark):
    edges_df = spark.range(50_000).selectExpr("id", "id + 1")
    components_df = with_component(spark.range(50_002), "id", edges_df)
    assert to_multiset(
        components_df.groupBy("component").count().select("count")
    ) == to_multiset([(50_001,), (1,)])


def test_connected_components_without_edges(spark):
    components_df = with_component(
        spark.range(2), "id", spark.createDataFrame([], "a LONG, b LONG")
    )
    assert to_multiset(components_df) == to_multiset([(0, 0), (1, 1)])


@pytest.mark.parametrize("lot_count", [50, 20])
def test_assignment_equals_sequential_greedy_matching(spark, lot_count):
    rng = random.Random(5)
    draws = range(3 * lot_count + 10)
    bid_keys = {(f"c{rng.randrange(60)}", rng.randrange(lot_count)) for _ in draws}
    bids = [(*bid_key, rng.choice([90.0, 95.0])) for bid_key in sorted(bid_keys)]
    items = [(item, item % lot_count) for item in range(50)]
    # Many tied bidders for one large lot must not require one iteration per bidder.
    bids += [(f"crowd{n}", -1, 100.0) for n in range(120)]
    items += [(item, -1) for item in range(100, 200)]
    pairs = [
        (bidder, item, score)
        for bidder, lot, score in bids
        for item, item_lot in items
        if item_lot == lot
    ]
    assigned_df = assign_one_to_one(
        spark.createDataFrame(bids, ["bidder", "lot", "score"]),
        spark.createDataFrame(items, ["item", "lot"]),
    )
    assert to_multiset(assigned_df) == to_multiset(
        brute_force.match_pairs_greedily(pairs)
    )


def test_assignment_resolves_ties_across_two_lots_in_one_iteration(spark, monkeypatch):
    calls = []
    original_safe_bids = assignment._safe_bids
    monkeypatch.setattr(
        assignment,
        "_safe_bids",
        lambda bids_df: calls.append(1) or original_safe_bids(bids_df),
    )
    bids = [(f"c{n}", lot, 100.0) for n in range(1_000) for lot in (0, 1)]
    items = [(item, int(item % 3 == 0)) for item in range(600)]
    pairs = [
        (bidder, item, score)
        for bidder, lot, score in bids
        for item, item_lot in items
        if item_lot == lot
    ]
    assigned_df = assign_one_to_one(
        spark.createDataFrame(bids, ["bidder", "lot", "score"]),
        spark.createDataFrame(items, ["item", "lot"]),
    )
    assert (
        to_multiset(assigned_df) == to_multiset(brute_force.match_pairs_greedily(pairs))
        and len(calls) == 1
    )


def test_hot_key_versions_are_merged_across_partitions(spark, settings):
    settings(MANY_PARTITIONS_CONF)
    rng = random.Random(9)
    values = (
        [rng.choice(["a", "a", "b", None]) for _ in range(200)]
        + ["a"] * 200
        + [None] * 90
    )
    rows = [("hot", step, value) for step, value in enumerate(values)] + [
        ("cold", 0, "a")
    ]
    expected = [("cold", 1, "a", 0, None, 1)]
    runs = [
        list(run) for _, run in groupby(enumerate(values), key=lambda item: item[1])
    ]
    for version, run in enumerate(runs, 1):
        end = run[-1][0] + 1 if version < len(runs) else None
        expected.append(("hot", version, run[0][1], run[0][0], end, len(run)))
    changes_df = spark.createDataFrame(rows, ["key", "step", "state"])
    assert to_multiset(
        build_value_versions(changes_df, ["key"], ["step"], ["state"])
    ) == to_multiset(expected)


def test_row_numbers_are_consecutive_across_partitions(spark, settings):
    settings(MANY_PARTITIONS_CONF)
    df = spark.range(500).repartition(5).withColumn("hot", col("id") >= 3)
    numbered_df = with_row_number(df, ["hot"], [desc("id")]).drop("hot")
    assert to_multiset(numbered_df) == to_multiset(
        (n, (500 if n >= 3 else 3) - n) for n in range(500)
    )


def test_tiled_join_distributes_hot_key_and_equals_plain_join(spark):
    left_df = spark.range(200).selectExpr("if(id < 190, 0, id) AS key", "id AS a")
    right_df = spark.range(195).selectExpr("if(id < 150, 0, id) AS key", "id AS b")
    join_condition = expr("abs(a - b) < 3")
    joined_df = tiled_join(left_df, right_df, ["key"], join_condition, tile_rows=20)
    assert to_multiset(joined_df) == to_multiset(
        left_df.join(right_df, "key").filter(join_condition)
    )
    assert (
        joined_df.filter("key = 0").select(spark_partition_id()).distinct().count() > 1
    )


def test_lookup_allows_aqe_skew_join(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, NULL, id % 1000) key", "xxhash64(id) x"
    )
    assert "skew=true" in get_physical_plan(
        lookup(df, df.groupBy("key").count(), "key")
    )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_distributes_hot_keys_and_equals_plain_lookup(
    spark, settings, how
):
    settings(MANY_PARTITIONS_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(900).selectExpr(
        "id", "CASE id % 9 WHEN 0 THEN id WHEN 1 THEN 1 END key"
    )
    key_counts_df = df.groupBy("key").agg(count("*").alias("records"))
    lookup_df = key_counts_df.filter("NOT key <=> 1")
    salted_df = salted_lookup(df, lookup_df, key_counts_df, ["id"], how, hot_rows=50)
    assert to_multiset(salted_df) == to_multiset(lookup(df, lookup_df, "key", how))
    assert max_partition_fraction(salted_df) < 0.3


def test_join_nullable_id_keeps_null_keys_without_skew(spark, settings):
    settings(MANY_PARTITIONS_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(300).selectExpr("id AS n", "if(id < 9, id, NULL) AS id")
    lookup_df = spark.range(5).selectExpr("id", "-id AS value")
    joined_df = join_nullable_id(df, lookup_df, "id")
    assert to_multiset(joined_df) == to_multiset(
        df.join(lookup_df, "id", "left").select(joined_df.columns)
    )
    assert max_partition_fraction(joined_df) < 0.3


def test_ranking_reduces_rows_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    assert "partial_min_by" in get_physical_plan(first_per_key(df, ["key"], ["id"]))
    assert "3, Partial" in get_physical_plan(top_per_key(df, ["key"], ["id"], 3))
