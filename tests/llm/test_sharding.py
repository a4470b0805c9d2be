"""Tests for the shard lookup table and row-to-shard assignment."""

from collections import Counter

import pytest

from rosterlink.llm import queries
from rosterlink.llm.sharding import ShardTable, assign_shards, moved_slots, write_shards
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    collect_document_rows,
    plan_uses_python,
)
from tests.support import to_multiset, get_physical_plan, get_sample_dir


def test_slot_counts_match_weights_within_one_slot():
    assert set(Counter(ShardTable(100).owners).values()) == {655, 656}
    assert Counter(ShardTable({"a": 1, "b": 3}, 101).owners) == {0: 25, 1: 76}


def test_adding_shard_rebalances_with_few_extra_moves(spark):
    moved = moved_slots(spark, ShardTable(10, 5_003), ShardTable(11, 5_003)).collect()
    assert sum(row.new_shard == "shard-00010" for row in moved) == 454
    assert len(moved) < 454 * 1.2


@pytest.mark.parametrize(
    "shards, size", [(0, 7), (8, 7), (2, 9), ({"a": 0}, 7), (2, 2**31 - 1)]
)
def test_invalid_table_config_raises(shards, size):
    with pytest.raises(ValueError):
        ShardTable(shards, size)


def test_writes_each_row_to_shard_that_owns_its_slot(spark, tmp_path):
    rows = make_edge_case_rows()
    table = ShardTable(3, 101)
    docs = documents(spark, rows, "slot", "shard")
    write_shards(docs, table, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert to_multiset(
        collect_document_rows(written_df.drop("slot", "shard"))
    ) == to_multiset(rows)
    assert to_multiset(written_df) == to_multiset(
        assign_shards(docs.repartition(2), table)
    )
    assert all(
        row.shard == table.names[table.owners[row.slot]] for row in written_df.collect()
    )


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), ShardTable(2, 7)).collect() == []


def test_shard_assignment_avoids_shuffle_and_python_udfs(spark):
    sharded_df = queries.sharded_documents(spark, get_sample_dir("sf0.001"))
    assert not plan_uses_python(sharded_df) and "partitioning" not in get_physical_plan(
        sharded_df
    )
