"""Tests for routing signatures to the shards that count them."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from rosterlink.llm import sketch_buckets as buckets
from rosterlink.llm.corpus import ensure_deterministic_order, read_documents
from tests.support import get_physical_plan, get_sample_dir


def make_postings(count, num_shards, per_set=200):
    rng = np.random.default_rng(num_shards)
    tags = rng.integers(-(1 << 62), 1 << 62, count // per_set).repeat(per_set)
    return rng.integers(0, num_shards << 32, count), tags


def sort_postings(codes, tags):
    order = np.lexsort((tags, codes))
    return codes[order].tolist(), tags[order].tolist()


@pytest.mark.parametrize("shards", [3, 40, 80_000])
def test_relay_routes_all_postings_to_correct_shard(shards):
    postings = make_postings(20_000, shards)
    group_size = buckets._shards_per_group(shards, fan_out=2)
    first_hop = buckets._encode_messages(
        buckets._RELAYED, *postings, group_size, group_size - 1
    )
    second_hop = pa.concat_batches(
        buckets._relay_messages([first_hop[:1], first_hop[1:]], buffer_size=5_000)
    )
    codes, tags = buckets._decode_messages(second_hop, buckets._ORDINARY)
    assert sort_postings(codes, tags) == sort_postings(*postings)
    shard_ids = second_hop["shard"].take(
        second_hop["signatures"].value_parent_indices()
    )
    assert (shard_ids.to_numpy() == codes >> 32).all()


@pytest.mark.parametrize("shards", [40, 2_400, buckets.FAN_OUT, 80_000, 8_000_000])
def test_messages_stay_large_regardless_of_shard_count(shards):
    count = buckets.SHARD_SHINGLES
    group_size = buckets._shards_per_group(shards, buckets.FAN_OUT)
    task_messages = buckets._encode_messages(
        buckets._RELAYED, *make_postings(count, shards), group_size
    )
    relay_messages = buckets._encode_messages(
        buckets._ORDINARY, *make_postings(count, group_size, per_set=1)
    )
    for messages in (task_messages, relay_messages):
        assert count / len(messages) > 60 and messages.nbytes / count < 14.1


def test_shard_counts_are_independent_of_message_order():
    def make_batch(signatures, first_tag):
        tags = first_tag + np.arange(len(signatures))
        return buckets._encode_messages(buckets._ORDINARY, np.array(signatures), tags)

    def compute_counts(batches):
        counts = buckets._sum_blocks(
            pa.concat_tables(buckets._count_shard(batches, buffer_size=150))
        )
        return sorted(map(str, counts.to_pylist()))

    batches = [
        make_batch([7] * 40, 0),
        make_batch([7] * 40, 100),
        make_batch(range(100, 300), 200),
    ]
    assert compute_counts(batches) == compute_counts(batches[::-1]) != []


def test_sorts_only_shuffled_input(spark):
    docs = (
        read_documents(spark, get_sample_dir("sf0.001"))
        .filter("doc_id > 3")
        .select("text")
    )
    assert "Sort" not in get_physical_plan(
        ensure_deterministic_order(docs, xxhash64("text"))
    )
    shuffled_df = docs.repartition(3, "text")
    assert "Sort" in get_physical_plan(
        ensure_deterministic_order(shuffled_df, xxhash64("text"))
    )
