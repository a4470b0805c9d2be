"""Sharding with Maglev consistent hashing (Eisenbud et al., "Maglev", 2016).

Each shard's name is hashed to a permutation of the slots in a prime-sized lookup table, and shards
claim their next free slot in round-robin order. Equally weighted shards are balanced to within one
slot, and adding or removing a shard reassigns few other slots. The table is independent of the data
and is broadcast, so assigning a row takes one hash and one lookup, with no shuffle or Python UDF.

Every row is assigned a shard, regardless of its text. Rows with the same key, such as duplicate
rows, go to the same shard. Rows with a null id are keyed by their text. Existing `slot` and `shard`
columns are overwritten. Empty input returns an empty result.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    posexplode,
    split,
    xxhash64,
)

TABLE_SIZE = 65_537

# Caps the size of the broadcast table. Allows about 20,000 shards with 100 slots each.
MAX_TABLE_SIZE = 1 << 21


class ShardTable:
    """Slot-to-shard lookup table. `shards` is a shard count or a mapping of shard name to weight.

    Keep `size` fixed when the shards change, since it determines the slot of every row.
    """

    def __init__(self, shards: int | Mapping[str, float], size: int = TABLE_SIZE):
        if isinstance(shards, int):
            shards = {f"shard-{index:05d}": 1 for index in range(shards)}
        if not shards or min(shards.values()) <= 0:
            raise ValueError("There must be shards, each with a positive weight.")
        if not len(shards) <= size <= MAX_TABLE_SIZE or not _is_prime(size):
            raise ValueError(
                f"The size must be a prime from {len(shards)} to {MAX_TABLE_SIZE}."
            )
        self.names, self.size = sorted(shards), size
        self.owners = _fill_slot_table(
            [(name, shards[name]) for name in self.names], size
        )

    def slots(self, spark: SparkSession) -> DataFrame:
        """Return the lookup table as a DataFrame with `slot` and `shard` columns."""
        owners = split(lit(",".join(map(str, self.owners))), ",")
        slots_df = spark.range(1, numPartitions=1).select(
            posexplode(owners).alias("slot", "owner")
        )
        return slots_df.select(
            "slot", lit(self.names)[col("owner").cast("int")].alias("shard")
        )


def assign_shards(
    docs: DataFrame, table: ShardTable, key: Column | None = None
) -> DataFrame:
    """Add `slot` and `shard` columns by hashing `key`, which defaults to the document id."""
    if key is None:
        key = coalesce(col("doc_id").cast("string"), "text")
    slot = pmod(xxhash64(key), lit(table.size)).cast("int")
    hashed_df = docs.withColumn("slot", slot).drop("shard")
    slots_df = broadcast(table.slots(docs.sparkSession))
    return hashed_df.join(slots_df, hashed_df["slot"] == slots_df["slot"], "left").drop(
        slots_df["slot"]
    )


def write_shards(
    docs: DataFrame, table: ShardTable, path: str, key: Column | None = None
) -> None:
    """Write a new Parquet table partitioned by shard. Large shards are split across tasks."""
    assign_shards(docs, table, key).hint("rebalance", "shard").write.parquet(
        path, partitionBy="shard"
    )


def moved_slots(
    spark: SparkSession, old_table: ShardTable, new_table: ShardTable
) -> DataFrame:
    """Return the slots reassigned between two shard tables, as (slot, old_shard, new_shard)."""
    if old_table.size != new_table.size:
        raise ValueError("Only tables of one size can be compared.")
    old_df = old_table.slots(spark).withColumnRenamed("shard", "old_shard")
    new_df = new_table.slots(spark).withColumnRenamed("shard", "new_shard")
    return old_df.join(new_df, "slot").filter("old_shard != new_shard")


def _fill_slot_table(shards: list[tuple[str, float]], size: int) -> list[int]:
    """Assign slots to shards by weighted round-robin and return the shard index of each slot.

    A shard's n-th turn is scheduled at virtual time n / weight. Ties are broken by name order.
    """
    owners = [-1] * size
    permutations = [_slot_permutation(name, size) for name, _ in shards]
    heap = sorted(
        (1 / weight, shard_idx, 1) for shard_idx, (_, weight) in enumerate(shards)
    )
    for _ in range(size):
        _, shard_idx, turn = heap[0]
        owners[next(slot for slot in permutations[shard_idx] if owners[slot] < 0)] = (
            shard_idx
        )
        heapq.heapreplace(
            heap, ((turn + 1) / shards[shard_idx][1], shard_idx, turn + 1)
        )
    return owners


def _slot_permutation(name: str, size: int) -> Iterator[int]:
    """Return a shard's slot permutation. Since `size` is prime, any stride visits each slot once."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return (
        position % size for position in range(offset, offset + size * stride, stride)
    )


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
