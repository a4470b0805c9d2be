"""Exact deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

The index stores each distinct text once, in Parquet buckets. A directory maps the leading bits of
a text's hash key to its bucket. An overfull bucket is split on its next bit, and the directory
doubles when a local depth exceeds the global depth. Each bucket is written by a single task, which
resolves key collisions by chaining and merges entries only if their texts are byte-identical.

Each text is normalized and hashed once, then assigned to a bucket, using built-in Spark functions.
Duplicates under hot key prefixes are merged by partial aggregation to avoid skewed bucket tasks.

Texts are duplicates if they are identical after ASCII lowercasing; null text is treated as empty.
Texts are compared in full, regardless of length. The largest `doc_id` in each group is kept, with
null ids ordered first. Identical rows all count toward `group_size` and get the same result;
`drop_duplicate_texts` keeps one of them. Empty input gives empty output. Other columns are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    length,
    lit,
    lower,
    octet_length,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlink import storage
from rosterlink.llm.corpus import row_key, apply_copy_counts, get_max_partition_bytes
from rosterlink.llm.expressions import ascii_lower
from rosterlink.llm.text_arrays import slice_by_bytes
from rosterlink.operators.joins import salted_lookup
from rosterlink.session import new_work_folder, store

# Number of leading bits of the SHA-256 digest used as the hash key.
KEY_BITS = 48

# The directory has at most 2 ** MAX_DEPTH one-byte slots. At that depth, buckets grow without splitting.
MAX_DEPTH = 22

# A key prefix is hot if its duplicates would fill more than this fraction of a bucket.
_HOT_PREFIX_FRACTION = 0.25

_ENTRY_BYTES = 256
_BUFFER_BYTES = 8 << 20
_ENTRY_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "key": pa.int64(),
        "digest": pa.binary(),
        "text": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
    }
)


class BucketDirectory:
    """Extendible hash directory that stores the bucket's local depth for each `depth`-bit key prefix."""

    def __init__(self, local_depths: Iterable[int] = (0,), key_bits: int = KEY_BITS):
        self.local_depths = np.array(local_depths, dtype=np.uint8)
        self.key_bits = key_bits
        self.depth = len(self.local_depths).bit_length() - 1

    def buckets(self) -> np.ndarray:
        """Return the bucket id of each slot. Buckets are key ranges, numbered in key order."""
        slots_per_bucket = 1 << (self.depth - self.local_depths.astype(np.int64))
        return np.cumsum(np.arange(len(slots_per_bucket)) % slots_per_bucket == 0) - 1

    def split_overfull(
        self, prefix_bytes: np.ndarray, capacity: int
    ) -> BucketDirectory:
        """Split buckets until they fit `capacity` or reach the resolution of the `prefix_bytes` histogram."""
        directory = self
        max_depth = len(prefix_bytes).bit_length() - 1
        while True:
            buckets = directory.buckets()
            depths = directory.local_depths
            bucket_sizes = np.bincount(
                buckets, prefix_bytes.reshape(len(buckets), -1).sum(axis=1)
            )
            overfull = (bucket_sizes[buckets] > capacity) & (depths < max_depth)
            if not overfull.any():
                return directory
            depths = depths + overfull
            needs_doubling = depths.max() > directory.depth
            directory = BucketDirectory(
                depths.repeat(2) if needs_doubling else depths, self.key_bits
            )


class TextIndex:
    """Reader for an index written to `path` by `build_index`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.directory = BucketDirectory(
            **json.loads(storage.read_text(spark, f"{path}/directory.json"))
        )

    def entries(self) -> DataFrame:
        """Return one row per distinct text."""
        return self.spark.read.schema(from_arrow_schema(_ENTRY_SCHEMA)).parquet(
            f"{self.path}/buckets"
        )

    def members(self) -> DataFrame:
        """Return the `row_key` and `digest` of each row in the most recently indexed batch."""
        return self.spark.read.parquet(f"{self.path}/members")

    def group_sizes(self) -> DataFrame:
        """Return the number of `records` per `digest`."""
        return self.entries().selectExpr("digest", "group_size AS records")

    def verdicts(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept and text_sha256 for each member row.

        The index build verifies that each digest identifies one entry, so no text is reread.
        """
        groups = self.entries().select("digest", "keep_id", "group_size")
        return salted_lookup(
            self.members(), groups, self.group_sizes(), ["row_key"]
        ).selectExpr(
            "row_key.doc_id",
            "keep_id",
            "group_size",
            "row_key.doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
        )


def build_index(
    docs: DataFrame,
    path: str | None = None,
    previous: TextIndex | None = None,
    bucket_bytes: int | None = None,
    key_bits: int = KEY_BITS,
) -> TextIndex:
    """Build an index of `docs`, merged with the entries of `previous`, at a new `path`.

    `path` defaults to a shared work folder and `bucket_bytes` to the session's max partition size.
    The directory file is written last as a commit marker, so any index that opens is complete.
    """
    spark = docs.sparkSession
    path = path or new_work_folder(spark, "text-index")
    hashed = _hash_documents(docs)
    sizes = store(hashed.drop("text"), f"{path}/members").select("digest", "bytes")
    entries = hashed.selectExpr(
        "digest", "text", "row_key.doc_id AS keep_id", "1L AS group_size"
    )
    directory = BucketDirectory(key_bits=key_bits)
    if previous:
        directory = previous.directory
        previous_entries = previous.entries()
        sizes = sizes.union(
            previous_entries.select("digest", octet_length("text") + _ENTRY_BYTES)
        )
        entries = entries.union(previous_entries.select(entries.columns))

    capacity = bucket_bytes or get_max_partition_bytes(spark)
    distinct_bytes, duplicate_bytes = _prefix_histograms(directory, sizes, capacity)
    directory = directory.split_overfull(distinct_bytes, capacity)
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    (
        _assign_buckets(
            entries,
            directory,
            crowded=duplicate_bytes > _HOT_PREFIX_FRACTION * capacity,
        )
        .repartitionById(int(directory.buckets()[-1]) + 1, col("bucket"))
        .sortWithinPartitions("key")
        .mapInArrow(lambda batches: _to_batches(_merge_sorted_entries(batches)), schema)
        .write.parquet(f"{path}/buckets", partitionBy="bucket", compression="zstd")
    )
    metadata = {
        "local_depths": directory.local_depths.tolist(),
        "key_bits": directory.key_bits,
    }
    storage.write_text_atomically(spark, f"{path}/directory.json", json.dumps(metadata))
    return TextIndex(spark, path)


def drop_duplicate_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` by text, keeping the row with the largest id."""
    index = build_index(docs)
    row_counts = (
        index.members().groupBy("digest", "row_key").agg(expr("count(*) n_rows"))
    )
    survivors = row_counts.groupBy("digest").agg(F.max("row_key").alias("keeper"))
    joined = salted_lookup(row_counts, survivors, index.group_sizes(), ["row_key"])
    return apply_copy_counts(
        docs, joined.withColumn("copies", expr("int(row_key = keeper)"))
    )


def _hash_documents(docs: DataFrame) -> DataFrame:
    """Materialize each row's `row_key`, normalized `text`, `digest` and estimated size in `bytes`."""
    raw_text = coalesce("text", lit(""))
    # For ASCII text, `lower` is equivalent to `translate` and much faster.
    is_ascii = octet_length(raw_text) == length(raw_text)
    text = (
        when(is_ascii, lower(raw_text)).otherwise(ascii_lower(raw_text)).cast("binary")
    )
    hashed = docs.select(row_key().alias("row_key"), text.alias("text")).selectExpr(
        "*",
        "unhex(sha2(text, 256)) AS digest",
        f"octet_length(text) + {_ENTRY_BYTES}L AS bytes",
    )
    work_dir = new_work_folder(docs.sparkSession, "hashed-texts")
    hashed.write.parquet(work_dir, compression="zstd")
    return docs.sparkSession.read.schema(hashed.schema).parquet(work_dir)


def _leading_bits(num_bits: int) -> Column:
    """Return the first `num_bits` bits of `digest` (at most 63) as an integer."""
    high, low = (
        f"bigint(conv(hex(substr(digest, {pos}, 4)), 16, 10))" for pos in (1, 5)
    )
    return expr(
        f"shiftright(shiftleft({high}, 31) | shiftright({low}, 1), {63 - num_bits})"
    )


def _prefix_histograms(
    directory: BucketDirectory, sizes: DataFrame, capacity: int
) -> list[np.ndarray]:
    """Return histograms of distinct and duplicate bytes by key prefix, with about 8 bins per bucket."""
    num_buckets = (sizes.agg(F.sum("bytes")).first()[0] or 0) // capacity
    bits = min(
        max(num_buckets.bit_length() + 3, directory.depth),
        MAX_DEPTH,
        directory.key_bits,
    )
    by_prefix = sizes.groupBy("digest", "bytes").count().groupBy(_leading_bits(bits))
    prefixes, *byte_totals = by_prefix.agg(
        F.sum("bytes"), expr("sum(bytes * (count - 1))")
    ).toArrow()
    return [
        np.bincount(prefixes.to_numpy(), totals.to_numpy(), 1 << bits)
        for totals in byte_totals
    ]


def _assign_buckets(
    entries: DataFrame, directory: BucketDirectory, crowded: np.ndarray
) -> DataFrame:
    """Assign entries to buckets, pre-aggregating duplicates under the hot prefixes flagged in `crowded`.

    The broadcast lookup table has one row per prefix, so at most 2 ** MAX_DEPTH rows.
    """
    buckets = (
        directory.buckets().repeat(len(crowded) >> directory.depth).astype(np.int32)
    )
    prefix_table = pa.table(
        {"prefix": np.arange(len(crowded)), "bucket": buckets, "crowded": crowded}
    )
    bit_lengths = {"prefix": len(crowded).bit_length() - 1, "key": directory.key_bits}
    keyed = entries.withColumns(
        {name: _leading_bits(bits) for name, bits in bit_lengths.items()}
    )
    bucketed = keyed.join(
        broadcast(entries.sparkSession.createDataFrame(prefix_table)), "prefix"
    )
    cold_entries = bucketed.where("NOT crowded").select(_ENTRY_SCHEMA.names)
    if not crowded.any():
        return cold_entries
    hot_groups = bucketed.where("crowded").groupBy("bucket", "key", "digest", "text")
    return cold_entries.union(hot_groups.agg(F.max("keep_id"), F.sum("group_size")))


@dataclass
class _IndexEntry:
    bucket: int
    key: int
    digest: bytes
    text: bytes
    keep_id: int | None
    group_size: int

    def absorb(self, keep_id: int | None, group_size: int) -> None:
        self.group_size += group_size
        if keep_id is not None and (self.keep_id is None or keep_id > self.keep_id):
            self.keep_id = keep_id


def _merge_sorted_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[_IndexEntry]:
    """Merge duplicate texts in key-sorted entries, holding one collision chain in memory at a time."""
    entries = (_IndexEntry(*row) for row in _to_rows(batches))
    for _, key_entries in groupby(entries, attrgetter("key")):
        chain: list[_IndexEntry] = []
        for entry in key_entries:
            for existing in chain:
                if existing.text == entry.text:
                    existing.absorb(entry.keep_id, entry.group_size)
                    break
                if existing.digest == entry.digest:
                    raise ValueError(
                        f"Two texts have the SHA-256 digest {entry.digest.hex()}."
                    )
            else:
                chain.append(entry)
        yield from chain


def _to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            yield from zip(*(column.to_pylist() for column in batch[row_slice].columns))


def _to_batches(entries: Iterable[_IndexEntry]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for entry in entries:
        rows.append(vars(entry))
        buffered_bytes += len(entry.text) + _ENTRY_BYTES
        if buffered_bytes > _BUFFER_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
