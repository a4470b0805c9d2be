"""Corpus readers and helpers for applying results computed on narrow rows to full documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)

from rosterlink.operators.joins import lookup, salted_lookup
from rosterlink.session import materialize_iteration

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality long, toxic long"
BENCHMARK_SCHEMA = "item_id long, text string"

# Tables with a measured size up to this threshold are broadcast; larger ones are shuffled.
MAX_BROADCAST_BYTES = 16 << 20

# Estimated hash table footprint of a row with a key and a few numeric columns.
NARROW_ROW_BYTES = 96

_MAX_ARRAY_LENGTH = 10_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `<data_dir>/documents.parquet`."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `<data_dir>/labels.parquet`, which marks some documents with 0 or 1."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `<data_dir>/benchmark.parquet`, which holds the passages used for model evaluation."""
    return spark.read.schema(BENCHMARK_SCHEMA).parquet(f"{data_dir}/benchmark.parquet")


def row_key(*extra_cols: str) -> Column:
    """Build a compact, non-null row key from `doc_id` and a hash of `text` and `extra_cols`."""
    content_hash = xxhash64(
        *(part for c in ("text", *extra_cols) for part in (col(c), isnull(c)))
    )
    return struct(
        col("doc_id").cast("long").alias("doc_id"), content_hash.alias("content")
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with a column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(rows, "fields")
    rows = rows.withColumn(temp_col, struct_col)
    field_names = rows.schema[temp_col].dataType.names
    return rows.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def get_max_partition_bytes(spark: SparkSession) -> int:
    """Return the session's `spark.sql.files.maxPartitionBytes`, the target input size per task."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def ensure_deterministic_order(rows: DataFrame, key: Column) -> DataFrame:
    """Return `rows` in an order that is stable across task retries.

    Direct file scans are already deterministic. Other inputs are sorted by `key` within partitions.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    is_relation = plan.nodeName() == "LogicalRelation"
    is_file_scan = (
        is_relation and plan.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )
    return rows if is_file_scan else rows.sortWithinPartitions(key)


def broadcast_if_small(df: DataFrame, extra_bytes: Column | None = None) -> DataFrame:
    """Add a broadcast or sort-merge join hint based on the measured size of `df`.

    `df` should be a materialized table of narrow rows; `extra_bytes` is the per-row size of its
    arrays. Broadcasting avoids shuffling the document text on the other side of the join.
    """
    return broadcast(df) if _is_broadcastable(df, extra_bytes) else df.hint("merge")


def _is_broadcastable(df: DataFrame, extra_bytes: Column | None = None) -> bool:
    row_bytes = lit(NARROW_ROW_BYTES) + (0 if extra_bytes is None else extra_bytes)
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES


def skew_join_groups(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size: str,
    salt_cols: Sequence[str],
) -> DataFrame:
    """Inner join `rows` to the materialized table `groups` on `keys`, handling skewed keys.

    `groups` is broadcast if it is small. Otherwise, groups with a high row count in the `size`
    column are salted by `salt_cols`. Either way, a large group is not shuffled to a single task.
    """
    if _is_broadcastable(groups):
        return lookup(rows, broadcast(groups), keys, "inner")
    group_sizes = groups.select(*keys, col(size).alias("records"))
    return salted_lookup(rows, groups.hint("merge"), group_sizes, salt_cols, "inner")


def join_as_struct(
    docs: DataFrame, lookup_df: DataFrame, name: str, key: Column | None = None
) -> DataFrame:
    """Left join `lookup_df` on `row_key`, adding the match as struct column `name` (null if none)."""
    join_key_col = unique_column_name(docs, "own_key")
    keyed_docs = docs.withColumn(join_key_col, row_key() if key is None else key)
    struct_df = lookup_df.select(struct("*").alias(name))
    return keyed_docs.join(
        struct_df, col(join_key_col) == col(name).row_key, "left"
    ).drop(join_key_col)


def repeat_rows(rows: DataFrame, times: Column, index_col: str) -> DataFrame:
    """Repeat each row `times` times, with a zero-based `index_col`, without building large arrays."""
    chunk_size = lit(_MAX_ARRAY_LENGTH)
    chunk_starts = when(times > 0, sequence(lit(0).cast("long"), times - 1, chunk_size))
    indices = sequence(col(index_col), least(col(index_col) + chunk_size, times) - 1)
    return rows.withColumn(index_col, explode(chunk_starts)).withColumn(
        index_col, explode(indices)
    )


def apply_copy_counts(
    docs: DataFrame, copy_counts: DataFrame, key: Column | None = None
) -> DataFrame:
    """For each `row_key` in `copy_counts`, replace its `n_rows` rows in `docs` with `copies` rows.

    Only keys whose row count changes are joined to the documents.
    """
    changes = copy_counts.select("row_key", "n_rows", "copies").filter(
        "n_rows != copies"
    )
    changes = materialize_iteration(changes)
    change_col = unique_column_name(docs, "order")
    index_col = unique_column_name(docs, "copy")
    change = col(change_col)
    joined = join_as_struct(docs, broadcast_if_small(changes), change_col, key)
    if not changes.filter("n_rows > 1 AND copies > 0").isEmpty():
        is_duplicate = coalesce(change.n_rows, lit(1)) > 1
        joined = joined.filter(~is_duplicate).union(
            joined.filter(is_duplicate).dropDuplicates([change_col])
        )
    return repeat_rows(joined, coalesce(change.copies, lit(1)), index_col).drop(
        change_col, index_col
    )
