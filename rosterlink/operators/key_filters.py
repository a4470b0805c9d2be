"""Filter a large table to the keys of a batch without shuffling the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    isnotnull,
    when,
    xxhash64,
)

# Up to this many keys are pushed down as an IN predicate, which enables data skipping in databases,
# bucketed tables and Parquet.
MAX_PUSHED_KEYS = 1_000

# Sampling this multiple of the pushdown limit is usually enough to detect that it is exceeded.
_KEY_SAMPLE_FACTOR = 5

# Bloom filter size in 64-bit words. The false positive rate is 2% at 5 million keys.
BLOOM_WORDS = 750_000
_BITS_PER_KEY = 4


def as_key(column: str) -> Column:
    """Hash a column of any type to an integer key for a `KeyFilter`, preserving nulls."""
    return when(col(column).isNotNull(), xxhash64(column))


class KeyFilter:
    """An approximate membership filter on the single integer column of `keys`.

    It has no false negatives and few false positives. Null keys never match. `keys` should be
    materialized, since each use may read it again.
    """

    def __init__(
        self,
        keys: DataFrame,
        max_pushed: int = MAX_PUSHED_KEYS,
        words: int = BLOOM_WORDS,
    ):
        self._keys = keys.toDF("key").dropna()
        self._words = words
        sampled_keys = (
            self._keys.limit(_KEY_SAMPLE_FACTOR * max_pushed)
            .toArrow()["key"]
            .to_pylist()
        )
        distinct_keys = sorted(set(sampled_keys))
        if (
            len(sampled_keys) == _KEY_SAMPLE_FACTOR * max_pushed
            and len(distinct_keys) <= max_pushed
        ):
            distinct_keys = (
                self._keys.distinct().limit(max_pushed + 1).toArrow()["key"].to_pylist()
            )
        self._listed = (
            (", ".join(map(str, distinct_keys)) or "NULL")
            if len(distinct_keys) <= max_pushed
            else None
        )

    def apply(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return the rows of `df` whose `key_col` passes the filter."""
        if self._listed:
            return df.filter(f"`{key_col}` IN ({self._listed})")
        return self._joined(df, key_col, "left_semi")

    def mark(self, df: DataFrame, key_expr: Column, flag_col: str) -> DataFrame:
        """Add a boolean column `flag_col` that is true where `key_expr` passes the filter."""
        keyed_df = df.withColumn("_key", key_expr)
        if self._listed:
            return keyed_df.withColumn(
                flag_col, expr(f"_key IN ({self._listed})")
            ).drop("_key")
        is_match = isnotnull("_key") & isnotnull("_word")
        flagged_df = self._joined(keyed_df, "_key", "left").withColumn(
            flag_col, is_match
        )
        return flagged_df.drop("_key", "_word", "_bits")

    def _joined(self, df: DataFrame, key_col: str, how: str) -> DataFrame:
        # A blocked Bloom filter as a table, with at most one row per word for any number of keys.
        word_idx, bitmask = self._place("key")
        bloom_df = self._keys.groupBy(word_idx.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        word_idx, bitmask = self._place(key_col)
        all_bits_set = (word_idx == col("_word")) & (
            bitmask.bitwiseAND(col("_bits")) == bitmask
        )
        return df.join(broadcast(bloom_df), all_bits_set, how)

    def _place(self, key_col: str) -> tuple[Column, Column]:
        """Return a key's word index in the Bloom filter and its bitmask within that word."""
        hash_sql = f"xxhash64(bigint(`{key_col}`))"
        bit_exprs = (
            f"shiftleft(1L, int({hash_sql} >> {6 * n} & 63))"
            for n in range(_BITS_PER_KEY)
        )
        return expr(f"({hash_sql} >>> 32) % {self._words}"), expr(" | ".join(bit_exprs))


def filter_by_any_key(
    df: DataFrame, filters: Sequence[tuple[KeyFilter, Column]]
) -> DataFrame:
    """Return the rows where any key passes its filter, without duplicating or shuffling them."""
    flag_cols = [f"_passes{i}" for i in range(len(filters))]
    for (key_filter, key_expr), flag_col in zip(filters, flag_cols):
        df = key_filter.mark(df, key_expr, flag_col)
    return df.filter(" OR ".join(flag_cols)).drop(*flag_cols)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows that match `keys_df` on `columns` (null-safe), plus a few false positives.

    `keys_df` should be materialized.
    """
    cast_keys = (col(column).try_cast(df.schema[column].dataType) for column in columns)
    keyed_df = df.withColumn("_key", xxhash64(*columns))
    return (
        KeyFilter(keys_df.select(xxhash64(*cast_keys)))
        .apply(keyed_df, "_key")
        .drop("_key")
    )
