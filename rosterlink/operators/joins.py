"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from rosterlink.session import materialize, get_task_count

# A many-to-many join is split into tiles of about this many rows per side.
TILE_ROWS = 2_000

# A key with more rows than this is hot. It gets several salts per task so that they hash evenly.
HOT_KEY_ROWS = 25_000
_SALTS_PER_TASK = 16

# Key lists up to this size are broadcast; larger ones are shuffled.
MAX_BROADCAST_KEYS = 20_000


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup_df`, which has one row, or a few, per key.

    The join is null-safe. Using `<=>` also forces a separate shuffle of `lookup_df` when it has
    just been grouped by the keys; adaptive query execution (AQE) needs that shuffle to split a hot
    key of `df` across several tasks.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined_df = df.join(
        lookup_df.withColumnsRenamed(key_aliases), expr(join_condition), how
    )
    return joined_df.drop(*key_aliases.values())


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    sizes: DataFrame,
    salt_cols: Sequence[str],
    how: str = "left",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run a `lookup` with hot keys salted. `sizes` has the join keys and their `records` counts.

    AQE detects skew from compressed bytes, and duplicate rows compress to almost nothing. The rows
    of a hot key are therefore salted explicitly by a hash of `salt_cols`, and the matching rows of
    `lookup_df` are replicated for every salt value.
    """
    keys = [column for column in sizes.columns if column != "records"]
    num_tasks_sql = f"least(records DIV {hot_rows}, {get_task_count(df.sparkSession)})"
    num_salts_sql = f"{num_tasks_sql} * {_SALTS_PER_TASK} AS _lanes"
    hot_keys = materialize_keys(
        sizes.filter(col("records") > hot_rows).selectExpr(*keys, num_salts_sql)
    )
    if hot_keys is None:
        return lookup(df, lookup_df, keys, how)
    row_salt = pmod(xxhash64(*salt_cols), coalesce("_lanes", lit(1)))
    all_salts = expr("explode(sequence(0L, coalesce(_lanes, 1) - 1))")
    df = lookup(df, hot_keys, keys).withColumn("_lane", row_salt).drop("_lanes")
    lookup_df = (
        lookup(lookup_df, hot_keys, keys).withColumn("_lane", all_salts).drop("_lanes")
    )
    return lookup(df, lookup_df, [*keys, "_lane"], how).drop("_lane")


def spread_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Count the rows per key in `df`, then run a `lookup` with hot keys salted by `salt_cols`."""
    sizes = df.groupBy(key).agg(count("*").alias("records"))
    return salted_lookup(df, lookup_df, sizes, salt_cols, how)


def join_nullable_id(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join on an often-null integer `key`, spreading null-key rows across partitions."""
    salted_key = coalesce(key, xxhash64(*df.columns))
    join_condition = (salted_key == col("_joined_id")) & col(key).isNotNull()
    return df.join(
        lookup_df.withColumnRenamed(key, "_joined_id"), join_condition, "left"
    ).drop("_joined_id")


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def materialize_keys(keys: DataFrame) -> DataFrame | None:
    """Materialize a usually small key set for joining, broadcast if it fits; None if empty."""
    collected_keys = keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if len(collected_keys) > MAX_BROADCAST_KEYS:
        return materialize(keys)
    return (
        broadcast(keys.sparkSession.createDataFrame(collected_keys))
        if len(collected_keys)
        else None
    )


def count_rows_per_key(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count `left_rows` and `right_rows` for every key on either side."""
    combined_df = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    return combined_df.groupBy(*keys).agg(
        expr("count_if(_is_left) AS left_rows"),
        expr("count_if(NOT _is_left) AS right_rows"),
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column | None = None,
    tile_rows: int = TILE_ROWS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner many-to-many join on `keys` and `condition`, with hot keys split into tiles."""
    left, right, tile_keys = partition_into_tiles(
        left, right, keys, tile_rows, sizes=sizes
    )
    joined_df = left.hint("merge").join(right, tile_keys).drop(*tile_keys[len(keys) :])
    return joined_df if condition is None else joined_df.filter(condition)


def partition_into_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int = TILE_ROWS,
    right_tile_factor: int = 1,
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Repartition both sides into tiles of up to about `tile_rows` rows; also return the tile keys.

    The cost of a key is the product of its row counts on the two sides, which AQE cannot infer from
    the byte size of either. Hot keys are therefore salted on both sides: each row is hashed to one
    row or column of a grid and replicated along it, so every pair of distinct rows lands in exactly
    one tile. A tile holds `right_tile_factor` times as many rows from the right side. Callers that
    already have `count_rows_per_key` results for the hot keys can pass them as `sizes`.
    """
    keys = list(keys)
    grid_sizes = materialize_keys(
        (count_rows_per_key(left, right, keys) if sizes is None else sizes)
        .filter(greatest("left_rows", "right_rows") > tile_rows)
        .selectExpr(
            *keys,
            f"1 + left_rows DIV {tile_rows} AS _height",
            f"1 + right_rows DIV {tile_rows * right_tile_factor} AS _width",
        )
    )
    if grid_sizes is not None:
        left = _assign_grid_tiles(
            left, grid_sizes, keys, ("_y", "_height"), ("_x", "_width")
        )
        right = _assign_grid_tiles(
            right, grid_sizes, keys, ("_x", "_width"), ("_y", "_height")
        )
        keys += ["_x", "_y"]
    num_partitions = get_task_count(left.sparkSession)
    return (
        left.repartition(num_partitions, *keys),
        right.repartition(num_partitions, *keys),
        keys,
    )


def _assign_grid_tiles(
    df: DataFrame,
    grid_sizes: DataFrame,
    keys: list[str],
    salt_axis: tuple[str, str],
    replica_axis: tuple[str, str],
) -> DataFrame:
    (salt_col, salt_count_col), (replica_col, replica_count_col) = (
        salt_axis,
        replica_axis,
    )
    return df.join(grid_sizes, keys, "left").select(
        *df.columns,
        pmod(xxhash64(*df.columns), coalesce(salt_count_col, lit(1))).alias(salt_col),
        expr(f"explode(sequence(0L, coalesce({replica_count_col}, 1) - 1))").alias(
            replica_col
        ),
    )
