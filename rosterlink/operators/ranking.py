"""Ranking and row numbering that avoid sorting a whole group or table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
)

from rosterlink.operators.joins import lookup
from rosterlink.session import materialize

Ordering = Sequence[Column | str]


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Ordering) -> DataFrame:
    """Return the row with the lowest `order` values for each key. Nulls sort first.

    Rows are partially aggregated before the shuffle, so a hot key shuffles only one row per task.
    """
    return _aggregate_one_per_key(rows, keys, min_by, order)


def last_per_key(rows: DataFrame, keys: Sequence[str], order: Ordering) -> DataFrame:
    """Return the row with the highest `order` values for each key."""
    return _aggregate_one_per_key(rows, keys, max_by, order)


def _aggregate_one_per_key(
    rows: DataFrame, keys: Sequence[str], agg_fn, order: Ordering
) -> DataFrame:
    values = expr(
        f"struct({', '.join(f'`{c}`' for c in rows.columns if c not in keys)})"
    )
    aggregated = rows.groupBy(*keys).agg(
        agg_fn(values, struct(*order)).alias("_chosen")
    )
    return aggregated.selectExpr(
        *(f"`{c}`" if c in keys else f"_chosen.`{c}`" for c in rows.columns)
    )


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Ordering,
    limit: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the first `limit` rows for each key, numbered from 1 in `position_col`.

    Spark applies the limit in every task before the shuffle, as long as `limit` does not exceed
    `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default).
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(position_col, row_number().over(window)).filter(
        col(position_col) <= limit
    )


def with_range_slices(rows: DataFrame, order: Ordering) -> DataFrame:
    """Range-partition the rows by `order` and add the partition id as `slice`.

    Range boundaries are sampled, so the result is materialized to keep them stable across retries.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("slice", spark_partition_id())
    )


def with_row_number(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: Ordering,
    position_col: str = "position",
) -> DataFrame:
    """Number the rows from 1 in `order` within each group of `group_keys`.

    A large group is numbered per range partition; only the row counts are gathered in one task.
    """
    keys = [*group_keys, "slice"]
    sliced = with_range_slices(rows, [*group_keys, *order])
    running_total = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy("slice")
    )
    offsets = (
        sliced.groupBy(keys)
        .count()
        .select(*keys, (running_total - col("count")).alias("_offset"))
    )
    local_row_number = row_number().over(Window.partitionBy(keys).orderBy(*order))
    numbered = lookup(sliced, offsets, keys).withColumn(
        position_col, col("_offset") + local_row_number
    )
    return numbered.drop("slice", "_offset")
