"""Gaps-and-islands operators: merge overlapping date ranges and collapse runs of equal values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
)

from rosterlink.operators.joins import lookup
from rosterlink.operators.ranking import with_range_slices
from rosterlink.session import materialize

# Sentinel for an open-ended range: a day number greater than that of any date.
_OPEN_END_DAY = 2**31


def merge_day_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent `start_day` to `end_day` ranges for each key.

    Both bounds are inclusive, and a null end is open-ended. `records` counts the merged ranges.
    Ranges with the same start day are pre-aggregated, so even a hot key has at most one row per
    calendar day in its window partition.
    """
    last_day = coalesce(unix_date("end_day"), lit(_OPEN_END_DAY))
    daily = ranges.groupBy(*keys, "start_day").agg(
        F.max(last_day).alias("last_day"), count("*").alias("records")
    )
    window = Window.partitionBy(*keys).orderBy("start_day")
    prev_max_end = F.max("last_day").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    end = when(F.max("last_day") < _OPEN_END_DAY, F.max("last_day").cast("int"))
    return (
        daily.withColumn("after_gap", unix_date("start_day") > prev_max_end + 1)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("start_day").alias("start_day"),
            date_from_unix_date(end).alias("end_day"),
            F.sum("records").alias("records"),
        )
        .drop("run")
    )


def build_value_versions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return one version per run of a key's consecutive rows, in `order`, with equal `value_cols`.

    Each version has a `version_no`, a `records` count, and `valid_from` and `valid_to` values taken
    from the first column of `order`. `valid_to` is null for the latest version.

    A key may have too many rows to sort in one task, so runs are detected within range partitions
    (slices), then merged across them by a window over only one row per key and slice.
    """
    sliced = with_range_slices(
        df.select(*keys, *order, struct(*value_cols).alias("value")), [*keys, *order]
    )
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order)
    runs = materialize(
        sliced.withColumn(
            "changed", ~col("value").eqNullSafe(lag("value").over(slice_window))
        )
        .withColumn("run", count_if("changed").over(slice_window))
        .groupBy(*keys, "slice", "run", "value")
        .agg(F.min(order[0]).alias("valid_from"), count("*").alias("records"))
    )
    numbered = lookup(
        runs, _compute_version_offsets(runs, keys), [*keys, "slice"]
    ).withColumn("version_no", (col("run") + col("offset")).cast("int"))
    versions = numbered.groupBy(*keys, "version_no", "value").agg(
        F.min("valid_from").alias("valid_from"), F.sum("records").alias("records")
    )
    version_ends = versions.selectExpr(
        *keys, "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return lookup(versions, version_ends, [*keys, "version_no"]).select(
        *keys, "version_no", "value.*", "valid_from", "valid_to", "records"
    )


def _compute_version_offsets(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the offset for each key and slice that converts run numbers to version numbers."""
    slices = runs.groupBy(*keys, "slice").agg(
        F.max("run").alias("runs"),
        min_by("value", "run").alias("first_value"),
        max_by("value", "run").alias("last_value"),
    )
    window = Window.partitionBy(*keys).orderBy("slice")
    continues_prev_run = col("first_value").eqNullSafe(lag("last_value").over(window))
    return (
        slices.withColumn("opened", col("runs") - continues_prev_run.cast("int"))
        .withColumn("offset", F.sum("opened").over(window) - col("runs"))
        .select(*keys, "slice", "offset")
    )
