"""List a drop folder and divide its large files into splits that can be read in parallel.

Spark's file sources are unsuitable here: they skip empty files and names starting with `_` or `.`,
which must also be reported, and they read a CSV file with quoted line breaks in a single task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    lag,
    lead,
    least,
    lit,
    max_by,
    nullif,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlink.session import (
    materialize_iteration,
    materialize,
    drop_size_estimate,
    get_task_count,
)
from rosterlink.sources.listing_tasks import LISTING_SCHEMA, list_shares
from rosterlink.sources.piece_tasks import (
    BINARY_ENCODING,
    BOUNDARY_SCAN_SCHEMA,
    scout_ranges,
)
from rosterlink.storage import resolve_arrow_uri

# Columns that identify a specific version of a file.
FILE_VERSION_COLUMNS = ("file_path", "byte_count", "modified_at")

# Number of tasks that list a folder. Each task holds one page of files in memory at a time.
LISTING_SHARDS = 8
FILES_PER_PAGE = 10_000

_FILE_COLUMNS = ("file_path", "uri", "fallback")


def list_folder(
    spark: SparkSession, folder: str, page_size: int = FILES_PER_PAGE
) -> DataFrame:
    """Return a materialized file manifest with `FILE_VERSION_COLUMNS` and a `uri` for tasks to open.

    Subfolders are excluded, and a missing folder is treated as empty. In `file_path`, a byte that
    is not valid UTF-8 is escaped as a backslash, an x and two hexadecimal digits.
    """
    return materialize_iteration(scan_folder(spark, folder, page_size))


def scan_folder(
    spark: SparkSession, folder: str, page_size: int = FILES_PER_PAGE
) -> DataFrame:
    """Like `list_folder`, but not materialized: every action lists the folder again."""
    shards_df = spark.range(LISTING_SHARDS, numPartitions=LISTING_SHARDS).toDF("share")
    return drop_size_estimate(
        list_folder_shards(shards_df, folder, page_size).drop("seen_at")
    )


def list_folder_shards(
    shards_df: DataFrame, folder: str, page_size: int = FILES_PER_PAGE
) -> DataFrame:
    """List the files of each shard (`share`) in a batch or stream, with the time each was seen."""
    uri = resolve_arrow_uri(shards_df.sparkSession, folder)
    list_fn = partial(list_shares, uri, LISTING_SHARDS, page_size)
    return shards_df.mapInArrow(list_fn, from_arrow_schema(LISTING_SCHEMA))


def split_into_byte_ranges(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Explode each file into `start`/`end` ranges of `split_bytes`, repartitioned across tasks."""
    start_expr = (
        f"explode(sequence(0L, greatest(byte_count - 1, 0), {split_bytes}L)) AS start"
    )
    end = least(col("start") + split_bytes, "byte_count")
    ranges_df = files_df.selectExpr("*", start_expr).withColumn("end", end)
    return ranges_df.repartition(
        get_task_count(files_df.sparkSession), "file_path", "start"
    )


def compute_file_splits(listing_df: DataFrame, split_bytes: int) -> DataFrame:
    """Return record-aligned byte ranges of about `split_bytes` that cover the listed files.

    The listing is read several times. Each file needs either an `encoding`, or a null `encoding`
    and a `fallback` to use if the file is not Unicode.
    """
    if split_bytes < 4:
        raise ValueError(
            f"A piece must be able to hold a byte-order mark: {split_bytes}"
        )
    is_large = (col("byte_count") > split_bytes) & ~col("encoding").eqNullSafe(
        BINARY_ENCODING
    )
    unsplit_df = listing_df.where(~is_large).selectExpr(
        *_FILE_COLUMNS, "0L AS start", "byte_count AS end", "encoding"
    )
    large_files_df = listing_df.where(is_large)
    if large_files_df.isEmpty():
        return unsplit_df
    return unsplit_df.unionByName(
        materialize(_split_large_files(large_files_df, split_bytes))
    )


def _split_large_files(files_df: DataFrame, split_bytes: int) -> DataFrame:
    """Find record boundaries in two passes (Ge, Li, Eilebrecht, Chandramouli and Kossmann, 2019).

    A line break ends a record unless it is inside quotes, which depends on all preceding text. The
    first pass scans the ranges in parallel and computes each one's final quote state for both
    initial states, outside and inside quotes. A window over the results, one row per range, then
    resolves each range's actual initial state.
    """
    ranges_df = split_into_byte_ranges(files_df, split_bytes)
    scan_df = ranges_df.mapInArrow(
        scout_ranges, from_arrow_schema(BOUNDARY_SCAN_SCHEMA)
    )

    ordered_window = Window.partitionBy("file_path").orderBy("line_start")
    file_window = Window.partitionBy("file_path")
    begins_in_quotes = lag("ends_in_quotes").over(ordered_window)
    start = when(begins_in_quotes, col("start_after_quotes")).otherwise(
        col("line_start")
    )
    non_utf8_encoding = F.max(nullif("encoding", lit("utf-8"))).over(file_window)
    # If a quote is never closed, everything after the range where its record starts belongs to
    # that record. The last split can therefore end there, still inside the quotes.
    has_unclosed_quote = max_by("ends_in_quotes", "line_start").over(file_window)
    starts_df = _with_quote_state(scan_df, ordered_window).select(
        "file_path",
        "line_start",
        start.alias("start"),
        coalesce(non_utf8_encoding, "encoding").alias("encoding"),
        bool_or("unreadable").over(file_window).alias("unreadable"),
        when(has_unclosed_quote, lead("line_start").over(ordered_window)).alias(
            "early_end"
        ),
    )
    # If any range was unreadable, all of the file's splits get a null end and are unreadable too.
    end = when(~col("unreadable"), coalesce("next_start", "early_end", "byte_count"))
    return (
        starts_df.where("start IS NOT NULL")
        .withColumn("next_start", lead("start").over(ordered_window))
        .where("NOT start <=> next_start")
        .join(files_df.drop("encoding"), "file_path")
        .select(*_FILE_COLUMNS, "start", end.alias("end"), "encoding")
    )


def _with_quote_state(scan_df: DataFrame, ordered_window: WindowSpec) -> DataFrame:
    """Add the `ends_in_quotes` column.

    A range either resets the quote state (its final state does not depend on its initial state) or
    propagates it, flipped if the range opens quotes. The state is therefore the parity of the
    flips since the last reset.
    """
    flips_before_reset = expr(
        "if(opens_quotes = stays_in_quotes, flips - int(opens_quotes), 0)"
    )
    flips_since_reset = col("flips") - F.max(flips_before_reset).over(ordered_window)
    flip_counts_df = scan_df.withColumn(
        "flips", count_if("opens_quotes").over(ordered_window)
    )
    return flip_counts_df.withColumn("ends_in_quotes", flips_since_reset % 2 == 1)
