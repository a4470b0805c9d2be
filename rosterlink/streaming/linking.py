"""Streaming record linkage for enrollment rows, with downstream write-back and running metrics.

Each row is matched independently, so every micro-batch reuses the batch matching cascade. There is
no watermark, so late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from rosterlink.functions.names import NAME_THRESHOLD
from rosterlink.plans.identities import IDENTITY_COLUMNS
from rosterlink.plans.matching import Matcher, is_name_mismatch
from rosterlink.plans.prepare import prepare
from rosterlink.plans.stored_roster import StoredRoster
from rosterlink.plans.writeback import WriteBack, rejected_rows
from rosterlink.session import materialize_iteration
from rosterlink.sinks.keyed_table import KeyedTable
from rosterlink.sources.schemas import ROW_KEY
from rosterlink.streaming.runner import StreamRun

DAILY_RATE_KEY = ("received_day", "course_location")

_DAILY_COUNT_COLUMNS = ("total_rows", "matched_rows", "name_mismatches")


def start_matching_stream(
    rows_df: DataFrame, matcher: Matcher, sink_dir: str, run: StreamRun
) -> StreamingQuery:
    """Match rows against a static roster and append the results to a Parquet table."""
    return _start_idempotent_append(
        rows_df, lambda batch_df: matcher.match(prepare(batch_df)), sink_dir, run
    )


def start_latest_roster_matching_stream(
    rows_df: DataFrame,
    roster: StoredRoster,
    sink_dir: str,
    run: StreamRun,
    threshold: int = NAME_THRESHOLD,
) -> StreamingQuery:
    """Like `start_matching_stream`, but use the latest `roster_version` at the start of each batch.

    The roster is reloaded only when it has changed. Earlier results are never updated.
    """
    version, matcher = None, None

    def match_batch(batch_df: DataFrame) -> DataFrame:
        nonlocal version, matcher
        if matcher is None or version != roster.table.last_batch():
            version, students_df = roster.read_numbered()
            matcher = Matcher(students_df, threshold)
        return matcher.match(prepare(batch_df)).withColumn(
            "roster_version", lit(version)
        )

    return _start_idempotent_append(rows_df, match_batch, sink_dir, run)


def start_enrollment_stream(
    rows_df: DataFrame,
    matcher: Matcher,
    write_back: WriteBack,
    rejects_dir: str,
    run: StreamRun,
) -> StreamingQuery:
    """Enroll each batch's students, taking into account the records added by earlier batches.

    Rejected rows are appended to a Parquet table in `rejects_dir`.
    """

    def enroll_batch(batch_df: DataFrame) -> DataFrame:
        prepared_df = prepare(batch_df)
        return rejected_rows(
            write_back.link_and_enroll(prepared_df, matcher), prepared_df
        )

    return _start_idempotent_append(rows_df, enroll_batch, rejects_dir, run)


def get_daily_rate_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the match rate table keyed by `DAILY_RATE_KEY`, whose counts are summed on upsert."""
    return KeyedTable(spark, path, DAILY_RATE_KEY, _aggregate_daily_counts)


def start_daily_rate_stream(
    rows_df: DataFrame, matcher: Matcher, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Add each batch's match counts to a table from `get_daily_rate_table`, exactly once."""

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        # Matching reads its input twice, so materialize the batch to read and parse it only once.
        parsed_df = materialize_iteration(
            prepare(batch_df).select(*ROW_KEY, *IDENTITY_COLUMNS, "received_at")
        )
        counts = (
            matcher.match(parsed_df)
            .groupBy(to_date("received_at").alias("received_day"), "course_location")
            .agg(count("*"), count("id"), count_if(is_name_mismatch(matcher.threshold)))
            .toDF(*DAILY_RATE_KEY, *_DAILY_COUNT_COLUMNS)
        )
        table.upsert(counts, batch_id)

    return run.each_batch(rows_df, upsert_counts)


def _start_idempotent_append(
    rows_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    sink_dir: str,
    run: StreamRun,
) -> StreamingQuery:
    """Write each batch to its own sink partition, which is overwritten if the batch is replayed."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        writer = (
            transform(batch_df)
            .withColumn("batch", lit(batch_id))
            .write.partitionBy("batch")
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            sink_dir
        )

    return run.each_batch(rows_df, write_batch)


def _aggregate_daily_counts(counts: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in _DAILY_COUNT_COLUMNS)
    totals_df = counts.groupBy(*DAILY_RATE_KEY).agg(*sum_exprs)
    return totals_df.withColumn("match_rate", col("matched_rows") / col("total_rows"))
