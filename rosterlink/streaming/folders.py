"""Watch the drop folder and run the folder jobs on files once their upload is complete.

Spark's file source is unsuitable here. It emits each path once, at whatever size it first sees,
skips empty files and names starting with `_` or `.`, and lists the folder in a single process.

Instead, each micro-batch is a poll in which tasks list the folder. The stream's keyed state tracks
how long each file's size and modification time have been unchanged, and emits the file once it is
stable. The file is emitted again on every poll, and the ledger and dead-letter table determine
whether it is still pending. Correctness therefore does not depend on any single poll: a batch can
be lost, be replayed or list different files on replay, and each file is still loaded exactly once
and in full.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from rosterlink.functions.file_names import FileNameRule
from rosterlink.plans.ingest import FolderExporter, FolderLoader
from rosterlink.session import new_work_folder, setting
from rosterlink.sinks.dead_letters import DeadLetters
from rosterlink.sinks.keyed_table import KeyedTable
from rosterlink.sinks.ledger import Ledger
from rosterlink.sources.folder import (
    FILE_VERSION_COLUMNS,
    LISTING_SHARDS,
    scan_folder,
    list_folder_shards,
)
from rosterlink.streaming.runner import StreamRun

# A file is considered complete once its size and modification time are unchanged for this long.
FILE_STABILITY_SECONDS = 2

# State for a modified or deleted file is evicted after about twice this duration.
_MEMORY_SECONDS = 24 * 3600


def start_load_stream(
    loader: FolderLoader,
    input_dir: str,
    run: StreamRun,
    settle_seconds: float = FILE_STABILITY_SECONDS,
) -> StreamingQuery:
    """Load each enrollment file once it is stable.

    Pauses during an upload must be shorter than `settle_seconds`. A failed file is retried when
    its size or modification time changes. A loaded file is never reloaded.
    """
    files_df = stream_stable_files(
        loader.spark, input_dir, FileNameRule.LOADER, run, settle_seconds
    )
    handler = _make_pending_files_handler(
        loader.spark, loader.ledger, loader.dead_letters, loader.load
    )
    return _start_polling_stream(files_df, handler, run, settle_seconds)


def start_export_stream(
    exporter: FolderExporter,
    input_dir: str,
    run: StreamRun,
    settle_seconds: float = FILE_STABILITY_SECONDS,
) -> StreamingQuery:
    """Export the backlog of files present at the first start, then new files as they arrive.

    The backlog is filtered with the stricter sweep rule. It is recorded only once, so a file that
    arrives while the job is stopped still counts as new. Stability checks and retries work as in
    `start_load_stream`. The export ledger is stored with the checkpoint, so a new checkpoint starts
    from scratch.
    """
    spark = exporter.spark
    export_ledger = Ledger(spark, f"{run.checkpoint_dir}/exported")
    dead_letters = DeadLetters(spark, f"{run.checkpoint_dir}/dead_letters")
    backlog = KeyedTable(spark, f"{run.checkpoint_dir}/backlog", ["file_path"])
    if backlog.last_batch() is None:
        backlog.replace(scan_folder(spark, input_dir).select("file_path"))
    excluded_df = backlog.read().filter(~FileNameRule.SWEEP.accepts())

    def export_files(listing_df: DataFrame) -> None:
        status_df = exporter.export(listing_df).join(listing_df, "file_path")
        dead_letters.record(status_df)
        export_ledger.record(status_df.filter("status = 'processed'"))

    files_df = stream_stable_files(
        spark, input_dir, FileNameRule.LIVE, run, settle_seconds
    )
    eligible_df = files_df.join(excluded_df, "file_path", "left_anti")
    handler = _make_pending_files_handler(
        spark, export_ledger, dead_letters, export_files
    )
    return _start_polling_stream(eligible_df, handler, run, settle_seconds)


def stream_stable_files(
    spark: SparkSession,
    folder: str,
    rule: FileNameRule,
    run: StreamRun,
    settle_seconds: float,
) -> DataFrame:
    """Return an update-mode stream that emits the stable files on each poll.

    Stability is measured with poll timestamps, since an upload can set any modification time.
    """
    if settle_seconds < 0:
        raise ValueError(f"The settle time cannot be negative: {settle_seconds}")
    rate_reader = spark.readStream.format("rate-micro-batch")
    polls_df = rate_reader.options(
        rowsPerBatch=LISTING_SHARDS, numPartitions=LISTING_SHARDS
    ).load()
    listing_df = list_folder_shards(
        polls_df.selectExpr(f"value % {LISTING_SHARDS} AS share"), folder
    )
    # Windows let the watermark evict old state. They overlap so that a window boundary never resets
    # the stability timer. Of the two windows containing an observation, only the earlier one emits.
    slide_seconds = int(
        _MEMORY_SECONDS + settle_seconds + run.seconds_between_polls(spark)
    )
    window = F.window(
        "seen_at", f"{2 * slide_seconds} seconds", f"{slide_seconds} seconds"
    )
    return (
        listing_df.filter(rule.accepts())
        .withWatermark("seen_at", "0 seconds")
        .groupBy(window, *FILE_VERSION_COLUMNS, "uri")
        .agg(
            expr("double(min(seen_at)) AS since"), expr("double(max(seen_at)) AS until")
        )
        .filter(
            f"until - since >= {settle_seconds} AND until >= double(window.start) + {slide_seconds}"
        )
        .select(*FILE_VERSION_COLUMNS, "uri")
    )


def await_stable_files(
    query: StreamingQuery, settle_seconds: float = FILE_STABILITY_SECONDS
) -> None:
    """Block until a running folder stream has processed every file that is currently complete.

    Use this instead of `processAllAvailable`, which never returns as there is always another poll.
    """
    _await_next_full_poll(query)
    time.sleep(settle_seconds)
    _await_next_full_poll(query)


def _await_next_full_poll(query: StreamingQuery) -> None:
    requested_at = datetime.now(UTC)
    while (
        not (progress := query.lastProgress)
        or datetime.fromisoformat(progress.timestamp) < requested_at
    ):
        if query.awaitTermination(0.1):
            raise RuntimeError("The folder stream has stopped.")


def _start_polling_stream(
    files_df: DataFrame, handler: Callable, run: StreamRun, settle_seconds: float
) -> StreamingQuery:
    def start_query() -> StreamingQuery:
        # Every poll touches every state partition, so use few partitions regardless of the session
        # setting. A stream keeps the shuffle partition count that is set when it starts.
        with setting(
            files_df.sparkSession, "spark.sql.shuffle.partitions", LISTING_SHARDS
        ):
            return run.each_batch(files_df, handler, "update")

    if settle_seconds and not run.interval:
        # An `availableNow` run polls only once, but detecting a stable file takes two polls.
        start_query().awaitTermination()
        time.sleep(settle_seconds)
    return start_query()


def _make_pending_files_handler(
    spark: SparkSession,
    ledger: Ledger,
    dead_letters: DeadLetters,
    process: Callable[[DataFrame], object],
) -> Callable[[DataFrame, int], None]:
    """Return a batch handler that calls `process` with a materialized listing of pending files."""

    def handle_batch(stable_files_df: DataFrame, _: int) -> None:
        pending_df = dead_letters.without_unchanged(
            ledger.without_loaded(stable_files_df)
        ).persist()
        try:
            if pending_df.count():
                # Reload in the main session: a stateful stream's batch session has AQE disabled.
                manifest_path = new_work_folder(spark, "manifest")
                pending_df.write.parquet(manifest_path)
                process(spark.read.schema(pending_df.schema).parquet(manifest_path))
        finally:
            pending_df.unpersist()

    return handle_batch
