"""Streaming deduplication of enrollment records and folder events.

There is no watermark: a file can be resent months later, so deduplication state never expires.
Large streams need the RocksDB state store, which `build_session` configures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, sha2, spark_partition_id, to_json, unhex
from pyspark.sql.streaming import StreamingQuery

from rosterlink.plans.folder_events import (
    filter_trigger_events,
    aggregate_triggers_per_file,
)
from rosterlink.sinks.keyed_table import KeyedTable
from rosterlink.sources.schemas import ENROLLMENT_FIELDS, ROW_KEY
from rosterlink.streaming.runner import StreamRun

_NUM_SALT_BUCKETS = 32


def deduplicate_stream(stream_df: DataFrame, key: Column) -> DataFrame:
    """Keep one row per `key`, taken from the first micro-batch that contains it.

    A streaming `dropDuplicates` shuffles all duplicates of a key to one task. To avoid skew, a
    salted pass first distributes them across many tasks, leaving only a few rows per key.
    """
    salted_df = stream_df.withColumns(
        {"_key": key, "_salt": spark_partition_id() % _NUM_SALT_BUCKETS}
    )
    return (
        salted_df.dropDuplicates(["_key", "_salt"])
        .dropDuplicates(["_key"])
        .drop("_key", "_salt")
    )


def start_deduplication_stream(
    rows_df: DataFrame, sink_dir: str, run: StreamRun
) -> StreamingQuery:
    """Append each distinct enrollment record to a Parquet table. The state holds only hashes."""
    record_hash = unhex(sha2(to_json(array(*ENROLLMENT_FIELDS)), 256))
    deduplicated_df = deduplicate_stream(
        rows_df.select(*ENROLLMENT_FIELDS, *ROW_KEY), record_hash
    )
    return run.writer(deduplicated_df).start(sink_dir, format="parquet")


def start_trigger_tracking_stream(
    events_df: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Upsert the files whose folder events trigger processing into a table keyed by `file_path`."""
    triggers_df = aggregate_triggers_per_file(
        deduplicate_stream(filter_trigger_events(events_df), col("event_id"))
    )
    return run.each_batch(
        triggers_df, lambda batch_df, _: table.upsert(batch_df), "update"
    )
