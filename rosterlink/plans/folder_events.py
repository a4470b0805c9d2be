"""Analyze file system events from a watched folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval, when

from rosterlink.functions.file_names import FileNameRule
from rosterlink.operators.joins import lookup

# How long an event-driven watcher waits for writes to finish before reading a file.
SETTLE_SECONDS = 2


def filter_trigger_events(events: DataFrame) -> DataFrame:
    """Return the events for enrollment files created in or moved into the folder."""
    is_move = col("event_type") == "moved"
    path = when(is_move, col("dest_path")).when(
        col("event_type") == "created", col("src_path")
    )
    return (
        events.filter("NOT is_directory")
        .select(
            "event_id", "event_at", path.alias("file_path"), is_move.alias("is_move")
        )
        .filter(FileNameRule.LIVE.accepts())
    )


def aggregate_triggers_per_file(triggers: DataFrame) -> DataFrame:
    """Aggregate batch or streaming trigger events per file. The input must be deduplicated."""
    return triggers.groupBy("file_path").agg(
        count("*").alias("trigger_count"),
        count_if("is_move").alias("moved_count"),
        F.min("event_at").alias("first_trigger_at"),
        F.max("event_at").alias("last_trigger_at"),
    )


def find_late_edits(
    events: DataFrame, settle_seconds: int = SETTLE_SECONDS
) -> DataFrame:
    """Find files that were modified after the read caused by their last trigger event."""
    read_at = F.max("event_at") + make_dt_interval(secs=lit(settle_seconds))
    read_times = (
        filter_trigger_events(events).groupBy("file_path").agg(read_at.alias("read_at"))
    )
    edits = (
        events.filter("event_type = 'modified' AND NOT is_directory")
        .selectExpr("event_id", "src_path AS file_path", "event_at")
        .distinct()
    )
    return (
        lookup(edits, read_times, "file_path", "inner")
        .filter("event_at > read_at")
        .groupBy("file_path", "read_at")
        .agg(count("*").alias("edits"), F.max("event_at").alias("last_edit_at"))
    )
