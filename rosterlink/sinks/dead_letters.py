"""Dead-letter table of files that failed to load, used to decide when to retry them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from rosterlink.operators.ranking import last_per_key
from rosterlink.sinks.append_table import ParquetTable
from rosterlink.sources.folder import FILE_VERSION_COLUMNS

_SCHEMA = """
    file_path STRING, byte_count BIGINT, modified_at TIMESTAMP, reason STRING, tried_at TIMESTAMP"""


class DeadLetters:
    """Log of failed loads. `tries` has one row per failure, with the file's size and mtime then."""

    def __init__(self, spark: SparkSession, path: str):
        self.tries = ParquetTable(spark, path, _SCHEMA)

    def record(self, status_df: DataFrame) -> None:
        """Append the attempted files that have a failure `reason`."""
        failed = status_df.filter("reason IS NOT NULL")
        if not failed.isEmpty():
            self.tries.append(failed.withColumn("tried_at", current_timestamp()))

    def without_unchanged(self, listing: DataFrame) -> DataFrame:
        """Filter out listed files that have not changed since their last failure."""
        latest_failures = last_per_key(self.tries.read(), ["file_path"], ["tried_at"])
        return listing.join(latest_failures, list(FILE_VERSION_COLUMNS), "left_anti")
