"""Ledger of fully loaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, raise_error

from rosterlink.functions.text import trim_space
from rosterlink.sinks.append_table import ParquetTable
from rosterlink.sources.schemas import SCHEMAS


def parse_ledger_entries(lines: DataFrame) -> DataFrame:
    """Count the `entries` per `file_path`, ignoring surrounding whitespace and blank lines."""
    paths = lines.select(trim_space(col("file_path")).alias("file_path")).filter(
        "file_path != ''"
    )
    return paths.groupBy("file_path").agg(count("*").alias("entries"))


class Ledger:
    """A persisted list of loaded paths. A path stays loaded even if the file's content changes."""

    def __init__(self, spark: SparkSession, path: str):
        self.lines = ParquetTable(spark, path, SCHEMAS["processed_files"])

    def mark(self, files: DataFrame) -> DataFrame:
        """Add a `ledgered` flag that shows whether each file is in the ledger.

        A missing ledger is treated as empty. An unreadable one fails the job, since treating it as
        empty would reload every file.
        """
        null_path_error = raise_error(
            f"The ledger at {self.lines.path} has rows without a file_path."
        )
        path = coalesce("file_path", null_path_error).alias("file_path")
        loaded_paths = (
            self.lines.read().select(path, lit(True).alias("ledgered")).distinct()
        )
        return files.join(loaded_paths, "file_path", "left").fillna(False, "ledgered")

    def without_loaded(self, files: DataFrame) -> DataFrame:
        """Return the files that are not in the ledger."""
        return self.mark(files).filter("NOT ledgered").drop("ledgered")

    def record(self, files: DataFrame) -> None:
        """Append files, which should not already be in the ledger."""
        self.lines.append(files.select("file_path").hint("rebalance"))

    def adopt(self, lines: DataFrame) -> None:
        """Import a hand-maintained ledger. Only its lines are trimmed, never actual file names."""
        self.record(parse_ledger_entries(lines))
