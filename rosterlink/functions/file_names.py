"""File name patterns for selecting input files, and naming conventions for their exports.

Paths are relative to the drop folder. A path containing `/` is in a subfolder and never matches.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, regexp_replace


class FileNameRule(Enum):
    """File name pattern per ingestion mode. Enrollment patterns go from strictest to loosest."""

    SWEEP = r"^enrollment_[^/]*\.csv\z"
    LIVE = r"(?i)^enrollment[^/]*\.csv\z"
    LOADER = r"(?i)^[^/]*enrollment[^/]*\.csv\z"
    ATTENDANCE = r"^attendance_[^/]*\.csv\z"

    def accepts(self, file_path: str = "file_path") -> Column:
        """Return whether the path in the given column matches this pattern."""
        return col(file_path).rlike(self.value)


def matches_file_name(keep_extension: bool = True) -> Column:
    """Return the export file name for the match results of a `source_file`."""
    source_file = col("source_file")
    stem = (
        source_file if keep_extension else regexp_replace(source_file, r"\.csv\z", "")
    )
    return concat(lit("matched_"), stem)


def rejects_file_name() -> Column:
    """Return the export file name for the rejected rows of a `source_file`."""
    return concat(lit("rejected_"), "source_file")
