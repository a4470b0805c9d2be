"""Derive each enrollment's current state and change history from snapshot and delta files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_extract, to_date

from rosterlink.functions.parsing import parse_date_lenient
from rosterlink.operators.ranking import last_per_key
from rosterlink.operators.runs import build_value_versions
from rosterlink.sinks.append_table import ParquetTable
from rosterlink.sinks.keyed_table import KeyedTable
from rosterlink.sources.schemas import ROW_KEY, SCHEMAS

ENROLLMENT_KEY = ("contact_id", "course_option")

# Order by the file's effective date first, since files can arrive out of order.
CHANGE_ORDER = ("as_of", "received_at", *ROW_KEY)

_STATE_COLUMNS = ("course_location", "start_date", "enrollment_status")


def has_enrollment_key() -> Column:
    """Return whether a row has both a contact and a course."""
    return col("contact_id").isNotNull() & col("course_option").isNotNull()


def get_dated_changes(rows: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Return keyed rows with `as_of` set to the last date in the file name, else the arrival date."""
    file_name_date = regexp_extract("source_file", r"(?s)^.*(\d{4}-\d\d-\d\d)", 1)
    as_of = coalesce(parse_date_lenient(file_name_date), to_date("received_at"))
    changes = rows.filter(has_enrollment_key()).withColumn("as_of", as_of)
    return changes.select(*ENROLLMENT_KEY, *CHANGE_ORDER, *value_columns)


def build_enrollment_history(rows: DataFrame) -> DataFrame:
    """Build a numbered version for each change to an enrollment's location or status."""
    tracked_columns = ["course_location", "enrollment_status"]
    return build_value_versions(
        get_dated_changes(rows, tracked_columns),
        ENROLLMENT_KEY,
        CHANGE_ORDER,
        tracked_columns,
    )


class CurrentEnrollments:
    """Stores the latest row per enrollment, with a separate table for rows that have no key."""

    def __init__(self, spark: SparkSession, output_dir: str):
        keep_latest = partial(last_per_key, keys=ENROLLMENT_KEY, order=CHANGE_ORDER)
        self.table = KeyedTable(
            spark, f"{output_dir}/current", ENROLLMENT_KEY, keep_latest
        )
        self.keyless = ParquetTable(
            spark, f"{output_dir}/keyless", SCHEMAS["enrollment_rows"]
        )

    def merge(self, rows: DataFrame) -> None:
        """Upsert raw enrollment rows. The merge is idempotent and order-independent."""
        self.table.upsert(get_dated_changes(rows, _STATE_COLUMNS))
        keyless_rows = rows.filter(~has_enrollment_key())
        self.keyless.append(
            keyless_rows.join(self.keyless.read(), list(ROW_KEY), "left_anti")
        )

    def read(self) -> DataFrame:
        """Return one row per enrollment, including those withdrawn or absent from later files."""
        return self.table.read().drop("received_at")
