"""Load the provider's attendance files and aggregate attendance days per student.

The job maintains the `accepted`, `rejected` and `status` tables under its output directory.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, trunc, when

from rosterlink.functions.file_names import FileNameRule
from rosterlink.functions.headers import ATTENDANCE_HEADERS
from rosterlink.functions.parsing import parse_date_lenient
from rosterlink.operators.joins import salted_lookup
from rosterlink.session import materialize_iteration
from rosterlink.sinks.keyed_table import KeyedTable
from rosterlink.sources.csv_files import CsvFiles, ReadOptions
from rosterlink.sources.folder import list_folder

_RECORD_KEY = ("file_path", "row_no")
_ATTENDANCE_FIELDS = tuple(rule.field for rule in ATTENDANCE_HEADERS)


class AttendanceLoader:
    """Full-refresh attendance loader. Reruns are idempotent and pick up newly linked contacts."""

    def __init__(
        self, spark: SparkSession, output_dir: str, options: ReadOptions = ReadOptions()
    ):
        self.spark = spark
        self.options = replace(options, headers=ATTENDANCE_HEADERS)
        self.accepted = KeyedTable(spark, f"{output_dir}/accepted", _RECORD_KEY)
        self.rejected = KeyedTable(spark, f"{output_dir}/rejected", _RECORD_KEY)
        self.status = KeyedTable(spark, f"{output_dir}/status", ["file_path"])

    def run(self, input_dir: str, crosswalk: DataFrame) -> DataFrame:
        """Load every `attendance_*.csv` and return each file's status. Files fail independently.

        `crosswalk` maps each `contact_id` to a student `id`.
        """
        listing = list_folder(self.spark, input_dir).filter(
            FileNameRule.ATTENDANCE.accepts()
        )
        files = CsvFiles(listing, self.options)
        records = materialize_iteration(
            _judged(
                files.records().select(*_RECORD_KEY, *_ATTENDANCE_FIELDS), crosswalk
            )
        )
        self.accepted.replace(
            records.filter("reason IS NULL").selectExpr(
                *_RECORD_KEY,
                "contact_id",
                "id",
                "day AS session_date",
                "present = 'Y' AS present",
            )
        )
        self.rejected.replace(records.filter("reason IS NOT NULL").drop("id", "day"))
        self.status.replace(
            files.verdicts.selectExpr(
                "file_path",
                "if(usable, 'processed', 'failed') AS status",
                "reason",
                "if(usable, records, NULL) AS total_rows",
            )
        )
        return self.status.read()


def aggregate_monthly_attendance(accepted_records: DataFrame) -> DataFrame:
    """Count records, session days and days present per student and month."""
    daily_attendance = accepted_records.groupBy("id", "session_date").agg(
        count("*").alias("records"), bool_or("present").alias("present")
    )
    return daily_attendance.groupBy(
        "id", trunc("session_date", "month").alias("month_start")
    ).agg(
        F.sum("records").alias("records"),
        count("*").alias("session_days"),
        count_if("present").alias("present_days"),
    )


def _judged(records: DataFrame, crosswalk: DataFrame) -> DataFrame:
    student_ids = crosswalk.select("contact_id", "id").dropna()
    rejection_reason = (
        when(col("id").isNull(), "unknown_contact")
        .when(col("day").isNull(), "bad_date")
        .when(col("present").isNull() | ~col("present").isin("Y", "N"), "bad_presence")
    )
    parsed_records = records.withColumn("day", parse_date_lenient(col("session_date")))
    key_counts = records.groupBy("contact_id").agg(count("*").alias("records"))
    return salted_lookup(
        parsed_records, student_ids, key_counts, _RECORD_KEY
    ).withColumn("reason", rejection_reason)
