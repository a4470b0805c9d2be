"""Jobs that audit the drop folder using its file, ledger and event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlink.plans import file_audits, folder_events
from rosterlink.queries.district import District
from rosterlink.session import new_work_folder, store
from rosterlink.sources import charsets
from rosterlink.sources.tables import read_table, spread


def select_enrollment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which jobs accept each file by name, and queue the files not yet loaded."""
    district = District(spark, data_dir)
    return file_audits.audit_file_selection(
        *map(district.table, ("inbox_files", "processed_files"))
    )


def ledger_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the drop folder to find pending, processed and missing files."""
    district = District(spark, data_dir)
    return file_audits.get_ledger_states(
        *map(district.table, ("inbox_files", "processed_files"))
    )


def detect_file_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the encoding used to read each file, with its size and first line."""
    return file_audits.detect_encodings(read_table(spark, data_dir, "inbox_files"))


def guess_any_charset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's charset from its bytes, among Unicode and about twenty legacy charsets."""
    return charsets.guess_charsets(spread(read_table(spark, data_dir, "inbox_files")))


def guess_legacy_charsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the charset of each file from the partner sites with legacy systems."""
    return charsets.guess_charsets(spread(read_table(spark, data_dir, "legacy_files")))


def duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate uploads with a different name or encoding, which the ledger cannot detect."""
    return file_audits.find_duplicate_uploads(
        read_table(spark, data_dir, "inbox_files")
    )


def resolve_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each enrollment file's column-to-field mapping and the rule behind each match."""
    return file_audits.get_header_mapping(District(spark, data_dir).uploads)


def quarantine_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store each enrollment file's validation status and failure reason. No files are moved."""
    validation_df = District(spark, data_dir).upload_verdicts
    status_df = validation_df.select("file_path", "usable", "reason", "missing_fields")
    return store(status_df, output_dir or new_work_folder(spark, "file-status"))


def passthrough_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of all columns not mapped to a linkage field, for any file layout."""
    return file_audits.extract_unmapped_cells(District(spark, data_dir).uploads)


def layout_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the provider's schema drift: each header with its date range and volume."""
    district = District(spark, data_dir)
    return file_audits.summarize_layouts(
        district.upload_verdicts, district.table("inbox_files")
    )


def input_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students, files and records that a run over the drop folder would process."""
    district = District(spark, data_dir)
    stu_df = district.table("stu")
    inbox_df = district.table("inbox_files")
    return file_audits.count_inputs(
        stu_df, district.roster, inbox_df, district.upload_verdicts
    )


def ignored_file_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the files that were modified after a watcher had read them."""
    return folder_events.find_late_edits(read_table(spark, data_dir, "folder_events"))
