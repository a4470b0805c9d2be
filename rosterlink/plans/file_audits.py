"""Audit reports on the drop folder: its files, their formats and their load status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expr,
    length,
    sha2,
    struct,
    substring_index,
    when,
)

from rosterlink.functions.file_names import FileNameRule
from rosterlink.functions.text import null_if_missing
from rosterlink.operators.joins import lookup, union_all
from rosterlink.operators.ranking import with_row_number
from rosterlink.session import materialize
from rosterlink.sinks.ledger import parse_ledger_entries
from rosterlink.sources.csv_files import read_table_headers, read_table_records
from rosterlink.sources.decoding import with_text


def audit_file_selection(files: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Report which file name rules accept each file, and the load order of pending files."""
    flagged_files = (
        files.select("file_path")
        .join(parse_ledger_entries(ledger_lines), "file_path", "left")
        .select(
            "file_path",
            FileNameRule.LOADER.accepts().alias("for_loader"),
            FileNameRule.SWEEP.accepts().alias("for_sweep"),
            FileNameRule.LIVE.accepts().alias("for_live"),
            col("entries").isNotNull().alias("ledgered"),
        )
    )
    with_pending = flagged_files.withColumn(
        "pending", expr("for_loader AND NOT ledgered")
    )
    return with_row_number(with_pending, ["pending"], ["file_path"]).selectExpr(
        *flagged_files.columns, "if(pending, position, NULL) AS pending_order"
    )


def get_ledger_states(files: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Classify each loadable path or ledger entry as `pending`, `done`, or `gone` from the folder."""
    state = (
        when(col("entries") == 0, "pending")
        .when(col("byte_count").isNotNull(), "done")
        .otherwise("gone")
    )
    return (
        files.selectExpr(
            "file_path", "modified_at", "bigint(length(file_bytes)) AS byte_count"
        )
        .join(parse_ledger_entries(ledger_lines), "file_path", "full")
        .fillna(0, "entries")
        .filter((col("entries") > 0) | FileNameRule.LOADER.accepts())
        .select(
            "file_path", state.alias("state"), "entries", "modified_at", "byte_count"
        )
    )


def detect_encodings(files: DataFrame) -> DataFrame:
    """Return each file's encoding, size in bytes and characters, and first line."""
    files_with_size = files.selectExpr(
        "file_path", "bigint(length(file_bytes)) AS byte_count", "file_bytes"
    )
    return with_text(files_with_size).select(
        "file_path",
        "encoding",
        "byte_count",
        length("text").cast("bigint").alias("char_count"),
        substring_index(substring_index("text", "\n", 1), "\r", 1).alias("first_line"),
    )


def find_duplicate_uploads(files: DataFrame) -> DataFrame:
    """Find files whose decoded text duplicates an earlier file, regardless of encoding.

    Only SHA-256 digests are shuffled, never file contents.
    """
    hashed_files = files.withColumn("bytes_digest", sha2("file_bytes", 256))
    digests = materialize(
        with_text(hashed_files).selectExpr(
            "file_path", "modified_at", "bytes_digest", "sha2(text, 256) AS text_digest"
        )
    ).filter("text_digest != sha2('', 256)")
    originals = digests.groupBy("text_digest").agg(
        F.min(struct("modified_at", "file_path", "bytes_digest")).alias("original"),
        count("*").alias("copies"),
    )
    return (
        lookup(digests, originals.filter("copies > 1"), "text_digest", "inner")
        .filter("file_path != original.file_path")
        .selectExpr(
            "file_path",
            "original.file_path AS original_path",
            "bytes_digest = original.bytes_digest AS same_bytes",
            "copies",
        )
    )


def get_header_mapping(files: DataFrame) -> DataFrame:
    """Return the matching rule, source header and column number for each file and field."""
    return (
        read_table_headers(files)
        .selectExpr("file_path", "header", "inline(fields)")
        .selectExpr(
            "file_path",
            "field",
            "rule",
            "get(header, column_no - 1) AS header",
            "column_no",
        )
    )


def extract_unmapped_cells(files: DataFrame) -> DataFrame:
    """Return the non-missing cells of columns that map to no known field, in long format."""
    return (
        read_table_records(files)
        .selectExpr("*", "posexplode(cells) AS (index, cell)")
        .filter("array_position(field_columns, index + 1) = 0")
        .filter(null_if_missing(col("cell")).isNotNull())
        .selectExpr(
            "file_path",
            "row_no",
            "index + 1 AS column_no",
            "header[index] header",
            "cell",
        )
    )


def summarize_layouts(validation_results: DataFrame, listing: DataFrame) -> DataFrame:
    """Summarize usable files by distinct header, with first and last seen times and data volume."""
    absent_mask = (
        "aggregate(fields, 0L, (mask, found) -> 2 * mask + int(found.rule = 'absent'))"
    )
    return (
        validation_results.filter("usable")
        .join(listing.select("file_path", "modified_at"), "file_path")
        .groupBy(array_join("header", "|").alias("layout"))
        .agg(
            count("*").alias("files"),
            F.sum("records").alias("records"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
            bit_count(bit_or(expr(absent_mask))).alias("absent_fields"),
        )
    )


def count_inputs(
    stu: DataFrame, roster: DataFrame, listing: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return one row with the counts of students, files in `listing` and loadable records."""
    usable_records = when(col("usable"), col("records"))
    counts = union_all(
        [
            stu.agg(count("*").alias("stu_rows")),
            roster.agg(count("*").alias("roster_rows")),
            listing.agg(count("*").alias("folder_files")),
            validation_results.agg(
                count("*").alias("enrollment_files"),
                count_if("usable").alias("usable_files"),
                F.sum(usable_records).alias("records"),
                F.max(usable_records).alias("largest_file_records"),
            ),
        ]
    )
    return counts.agg(
        *(F.max(column).alias(column) for column in counts.columns)
    ).fillna(0)
