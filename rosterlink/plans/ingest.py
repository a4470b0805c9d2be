"""Batch ingestion jobs that match provider files, export the results and enroll the students.

A job writes the following under its output directory: `matched` and `rejects` (CSV exports, one
per input file), `status` (a table with one row per attempted file), `outcomes` (a table with one
row per record), `ledger`, `dead_letters` and `claims`. If `deliver` is set, it also writes a single
plain CSV file per input file to `delivered`.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    expr,
    lit,
    min_by,
    nullif,
    size,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from rosterlink.functions.constants import collection_literal
from rosterlink.functions.file_names import (
    FileNameRule,
    matches_file_name,
    rejects_file_name,
)
from rosterlink.functions.parsing import EXTENDED_GRADES
from rosterlink.functions.text import null_if_missing
from rosterlink.operators.joins import lookup, union_all
from rosterlink.plans.matching import LiveMatcher, Matcher
from rosterlink.plans.prepare import PREPARED_COLUMNS, prepare
from rosterlink.plans.programs import PROGRAM_CODE
from rosterlink.plans.writeback import WriteBack, is_rejected
from rosterlink.session import (
    materialize_iteration,
    materialize,
    create_empty_df,
    materialize_high_cardinality,
    run_concurrently,
)
from rosterlink.sinks import csv_exports
from rosterlink.sinks.append_table import AppendTable
from rosterlink.sinks.dead_letters import DeadLetters
from rosterlink.sinks.keyed_table import KeyedTable
from rosterlink.sinks.ledger import Ledger
from rosterlink.sources.csv_files import CsvFiles, ReadOptions
from rosterlink.sources.folder import FILE_VERSION_COLUMNS, list_folder, scan_folder
from rosterlink.sources.schemas import ROW_KEY

log = logging.getLogger(__name__)

# Leading columns of every match export. The source file's columns follow them.
EXPORT_SCHEMA = """
    source_file STRING, row_no BIGINT, csv_fullname STRING, birthdate DATE, school_id BIGINT,
    csv_gr BIGINT, course_location STRING, match_type STRING, score INT, notes STRING, id BIGINT,
    sc BIGINT, nm STRING, ln STRING, fn STRING, db_gr BIGINT, bd DATE, pem STRING, sem STRING,
    ad STRING, cy STRING, st STRING, zc STRING, db_fullname STRING"""

# Columns appended after the source file's columns in a delivered file.
DELIVERED_SCHEMA = """
    csv_fullname STRING, csv_gr BIGINT, match_type STRING, score INT, notes STRING, id BIGINT,
    sc BIGINT, nm STRING, ln STRING, fn STRING, db_gr BIGINT, bd DATE, pem STRING, sem STRING,
    ad STRING, cy STRING, st STRING, zc STRING, db_fullname STRING"""

# The effect on a load when a file has no column for an optional field.
MISSING_FIELD_EFFECTS = {
    "school_id": "no_id_tier",
    "course_location": "no_location_tier",
    "grade": "no_grade",
    "start_date": "no_start_date",
}

_LOAD_STATUS_SCHEMA = """
    file_path STRING, status STRING, reason STRING, total_rows BIGINT, matched_rows BIGINT,
    students BIGINT, inserted_rows BIGINT, rejected_rows BIGINT"""

# Additional status table columns: file size, modification time and how the file was parsed.
_STATUS_DETAILS = {
    "byte_count": "byte_count",
    "modified_at": "modified_at",
    "charset": "charset",
    "header": "if(usable, header, NULL)",
    "field_columns": "if(usable, fields.column_no, NULL)",
    "absent_fields": "if(usable, filter(fields, found -> found.rule = 'absent').field, NULL)",
}

_OUTCOME_SCHEMA = "source_file STRING, row_no BIGINT, id BIGINT, outcome STRING"


def read_folder(
    spark: SparkSession, folder: str, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Read raw records from a folder's valid enrollment files, keyed by `file_path`, `row_no`."""
    listing = list_folder(spark, folder).filter(FileNameRule.LOADER.accepts())
    fields = [rule.field for rule in options.headers]
    return CsvFiles(listing, options).records().select("file_path", "row_no", *fields)


def get_status_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table that stores the latest status of each file."""
    return KeyedTable(spark, f"{output_dir}/status", ["file_path"])


def get_outcome_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table that stores the write-back outcome of each record."""
    return KeyedTable(spark, f"{output_dir}/outcomes", ROW_KEY)


class _FolderJob:
    _KEEPS_EXTENSION = True

    def __init__(
        self,
        matcher: Matcher | LiveMatcher,
        output_dir: str,
        options: ReadOptions = ReadOptions(),
        grades: Mapping[str, int] = EXTENDED_GRADES,
        deliver: bool = False,
    ):
        self.spark = matcher.spark
        self.matcher = matcher
        self.output_dir = output_dir
        self.options = options
        self.grades = grades
        self.deliver = deliver
        self.status = get_status_table(self.spark, output_dir)

    def read_matches(self) -> DataFrame:
        """Read all exported match results, with the full export name in `export`."""
        matches = csv_exports.read_exports(
            self.spark, f"{self.output_dir}/matched", EXPORT_SCHEMA
        )
        return matches.withColumn("export", matches_file_name(self._KEEPS_EXTENSION))

    def read_exported_records(self) -> DataFrame:
        """Read exported matches with their source `cells` and the file's `header` and `charset`.

        `typed` holds the cells of the fields used for linking, with missing-value markers as null.
        """
        file_metadata = self._stored_status(
            "file_path STRING, charset STRING, header ARRAY<STRING>, field_columns ARRAY<INT>"
        ).withColumnRenamed("file_path", "source_file")
        max_columns = (
            file_metadata.selectExpr("max(array_size(header))").first()[0] or 0
        )
        folder = f"{self.output_dir}/matched"
        records = csv_exports.read_exports_with_cells(
            self.spark, folder, EXPORT_SCHEMA, max_columns
        )
        fields = (
            null_if_missing(expr(f"get(cells, field_columns[{index}] - 1)")).alias(
                rule.field
            )
            for index, rule in enumerate(self.options.headers)
        )
        source_columns = {
            "cells": F.slice("cells", 1, size("header")),
            "typed": struct(*fields),
        }
        return (
            records.join(file_metadata, "source_file")
            .withColumns(source_columns)
            .drop("export", "field_columns")
        )

    def read_delivered(self) -> DataFrame:
        """Read the delivered records: `export`, `row_no`, `own_cells` and the appended columns."""
        sources = self._stored_status("file_path STRING").toDF("source_file")
        export_names = sources.select(
            csv_exports.file_name(matches_file_name()), matches_file_name()
        )
        export_names = export_names.toDF("file_path", "export")
        listing = list_folder(self.spark, f"{self.output_dir}/delivered")
        listing = listing.join(export_names, "file_path", "left_semi")
        records = CsvFiles(listing).records().join(export_names, "file_path")
        appended_schema = StructType.fromDDL(DELIVERED_SCHEMA)
        appended_columns = (
            nullif(element_at("cells", index), lit(""))
            .cast(field.dataType)
            .alias(field.name)
            for index, field in enumerate(appended_schema, -len(appended_schema))
        )
        source_cells = F.slice("cells", 1, size("cells") - len(appended_schema)).alias(
            "own_cells"
        )
        return records.select("export", "row_no", source_cells, *appended_columns)

    def read_notices(self) -> DataFrame:
        """Return each optional `field` a loaded file lacks, with its `effect` and row counts."""
        status = self._stored_status(
            "file_path STRING, absent_fields ARRAY<STRING>, total_rows BIGINT, matched_rows BIGINT"
        )
        return status.withColumn("field", explode("absent_fields")).select(
            "file_path",
            "field",
            collection_literal(MISSING_FIELD_EFFECTS, "map<string, string>")[
                col("field")
            ].alias("effect"),
            "total_rows",
            expr("total_rows - matched_rows AS unmatched_rows"),
        )

    def _stored_status(self, schema: str) -> DataFrame:
        if self.status.last_batch() is None:
            return create_empty_df(self.spark, schema)
        return self.status.read().select(StructType.fromDDL(schema).names)

    def _match(self, files: CsvFiles) -> DataFrame:
        """Return materialized match results, with each record's `cells` serialized for export."""
        records = files.records()
        if self.options.dates_by_file:
            received_times = files.listing.selectExpr(
                "file_path", "modified_at AS received_at"
            )
            records = lookup(records, received_times, "file_path")
        records = records.withColumnRenamed("file_path", "source_file")
        rows = prepare(records, self.grades, self.options.dates_by_file)
        cell_columns = ["cells"]
        if self.deliver:
            rows = rows.withColumn("plain_cells", transform("cells", null_if_missing))
            cell_columns.append("plain_cells")
        serialized_cells = (
            csv_exports.serialize_cells(col(name)).alias(name) for name in cell_columns
        )
        rows = materialize_high_cardinality(
            rows.select(*ROW_KEY, *PREPARED_COLUMNS, *serialized_cells)
        )
        columns = [
            *StructType.fromDDL(EXPORT_SCHEMA).names,
            "start_ts",
            "bad_start",
            *cell_columns,
        ]
        return materialize_high_cardinality(self.matcher.match(rows).select(columns))

    def _export_matches(self, files: CsvFiles, rows: DataFrame) -> None:
        columns = StructType.fromDDL(EXPORT_SCHEMA).names
        folder = f"{self.output_dir}/matched"
        sources = _get_export_sources(files)
        export_name = matches_file_name(self._KEEPS_EXTENSION)
        csv_exports.write_exports_with_cells(
            rows, columns, sources, folder, export_name
        )
        if self.deliver:
            delivery_rows = rows.withColumn("cells", col("plain_cells"))
            columns = StructType.fromDDL(DELIVERED_SCHEMA).names
            folder = f"{self.output_dir}/delivered"
            csv_exports.write_single_files(
                delivery_rows, columns, sources, folder, matches_file_name()
            )

    def _report(self, status: DataFrame) -> DataFrame:
        """Upsert and log a `_build_file_status` result, and return it without detail columns."""
        run_concurrently(
            self.spark,
            lambda: self.status.upsert(status),
            lambda: _log_outcomes(status),
        )
        return status.drop(*_STATUS_DETAILS)


def _build_file_status(
    files: CsvFiles, rows: DataFrame, **extra_metrics: Column
) -> DataFrame:
    """Build each file's status and `_STATUS_DETAILS`. Failed files have a reason but no metrics."""
    metrics = {
        "total_rows": count("*"),
        "matched_rows": count("id"),
        "students": count_distinct("id"),
        **extra_metrics,
    }
    counts = rows.groupBy(col("source_file").alias("file_path")).agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    attempted_files = files.verdicts.join(
        files.listing.select(*FILE_VERSION_COLUMNS), "file_path"
    )
    return materialize(
        attempted_files.join(counts, "file_path", "left").selectExpr(
            "file_path",
            "if(usable, 'processed', 'failed') AS status",
            "reason",
            *(f"if(usable, coalesce({name}, 0), NULL) AS {name}" for name in metrics),
            *(
                f"{expression} AS {name}"
                for name, expression in _STATUS_DETAILS.items()
            ),
        )
    )


def _log_outcomes(status: DataFrame) -> None:
    """Log a summary per outcome and set of missing fields, rather than per file."""
    grouped = status.groupBy(coalesce("reason", "status"), "absent_fields")
    for outcome, missing_fields, file_count, first_path in grouped.agg(
        count("*"), F.min("file_path")
    ).collect():
        log.info("%d files: %s", file_count, outcome)
        if missing_fields:
            suffix = (
                f" Nor have {file_count - 1} more; see the status table."
                if file_count > 1
                else ""
            )
            log.warning(
                "%s has no column for %s.%s",
                first_path,
                ", ".join(missing_fields),
                suffix,
            )


def _get_export_sources(files: CsvFiles) -> DataFrame:
    valid_files = files.verdicts.filter("usable")
    return valid_files.selectExpr(
        "file_path AS source_file", "header", "records AS last_row"
    )


class FolderExporter(_FolderJob):
    """Matches files and exports the results, without write-back or a ledger."""

    _KEEPS_EXTENSION = False

    def run(self, input_dir: str, rule: FileNameRule = FileNameRule.SWEEP) -> DataFrame:
        """Export every file that `rule` accepts, even if exported before, and return its status."""
        return self.export(list_folder(self.spark, input_dir).filter(rule.accepts()))

    def export(self, listing: DataFrame) -> DataFrame:
        """Export the files in a materialized listing. Invalid files are reported and skipped."""
        files = CsvFiles(listing, self.options)
        matches = self._match(files)
        status, _ = run_concurrently(
            self.spark,
            lambda: _build_file_status(files, matches),
            lambda: self._export_matches(files, matches),
        )
        return self._report(status)


class FolderLoader(_FolderJob):
    """Loads each enrollment file once: match, write back, export matches and rejects.

    Every step is idempotent, and a file is recorded in the ledger only after all steps succeed.
    Rerunning the job therefore completes an interrupted run and retries failed files.
    Each failed attempt is recorded in `dead_letters`.
    """

    def __init__(
        self,
        matcher: Matcher | LiveMatcher,
        programs: AppendTable,
        output_dir: str,
        program_code: int = PROGRAM_CODE,
        options: ReadOptions = ReadOptions(),
        grades: Mapping[str, int] = EXTENDED_GRADES,
        deliver: bool = False,
    ):
        super().__init__(matcher, output_dir, options, grades, deliver)
        self.write_back = WriteBack.at(self.spark, programs, output_dir, program_code)
        self.ledger = Ledger(self.spark, f"{output_dir}/ledger")
        self.dead_letters = DeadLetters(self.spark, f"{output_dir}/dead_letters")
        self.outcomes = get_outcome_table(self.spark, output_dir)

    def run(self, input_dir: str) -> DataFrame:
        """Load the folder, reporting each enrollment file as `processed`, `failed` or `skipped`."""
        listing = scan_folder(self.spark, input_dir).filter(
            FileNameRule.LOADER.accepts()
        )
        files = materialize_iteration(self.ledger.mark(listing))
        new_files = files.filter("NOT ledgered")
        status = (
            create_empty_df(self.spark, _LOAD_STATUS_SCHEMA)
            if new_files.isEmpty()
            else self.load(new_files)
        )
        skipped = files.filter("ledgered").selectExpr(
            "file_path", "'skipped' AS status"
        )
        return union_all([status, skipped])

    def load(self, listing: DataFrame) -> DataFrame:
        """Load a materialized listing of files not yet in the ledger, and return their status."""
        files = CsvFiles(listing, self.options)
        matches = self._match(files)
        status, _ = run_concurrently(
            self.spark,
            lambda: self._write_back(files, matches),
            lambda: self._export_matches(files, matches),
        )
        report = self._report(status)
        self.dead_letters.record(status)
        self.ledger.record(status.filter("status = 'processed'"))
        return report

    def read_status(self) -> DataFrame:
        """Return the latest status of every attempted file."""
        return self._stored_status(_LOAD_STATUS_SCHEMA)

    def read_history(self) -> DataFrame:
        """Return `read_status` with each file's latest `byte_count` and its number of `attempts`.

        `first_reason` is the failure reason of the first attempt, if that attempt failed.
        """
        failures = self.dead_letters.tries.read().select(
            "file_path", "reason", "tried_at"
        )
        attempts_by_file = union_all([failures, self.ledger.lines.read()]).groupBy(
            "file_path"
        )
        history = attempts_by_file.agg(
            count("*").cast("int").alias("attempts"),
            min_by("reason", "tried_at").alias("first_reason"),
        )
        status = self._stored_status(f"{_LOAD_STATUS_SCHEMA}, byte_count BIGINT")
        return status.join(history, "file_path", "left")

    def read_outcomes(self) -> DataFrame:
        """Return the student `id` and write-back `outcome` of each loaded record."""
        if self.outcomes.last_batch() is None:
            return create_empty_df(self.spark, _OUTCOME_SCHEMA)
        return self.outcomes.read()

    def _write_back(self, files: CsvFiles, matches: DataFrame) -> DataFrame:
        """Enroll the students, write the rejects and outcomes, and return each file's status."""
        outcomes = self.write_back.enroll(matches).select(
            StructType.fromDDL(_OUTCOME_SCHEMA).names
        )
        metrics = {
            "inserted_rows": count_if(col("outcome") == "insert"),
            "rejected_rows": count_if(is_rejected()),
        }
        status, *_ = run_concurrently(
            self.spark,
            lambda: _build_file_status(files, outcomes, **metrics),
            lambda: self._export_rejects(files, matches, outcomes),
            lambda: self.outcomes.upsert(outcomes),
        )
        return status

    def _export_rejects(
        self, files: CsvFiles, matches: DataFrame, outcomes: DataFrame
    ) -> None:
        reasons = outcomes.filter(is_rejected()).selectExpr(
            *ROW_KEY, "outcome AS reason"
        )
        reject_candidates = matches.filter("id IS NULL OR bad_start").select(
            *ROW_KEY, "cells"
        )
        # Force a sort-merge join: materialized records compress so well that Spark would
        # otherwise broadcast millions of them.
        csv_exports.write_exports_with_cells(
            reasons.join(reject_candidates.hint("merge"), list(ROW_KEY)),
            reasons.columns,
            _get_export_sources(files),
            f"{self.output_dir}/rejects",
            rejects_file_name(),
        )
