"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import os
import shutil
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rosterlink.queries.sql import load_statement
from rosterlink.sources.schemas import LINKAGE_FIELDS, ROW_KEY, SCHEMAS
from tests.brute_force import ParsedFile

MATCH_COLUMNS = (
    "source_file row_no csv_fullname csv_gr match_type score notes id sc nm bd db_fullname db_gr"
).split()


def get_sample_dir(scale_factor: str) -> str:
    """Return the directory of generated tables for a scale factor such as `sf0.001`."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; omitted columns are null."""
    return pa.Table.from_pylist(
        rows, pq.read_schema(f"{get_sample_dir('sf0.001')}/{name}.parquet")
    )


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build the same table as `make_arrow_table` and return it as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def enrollment_rows(
    spark: SparkSession, fields: str, records: list[tuple], source_file: str = "a.csv"
) -> DataFrame:
    """Build one file's raw rows, numbered from 1, from values for the space-separated `fields`."""
    file_metadata = {"source_file": source_file, "received_at": datetime(2025, 9, 1)}
    rows = [
        {**file_metadata, "row_no": row_no, **dict(zip(fields.split(), values))}
        for row_no, values in enumerate(records, 1)
    ]
    return table(spark, "enrollment_rows", rows)


def parse_inbox_files(data_dir: str) -> list[ParsedFile]:
    """Parse every file in `inbox_files` with the brute-force reference parser."""
    files = pq.read_table(f"{data_dir}/inbox_files.parquet").to_pylist()
    return [ParsedFile(file["file_path"], file["file_bytes"]) for file in files]


def write_inbox_files(
    data_dir: str, output_dir: Path, path_filter=lambda path: True
) -> str:
    """Write the `inbox_files` that pass `path_filter` to disk, preserving modification times."""
    for file in pq.read_table(f"{data_dir}/inbox_files.parquet").to_pylist():
        if path_filter(file["file_path"]):
            path = output_dir / file["file_path"]
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(file["file_bytes"])
            os.utime(path, (file["modified_at"].timestamp(),) * 2)
    return str(output_dir)


def copy_tables_with_file_records(
    files: list[ParsedFile], data_dir: str, output_dir: Path
) -> str:
    """Copy the tables, replacing `enrollment_rows` with the records of the valid `files`."""
    shutil.copytree(data_dir, output_dir)
    columns = (*ROW_KEY, *LINKAGE_FIELDS)
    rows = [
        dict(zip(columns, row))
        for file in files
        if not file.reason
        for row in file.rows()
    ]
    pq.write_table(
        make_arrow_table("enrollment_rows", rows),
        output_dir / "enrollment_rows.parquet",
    )
    return str(output_dir)


def expected_status_rows(files: list[ParsedFile], records_dir: str):
    """Yield expected loader status rows, given `copy_tables_with_file_records` output for `files`."""
    outcomes = run_named_query("writeback_dry_run", records_dir)
    for file in files:
        rows = [row for row in outcomes if row[0] == file.path]
        student_ids = [
            student_id for _, _, student_id, _ in rows if student_id is not None
        ]
        counts = Counter(outcome for *_, outcome in rows)
        rejected_count = counts["no_match"] + counts["bad_start_date"]
        metrics = (
            len(rows),
            len(student_ids),
            len(set(student_ids)),
            counts["insert"],
            rejected_count,
        )
        if file.reason:
            yield (file.path, "failed", file.reason, *[None] * len(metrics))
        else:
            yield (file.path, "processed", None, *metrics)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with every input table registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_named_query(name: str, data_dir: str) -> list[tuple]:
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    return connect_duckdb(data_dir).sql(load_statement(name)).fetchall()


def diff_rows(actual: pa.Table, expected: duckdb.DuckDBPyRelation) -> dict:
    """Summarize the differences between two results, ignoring row order; empty if they match."""
    if actual.column_names != list(expected.columns):
        return {"columns": actual.column_names, "expected columns": expected.columns}
    actual_rows = to_multiset(zip(*actual.to_pydict().values()))
    expected_rows = to_multiset(expected.fetchall())
    diff = {
        "unexpected": actual_rows - expected_rows,
        "missing": expected_rows - actual_rows,
    }
    return {kind: (rows.total(), list(rows)[:3]) for kind, rows in diff.items() if rows}


def assert_equals_sql(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that `df` has exactly the columns and rows returned by the named SQL statement."""
    diff = diff_rows(df.toArrow(), connect_duckdb(data_dir).sql(load_statement(name)))
    assert not diff, diff


def get_physical_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def to_multiset(rows) -> Counter:
    """Convert rows or a DataFrame to a multiset of tuples, with floats rounded."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )
