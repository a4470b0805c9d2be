"""Bulk reader for CSV files that differ in encoding, headers and column order."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, replace, row_number, when
from pyspark.sql.pandas.types import from_arrow_schema

from rosterlink.functions.headers import ENROLLMENT_HEADERS, HeaderRule, resolve_fields
from rosterlink.functions.text import null_if_missing
from rosterlink.session import (
    materialize_iteration,
    materialize_high_cardinality,
    get_task_count,
)
from rosterlink.sources.charsets import guess_listed_charsets
from rosterlink.sources.folder import compute_file_splits
from rosterlink.sources.piece_tasks import (
    HEADER_SCHEMA,
    BINARY_ENCODING,
    PARSED_SCHEMA,
    outline_pieces,
    parse_pieces,
    read_headers,
    split_whole_files,
)


@dataclass(frozen=True)
class ReadOptions:
    """Options for CSV parsing and split size.

    A file that has no BOM and is not valid UTF-8 is decoded with `fallback_encoding`, unless
    `guess_charsets` enables per-file charset detection. With `dates_by_file`, dates are parsed
    using each file's own conventions instead of the three default formats.
    """

    headers: Sequence[HeaderRule] = ENROLLMENT_HEADERS
    fallback_encoding: str = "windows-1252"
    piece_bytes: int = 16 * 1024 * 1024
    guess_charsets: bool = False
    dates_by_file: bool = False


class CsvFiles:
    """The files in a materialized folder listing, parsed and validated once on construction.

    Only listed files are opened, and large ones are split. The number of Spark jobs does not grow
    with the number of files or schemas.

    `verdicts` has one row per `file_path`, with its `charset`, `header`, resolved `fields`, number
    of data `records` and, if it is not `usable`, the `reason`: `unreadable`, `not_text`, `empty`,
    `missing_column` (see `missing_fields`), or `malformed` if a record has more cells than the
    header or the file ends inside quotes.
    """

    def __init__(self, listing: DataFrame, options: ReadOptions = ReadOptions()):
        self.listing = listing
        self._rules = options.headers
        splits = compute_file_splits(
            _with_encodings(listing, options), options.piece_bytes
        )
        splits = splits.repartition(
            get_task_count(listing.sparkSession), "file_path", "start"
        )
        self._parsed = materialize_high_cardinality(
            splits.mapInArrow(parse_pieces, from_arrow_schema(PARSED_SCHEMA))
        )
        self._pieces = materialize_iteration(
            _validate_splits(self._parsed, self._rules)
        )
        self.verdicts = _get_file_verdicts(self._pieces)

    def records(self) -> DataFrame:
        """Return the data records of the usable files, numbered from 1 in `row_no`.

        Each record has one column per field, with missing-value markers converted to null, and its
        raw `cells`, null-padded to the length of the file's header.
        """
        usable_splits = self._pieces.where("usable").selectExpr(
            "file_path", "start", "offset", "size(header) AS width", "fields.column_no"
        )
        records = self._parsed.drop("outline").join(
            usable_splits, ["file_path", "start"]
        )
        return _with_fields(records, self._rules)


def validate_table_files(
    files: DataFrame, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Return the equivalent of `CsvFiles.verdicts` for a table of `file_path` and `file_bytes`."""
    splits = _files_to_splits(files, options)
    split_summaries = splits.mapInArrow(
        outline_pieces, from_arrow_schema(PARSED_SCHEMA)
    )
    return _get_file_verdicts(_validate_splits(split_summaries, options.headers))


def read_table_headers(
    files: DataFrame, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Return the `header` and `fields` of each file in a table, without parsing data records."""
    headers = _files_to_splits(files, options).mapInArrow(
        read_headers, from_arrow_schema(HEADER_SCHEMA)
    )
    return headers.withColumn("fields", resolve_fields(col("header"), options.headers))


def read_table_records(
    files: DataFrame, options: ReadOptions = ReadOptions()
) -> DataFrame:
    """Like `CsvFiles.records`, but for files in a table, adding `header` and `field_columns`.

    Each file is validated and split into records in the task that reads it.
    """
    schema = """
        tag STRUCT<file_path STRING, header ARRAY<STRING>>, earlier BIGINT,
        records ARRAY<ARRAY<STRING>>"""
    records = (
        _files_to_splits(files, options)
        .mapInArrow(split_whole_files, schema)
        .withColumn("fields", resolve_fields(col("tag.header"), options.headers))
        .where(_missing_fields(options.headers) == "")
        .selectExpr("tag.*", "earlier AS offset", "fields.column_no", "records")
        .selectExpr(
            "*", "size(header) AS width", "posexplode(records) AS (position, cells)"
        )
    )
    return _with_fields(
        records, options.headers, "header", "column_no AS field_columns"
    )


def _with_encodings(listing: DataFrame, options: ReadOptions) -> DataFrame:
    files = listing.withColumn("fallback", lit(options.fallback_encoding))
    if not options.guess_charsets:
        return files.withColumn("encoding", lit(None).cast("string"))
    detected_charsets = guess_listed_charsets(listing, options.piece_bytes)
    encodings = detected_charsets.selectExpr("file_path", "charset AS encoding")
    return materialize_iteration(files.join(encodings, "file_path", "left"))


def _validate_splits(parsed: DataFrame, rules: Sequence[HeaderRule]) -> DataFrame:
    """Return each split's `start`, its first record's `offset` and its file's validation result."""
    ordered_window = Window.partitionBy("file_path").orderBy("start")
    file_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    file_aggregates = {
        "header": "first(first_record, true)",
        "encoding": "first(encoding, true)",
        "all_records": "sum(records)",
        "widest": "max(widest)",
        "cut_off": "bool_or(ends_in_quotes)",
        "unreadable": "bool_or(unreadable)",
    }
    split_summaries = parsed.where("position IS NULL").select(
        "file_path", "start", "outline.*"
    )
    splits = split_summaries.select(
        "file_path",
        "start",
        (row_number().over(ordered_window) == 1).alias("is_first"),
        (F.sum("records").over(ordered_window) - col("records")).alias("offset"),
        *(
            expr(agg_sql).over(file_window).alias(name)
            for name, agg_sql in file_aggregates.items()
        ),
    )
    missing = _missing_fields(rules)
    reason = (
        when(col("unreadable"), "unreadable")
        .when(col("encoding") == BINARY_ENCODING, "not_text")
        .when(col("header").isNull(), "empty")
        .when(missing != "", "missing_column")
        .when(expr("cut_off OR widest > size(header)"), "malformed")
    )
    has_charset = ~col("encoding").isin("empty", BINARY_ENCODING)
    return (
        splits.withColumn("fields", resolve_fields(col("header"), rules))
        .withColumn("reason", reason)
        .select(
            "file_path",
            col("reason").isNull().alias("usable"),
            "reason",
            when(col("reason") == "missing_column", missing).alias("missing_fields"),
            when(has_charset, replace("encoding", lit("-bom"))).alias("charset"),
            "header",
            "fields",
            expr("greatest(all_records - 1, 0) AS records"),
            *("start", "is_first", "offset"),
        )
    )


def _get_file_verdicts(validated_splits: DataFrame) -> DataFrame:
    return validated_splits.where("is_first").drop("start", "is_first", "offset")


def _files_to_splits(files: DataFrame, options: ReadOptions) -> DataFrame:
    splits = files.selectExpr("file_path", "0L AS start", "file_bytes AS content")
    return splits.withColumn("fallback", lit(options.fallback_encoding))


def _missing_fields(rules: Sequence[HeaderRule]) -> Column:
    missing_names = (
        when(col("fields")[index]["rule"] == "absent", rule.field)
        for index, rule in enumerate(rules)
        if rule.required
    )
    return concat_ws(",", *missing_names)


def _with_fields(
    records: DataFrame, rules: Sequence[HeaderRule], *extra_exprs: str
) -> DataFrame:
    """Number the records, drop header rows and extract each field from its source column."""
    fields = [
        null_if_missing(expr(f"get(cells, column_no[{index}] - 1)")).alias(rule.field)
        for index, rule in enumerate(rules)
    ]
    return records.select(
        "file_path",
        expr("offset + position AS row_no"),
        *fields,
        *map(expr, extra_exprs),
        expr("cells || array_repeat(string(NULL), width - size(cells)) AS cells"),
    ).where("row_no > 0")
