"""CSV exports that are partitioned by source file and overwritten per file on a rerun.

An export is either a single file or a folder `export=<name>` of part files in row order, each
starting with the header. Only very large sources have more than one part. An empty source still
gets a header-only export, which overwrites the rows from an earlier run.

`sources` has one row per `source_file`, with `last_row` as an upper bound on its `row_no`.
`name` derives the export name from `source_file`. The `cells` column is either an array or the
string produced by `serialize_cells`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_max,
    array_position,
    arrow_udf,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    replace,
    rpad,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from rosterlink.functions.constants import collection_literal
from rosterlink.session import (
    materialize_iteration,
    materialize,
    new_work_folder,
    create_empty_df,
    setting,
    get_task_count,
)
from rosterlink.sinks.export_tasks import (
    has_no_other_parts,
    join_parts,
    name_parts_csv,
    write_parts,
)
from rosterlink.storage import resolve_arrow_uri, exists, create_directory

ROWS_PER_PART = 100_000

_MAX_NAME_BYTES = 255

# On a mounted folder, Hadoop writes a checksum file next to each part. That doubles the file count
# and makes an export unreadable after a manual edit.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# By default, Spark starts one listing task per folder, up to 10,000.
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# Spark's CSV reader maps one string to null (the empty string by default). Use a value that never
# occurs in a cell.
_NULL_SENTINEL = "\0null\0"


def write_exports(
    rows: DataFrame,
    sources: DataFrame,
    folder: str,
    name: Column,
    rows_per_part: int = ROWS_PER_PART,
) -> None:
    """Export all columns of `rows`."""
    sources = materialize(sources)
    writer = _build_partitioned_writer(
        rows.withColumn("line", _as_string_array(rows.columns)),
        sources,
        collection_literal(rows.columns, "array<string>"),
        _folder_name(name),
        [f"line[{index}]" for index in range(len(rows.columns))],
        rows_per_part,
    )
    writer.csv(
        folder,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_exports_with_cells(
    rows: DataFrame,
    columns: Sequence[str],
    sources: DataFrame,
    folder: str,
    name: Column,
    rows_per_part: int = ROWS_PER_PART,
) -> None:
    """Export `columns` followed by each source's original columns (`header` and `cells`).

    The CSV writer requires one schema per job, so lines are serialized here and written as text.
    This handles any number of source schemas in a single pass.
    """
    lines = rows.withColumn(
        "line",
        concat_ws(",", *_quote_columns(rows, columns), _serialize_source_cells(rows)),
    )
    header = _csv_line(
        concat(
            collection_literal(columns, "array<string>"),
            _deduplicate_source_headers(columns),
        )
    )
    _write_lines(
        lines, sources, header, _folder_name(name), folder, "csv", rows_per_part
    )


def write_single_files(
    rows: DataFrame,
    columns: Sequence[str],
    sources: DataFrame,
    folder: str,
    name: Column,
    rows_per_part: int = ROWS_PER_PART,
) -> None:
    """Write one plain CSV file per source, with its original columns followed by `columns`.

    Small files are written directly. Large ones are sorted and written as parts in parallel, so
    the only single-task step is concatenating the parts.
    """
    spark = rows.sparkSession
    export_key = sha2("source_file", 256)
    lines = rows.withColumn(
        "line",
        concat_ws(",", _serialize_source_cells(rows), *_quote_columns(rows, columns)),
    )
    header = _csv_line(
        concat(
            _deduplicate_source_headers(columns),
            collection_literal(columns, "array<string>"),
        )
    )
    small_df = sources.filter(_fits_single_part(rows_per_part))
    large_df = sources.filter(~_fits_single_part(rows_per_part))
    small_df = small_df.repartition(get_task_count(spark))
    target_col = file_name(name).alias("part")
    create_directory(spark, folder)
    if large_df.isEmpty():
        _write_in_tasks(lines, small_df, header, folder, target_col)
        return
    _write_in_tasks(
        lines.join(large_df, "source_file", "left_anti"),
        small_df,
        header,
        folder,
        target_col,
    )
    staging_folder = new_work_folder(spark, "export-parts")
    large_lines = lines.join(large_df, "source_file", "semi")
    _write_lines(
        large_lines, large_df, None, export_key, staging_folder, "txt", rows_per_part
    )
    files = large_df.select(export_key, file_name(name), header).toDF(
        "export", "file_name", "header"
    )
    _for_each_export(
        files,
        partial(
            join_parts,
            resolve_arrow_uri(spark, staging_folder),
            resolve_arrow_uri(spark, folder),
        ),
    )


def read_exports(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the leading columns declared in `schema`, plus the `export` partition column."""
    schema = f"{schema}, export STRING"
    if not exists(spark, folder):
        return create_empty_df(spark, schema)
    with setting(spark, _LISTING_PARALLELISM_SETTING, get_task_count(spark)):
        return spark.read.csv(
            folder,
            schema=schema,
            header=True,
            multiLine=True,
            escape='"',
            lineSep="\n",
            nullValue=_NULL_SENTINEL,
        )


def read_exports_with_cells(
    spark: SparkSession, folder: str, schema: str, most: int
) -> DataFrame:
    """Like `read_exports`, but also read the next `most` columns as a null-padded `cells` array."""
    cell_columns = [f"_cell{index}" for index in range(most)]
    rows = read_exports(
        spark, folder, ", ".join([schema, *(f"{name} STRING" for name in cell_columns)])
    )
    return rows.withColumn("cells", array(*cell_columns).cast("array<string>")).drop(
        *cell_columns
    )


def serialize_cells(cells: Column) -> Column:
    """Serialize an array of cells to a CSV line, which is much cheaper to store and shuffle."""
    return when(size(cells) > 0, _csv_line(cells))


def file_name(name: Column) -> Column:
    """Return a single-file export's name, truncated if it exceeds the file system limit."""
    return _truncate_name(name, octet_length(name))


def _folder_name(name: Column) -> Column:
    escape_bytes = 2 * regexp_count(name, lit(r"[\p{ASCII}&&[^\w. -]]"))
    fits_fully_escaped = len("export=") + 3 * octet_length(name) <= _MAX_NAME_BYTES
    stored_bytes = len("export=") + octet_length(name) + escape_bytes
    return when(fits_fully_escaped, name).otherwise(_truncate_name(name, stored_bytes))


def _truncate_name(name: Column, stored_bytes: Column) -> Column:
    short_name = concat_ws("-", name.substr(1, 36), sha2(name, 256), name.substr(-4, 4))
    return when(stored_bytes > _MAX_NAME_BYTES, short_name).otherwise(name)


def _deduplicate_source_headers(columns: Sequence[str]) -> Column:
    """Return a source's `header` with empty or duplicate (case-insensitive) names numbered."""
    used_names = transform(
        concat(collection_literal(columns, "array<string>"), "header"), lower
    )
    max_length = array_max(transform(used_names, length))

    def make_unique(column_name: Column, index: Column) -> Column:
        is_available = (column_name != "") & (
            array_position(used_names, lower(column_name)) > len(columns) + index
        )
        numbered = concat_ws("_", lit("csv"), index + 1, column_name)
        has_collision = array_contains(used_names, lower(numbered))
        renamed = when(has_collision, rpad(numbered, max_length + 1, "_")).otherwise(
            numbered
        )
        return when(is_available, column_name).otherwise(renamed)

    return transform("header", make_unique)


def _as_string_array(columns: Sequence[str]) -> Column:
    return expr(f"array({', '.join(f'string(`{column}`)' for column in columns)})")


def _serialize_source_cells(rows: DataFrame) -> Column:
    return (
        col("cells")
        if dict(rows.dtypes)["cells"] == "string"
        else serialize_cells(col("cells"))
    )


def _quote_columns(rows: DataFrame, columns: Sequence[str]) -> Iterator[Column]:
    """Quote each column like `_csv_line`, but without a lambda, so that Spark can use codegen."""
    for column, dtype in rows.select(*(f"`{column}`" for column in columns)).dtypes:
        value_sql = f"string(`{column}`)"
        if dtype not in ("int", "bigint", "date"):
            value_sql = f"""replace({value_sql}, '"', '""')"""
        yield expr(f"""coalesce(concat('"', {value_sql}, '"'), '')""")


def _csv_line(cells: Column) -> Column:
    """Build a CSV line, quoting every value to preserve whitespace. Only nulls are left empty."""
    quote = lit('"')
    quoted = transform(
        cells, lambda c: concat(quote, replace(c, quote, lit('""')), quote)
    )
    return array_join(quoted, ",", "")


def _write_lines(
    lines: DataFrame,
    sources: DataFrame,
    header: Column | None,
    export_name: Column,
    folder: str,
    extension: str,
    rows_per_part: int,
) -> None:
    """Write each source's lines to its export folder as `csv` or `txt` part files.

    Spark's writer has a high per-file overhead for small files, so it is only used for exports that
    need its commit protocol: multi-part exports and those that overwrite parts it wrote earlier.
    """
    spark = lines.sparkSession
    uri = resolve_arrow_uri(spark, folder)
    num_tasks = get_task_count(spark)
    part_name = concat(
        lit("part-00000-"), F.hex(xxhash64("source_file")), lit(f".{extension}")
    )
    create_directory(spark, folder)

    @arrow_udf("boolean")
    def is_only_part(exports: pa.Array, parts: pa.Array) -> pa.Array:
        return has_no_other_parts(uri, exports, parts)

    can_write_directly = is_only_part(export_name, part_name) & _fits_single_part(
        rows_per_part
    )
    flagged_sources = materialize_iteration(
        sources.repartition(num_tasks).withColumn("is_simple", can_write_directly)
    )
    sources = flagged_sources.filter("is_simple")
    commit_sources = flagged_sources.filter("NOT is_simple")
    if not commit_sources.isEmpty():
        commit_lines = lines.join(commit_sources, "source_file", "left_semi")
        _build_partitioned_writer(
            commit_lines, commit_sources, header, export_name, ["line"], rows_per_part
        ).text(folder)
        if extension == "csv":
            _for_each_export(
                commit_sources.select(export_name.alias("export")),
                partial(name_parts_csv, uri),
            )
        lines = lines.join(commit_sources, "source_file", "left_anti")
    _write_in_tasks(
        lines,
        sources,
        header,
        folder,
        export_name.alias("export"),
        part_name.alias("part"),
    )


def _fits_single_part(rows_per_part: int) -> Column:
    return expr(f"(last_row < {rows_per_part}) IS TRUE")


def _write_in_tasks(
    lines: DataFrame,
    sources: DataFrame,
    header: Column | None,
    folder: str,
    *target_cols: Column,
) -> None:
    """Write one file per source, at the path given by `target_cols` (see `write_parts`)."""
    spark = lines.sparkSession
    lines = lines.select("source_file", "row_no", "line")
    if header is not None:
        lines = lines.union(sources.select("source_file", lit(None), header))
    # File names share a common prefix, so sorting by their hash is much faster.
    sort_keys = xxhash64("source_file"), "source_file", "row_no"
    sorted_lines = lines.repartition(
        get_task_count(spark), "source_file"
    ).sortWithinPartitions(*sort_keys)
    parts = sorted_lines.select(
        *target_cols, concat("line", lit("\n")).cast("binary").alias("line")
    )
    write_df = parts.mapInArrow(
        partial(write_parts, resolve_arrow_uri(spark, folder)), "export STRING"
    )
    write_df.write.format("noop").mode("append").save()


def _build_partitioned_writer(
    rows: DataFrame,
    sources: DataFrame,
    header: Column | None,
    export_name: Column,
    output: list[str],
    rows_per_part: int,
) -> DataFrameWriter:
    """Build a writer that assigns a source's consecutive row ranges to consecutive tasks.

    The task ID becomes the part number, which keeps the part files in row order.
    """
    num_buckets = get_task_count(rows.sparkSession)
    first_task_sql = f"pmod(hash(source_file), {num_buckets})"
    last_part_sql = f"int(last_row DIV {rows_per_part})"
    num_tasks = num_buckets + (
        sources.selectExpr(f"max({last_part_sql})").first()[0] or 0
    )
    task_sql = f"{first_task_sql} + int(row_no DIV {rows_per_part}) AS task"
    lines = rows.selectExpr("source_file", "row_no", "line", task_sql)
    if header is not None:
        header_tasks = expr(
            f"explode(sequence({first_task_sql}, {first_task_sql} + {last_part_sql}))"
        )
        lines = lines.union(
            sources.select("source_file", lit(None), header, header_tasks)
        )
    return (
        lines.withColumn("export", export_name)
        .repartitionById(num_tasks, "task")
        .sortWithinPartitions("export", "row_no")
        .selectExpr("export", *output)
        .write.partitionBy("export")
        .options(partitionOverwriteMode="dynamic", **_NO_CHECKSUM_OPTIONS)
        .mode("overwrite")
    )


def _for_each_export(exports: DataFrame, finalize: Callable) -> None:
    repartitioned = exports.repartition(get_task_count(exports.sparkSession), "export")
    repartitioned.mapInArrow(finalize, exports.schema).write.format("noop").mode(
        "append"
    ).save()
