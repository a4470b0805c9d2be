"""Tests for keyed tables, append tables and CSV exports."""

import csv

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_repeat, col, expr, lit

from rosterlink.session import create_local_df
from rosterlink.sinks.append_table import CatalogTable, ParquetTable
from rosterlink.sinks.csv_exports import (
    read_exports,
    write_exports,
    write_exports_with_cells,
    write_single_files,
)
from rosterlink.sinks.keyed_table import KeyedTable
from tests.support import to_multiset, get_physical_plan

ROW_SCHEMA = "source_file STRING, row_no BIGINT, text STRING"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    '"',
    '""',
    'a,"b"\\',
    "\r\n",
    "a\rb\n",
    "#",
    "null",
    "é" * 20_000,
]
EDGE_CASE_TEXTS += [
    "\0",
    "a\0,\0",
    '\\"',
    "\N{BYTE ORDER MARK}",
    "\t\N{LINE SEPARATOR}",
    "\r",
]


@pytest.fixture
def counts(spark):
    return lambda *rows: create_local_df(spark, rows, "key STRING, n BIGINT")


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def summarize_source_files(rows):
    return rows.groupBy("source_file").agg(F.max("row_no").alias("last_row"))


def csv_lines(path):
    with path.open(newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


def test_upserts_do_not_rewrite_large_table_until_compaction(spark, counts, tmp_path):
    def count_written_rows():
        return sum(
            pq.read_metadata(file).num_rows for file in tmp_path.glob("*/*/*.parquet")
        )

    def get_totals():
        return table.read().selectExpr("count(*)", "sum(n)").first()

    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(spark.range(200_000).selectExpr("string(id) AS key", "0L AS n"))
    table.upsert(spark.range(200).selectExpr("string(id) AS key", "1L AS n"))
    assert count_written_rows() == 200_200
    snapshot_df = table.read()
    for n in (2, 3, 4):
        table.upsert(counts((None, n), ("0", n)))
        assert table.last_batch() == n + 1
    assert count_written_rows() == 200_206
    assert get_totals() == (200_001, 199 + 4 + 4)
    assert "BroadcastHashJoin" in get_physical_plan(table.read().filter("n > 0"))

    for _ in range(2):
        table.compact()
    assert count_written_rows() == 200_206 + 200_001 and table.last_batch() == 5
    assert "Exchange" not in get_physical_plan(table.read().filter("n > 0"))
    table.upsert(counts(("0", 5)))
    assert get_totals() == (200_001, 199 + 4 + 5)
    assert snapshot_df.selectExpr("count(*)", "sum(n)").first() == (200_000, 200)


def test_upsert_is_idempotent_for_replayed_batch(spark, counts, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], add_up)
    for batch_id in (0, 0, 1, 1):
        table.upsert(counts(("a", 1), ("a", 2)), batch_id)
        table.compact()
    assert table.read().collect() == [("a", 6)]


def test_uncommitted_batch_is_ignored_and_overwritten_on_replay(
    spark, counts, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), ["key"], add_up)
    table.upsert(counts(("a", 1)), 0)
    (tmp_path / "batch=1/holds=changes").mkdir(parents=True)
    pq.write_table(
        counts(("a", 10)).toArrow(), tmp_path / "batch=1/holds=changes/part-0.parquet"
    )
    assert (table.last_batch(), table.read().collect()) == (0, [("a", 1)])
    table.upsert(counts(("a", 10), ("b", 10)), 1)
    assert to_multiset(table.read()) == to_multiset([("a", 11), ("b", 10)])


def test_failed_write_leaves_table_unchanged(spark, counts, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], add_up)
    table.replace(counts(("a", 1)))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(counts(("a", 1), ("b", 0)).withColumn("n", expr("1 DIV n")))
    table.upsert(counts(("a", 1)))
    assert table.read().collect() == [("a", 2)]


def test_read_raises_before_first_write_but_allows_empty_table(spark, counts, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.upsert(counts())
    assert table.read().columns == ["key", "n"] and table.read().isEmpty()


@pytest.mark.parametrize("with_cells", [False, True])
def test_exports_round_trip_edge_case_strings_and_split_large_sources(
    spark, tmp_path, with_cells
):
    values = [("a/b=%20.csv", n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    df = spark.createDataFrame(values, ROW_SCHEMA)
    sources_df = summarize_source_files(df)
    name_col = col("source_file")
    if with_cells:
        cells_df = df.withColumn("cells", array("text"))
        sources_df = sources_df.withColumn("header", lit(['odd\n"header"']))
        write_exports_with_cells(
            cells_df, df.columns, sources_df, str(tmp_path), name_col, rows_per_part=2
        )
    else:
        write_exports(df, sources_df, str(tmp_path), name_col, rows_per_part=2)
    assert to_multiset(read_exports(spark, str(tmp_path), ROW_SCHEMA)) == to_multiset(
        (*row, row[0]) for row in values
    )
    part_files = sorted(tmp_path.glob("*/part-*"))
    assert len(part_files) > 8 and {part.suffix for part in part_files} == {".csv"}
    row_numbers = [int(line[1]) for part in part_files for line in csv_lines(part)[1:]]
    assert row_numbers == list(range(len(values)))


def test_single_file_has_unique_headers_and_ordered_rows(spark, tmp_path):
    source_header = ["Text", "", "x", "X", "csv_1_text"]
    df = create_local_df(
        spark,
        [("a.csv", n, text) for n, text in enumerate(EDGE_CASE_TEXTS)],
        ROW_SCHEMA,
    )
    sources = [
        ("a.csv", len(EDGE_CASE_TEXTS), source_header),
        ("é" * 200 + ".csv", 0, ["only"]),
    ]
    sources = create_local_df(
        spark, sources, "source_file STRING, last_row LONG, header ARRAY<STRING>"
    )
    cells_df = df.withColumn("cells", array_repeat("text", 5))
    name_col = col("source_file")
    (tmp_path / "a.csv").write_text("an earlier delivery")
    write_single_files(
        cells_df, ["text"], sources, str(tmp_path), name_col, rows_per_part=2
    )

    (header, *records), header_only = map(csv_lines, sorted(tmp_path.glob("*.csv")))
    assert header == ["csv_1_Text_", "csv_2_", "x", "csv_4_X", "csv_1_text", "text"]
    assert records == [[text or ""] * 6 for text in EDGE_CASE_TEXTS]
    assert header_only == [["only", "text"]]


def test_added_since_returns_only_appended_rows(spark, counts, tmp_path):
    table = ParquetTable(spark, f"{tmp_path}/a table é", "key STRING, n BIGINT")
    for rows in ([("a", 1)], [("a", 1), ("b", 2)]):
        snapshot_df = table.read()
        table.append(counts(*rows))
        assert to_multiset(table.added_since(snapshot_df)) == to_multiset(rows)


def test_empty_export_overwrites_only_its_own_partition(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, "old"), ("b", 1, "kept")], ROW_SCHEMA)
    name_col = col("source_file")
    write_exports(df, summarize_source_files(df), str(tmp_path), name_col)
    write_exports(
        df.limit(0),
        summarize_source_files(df.filter("source_file = 'a'")),
        str(tmp_path),
        name_col,
    )
    assert read_exports(spark, str(tmp_path), ROW_SCHEMA).collect() == [
        ("b", 1, "kept", "b")
    ]


def test_long_source_names_do_not_collide(spark, tmp_path):
    values = [("é:" * 100 + suffix, 1, suffix) for suffix in "ab"]
    df = spark.createDataFrame(values, ROW_SCHEMA)
    write_exports(df, summarize_source_files(df), str(tmp_path), col("source_file"))
    assert to_multiset(
        read_exports(spark, str(tmp_path), ROW_SCHEMA).drop("export")
    ) == to_multiset(values)


def test_catalog_table_reads_and_appends_by_column_name(spark, counts):
    spark.sql("CREATE TABLE tallies (N INT, KEY STRING, note STRING) USING parquet")
    table = CatalogTable(spark, "tallies", "key STRING, n BIGINT")
    for n in (1, 2):
        table.append(counts(("a", n)))
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("a", 2)])
