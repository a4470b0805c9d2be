"""Tests for reading and auditing incoming CSV files. The corrupt and random files are synthetic."""

import codecs
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id, unix_seconds

from rosterlink.plans.ingest import read_folder
from rosterlink.queries import files as queries
from rosterlink.sources.csv_files import CsvFiles, ReadOptions
from rosterlink.sources.folder import (
    LISTING_SHARDS,
    compute_file_splits,
    list_folder,
    scan_folder,
)
from tests.brute_force import ParsedFile
from tests.odd_tables import HEADER
from tests.support import (
    to_multiset,
    write_inbox_files,
    parse_inbox_files,
    get_physical_plan,
    run_named_query,
)


@pytest.fixture(scope="module")
def loadable(data_dir):
    return [file for file in parse_inbox_files(data_dir) if file.for_loader]


@pytest.fixture(scope="module")
def usable(loadable):
    return [file for file in loadable if not file.reason]


def make_random_files() -> dict[str, bytes]:
    rng = random.Random(11)
    tokens = ['"', '"', '""', ",", "\n", "\r\n", "\r", "a", "bc", "é", '\n"', '"\n']
    encoders = [
        lambda text: text.encode(),
        lambda text: text.encode("windows-1252"),
        lambda text: codecs.BOM_UTF8 + text.encode(),
        lambda text: codecs.BOM_UTF16_LE
        + text.replace("b", "上ਊ∢😀").encode("utf-16le"),
        lambda text: codecs.BOM_UTF16_BE
        + text.replace("b", "Āਊ∢😀").encode("utf-16be"),
    ]
    texts = [
        "\n" * rng.choice([0, 40])
        + f"{HEADER},,,,\n"
        + "".join(rng.choices(tokens, k=150))
        for _ in range(60)
    ]
    return {
        f"enrollment_{n}.csv": encoders[n % 5](text) for n, text in enumerate(texts)
    }


def test_reads_mixed_format_folder_into_one_dataframe(
    spark, data_dir, usable, tmp_path
):
    records_df = read_folder(
        spark, write_inbox_files(data_dir, tmp_path / "drop %41 é")
    )
    assert to_multiset(records_df) == to_multiset(
        row for file in usable for row in file.rows()
    )


def test_plan_size_estimate_covers_file_contents(spark, tmp_path):
    names = random.Random(4).randbytes(1_000_000).hex("\n", 500)
    (tmp_path / "enrollment.csv").write_text(f"{HEADER}\n{names}")
    plan = read_folder(spark, str(tmp_path))._jdf.queryExecution().optimizedPlan()
    assert int(str(plan.stats().sizeInBytes())) > len(names)


def test_file_is_parsed_only_once(spark, tmp_path):
    (tmp_path / "enrollment.csv").write_text(f"{HEADER}\nAnn,Lee")
    files = CsvFiles(list_folder(spark, str(tmp_path)))
    (tmp_path / "enrollment.csv").write_text(f"{HEADER}\nBob,Lee")
    assert files.records().select("row_no", "first_name").collect() == [(1, "Ann")]


def test_missing_folder_returns_empty_dataframe(spark, tmp_path):
    assert read_folder(spark, f"{tmp_path}/absent").isEmpty()


@pytest.mark.parametrize("piece_bytes", [6, 64, 10_000])
def test_split_size_does_not_affect_results(spark, tmp_path, piece_bytes):
    expected = [
        ParsedFile(name, content) for name, content in make_random_files().items()
    ]
    for name, content in make_random_files().items():
        (tmp_path / name).write_bytes(content)
    listing_df = list_folder(spark, str(tmp_path))
    files = CsvFiles(listing_df, ReadOptions(piece_bytes=piece_bytes))

    assert {file.reason for file in expected} == {None, "malformed"}
    validation_df = files.verdicts.select("file_path", "reason", "records")
    assert to_multiset(validation_df) == to_multiset(
        (file.path, file.reason, len(file.records)) for file in expected
    )
    records = (
        files.records()
        .selectExpr("file_path", "row_no", "array_compact(cells)")
        .collect()
    )
    assert sorted(records) == sorted(
        (file.path, *record)
        for file in expected
        for record in enumerate(file.records, 1)
        if not file.reason
    )


def test_reads_long_record_and_rejects_unclosed_quote_without_parsing_remainder(
    spark, tmp_path
):
    remark = "a long remark\n" * 500
    (tmp_path / "closed.csv").write_text(f'{HEADER}\nAnn,Lee,,,"{remark}"\nBo,Li')
    (tmp_path / "open.csv").write_text(f'{HEADER}\nAnn,Lee,,,"{remark}\nBo,Li')
    listing_df = list_folder(spark, str(tmp_path))
    files = CsvFiles(listing_df, ReadOptions(piece_bytes=100))
    reasons = dict(files.verdicts.select("file_path", "reason").collect())
    assert reasons == {"closed.csv": None, "open.csv": "malformed"}
    assert to_multiset(files.records().selectExpr("row_no", "cells[4]")) == to_multiset(
        [(1, remark), (2, None)]
    )
    ascii_listing_df = listing_df.selectExpr(
        "*", "'ascii' AS fallback", "string(NULL) AS encoding"
    )
    splits = compute_file_splits(ascii_listing_df, 100).collect()
    assert max(split.end for split in splits if split.file_path == "open.csv") < 300


def test_listing_is_distributed_and_complete(spark, tmp_path, monkeypatch):
    file_sizes = [(f"_{size} +%.csv", size) for size in range(400)]
    for name, size in file_sizes:
        (tmp_path / name).write_text("x" * size)
        os.utime(tmp_path / name, (size, size))
    (tmp_path / "subfolder").mkdir()
    (tmp_path / "loop").symlink_to("loop")
    driver_scans, real_scandir = [], os.scandir
    monkeypatch.setattr(
        os, "scandir", lambda path: driver_scans.append(path) or real_scandir(path)
    )

    listing_df = list_folder(spark, str(tmp_path), page_size=2)
    assert to_multiset(listing_df.select("file_path", "byte_count")) == to_multiset(
        file_sizes
    )
    assert to_multiset(
        listing_df.select("file_path", unix_seconds("modified_at"))
    ) == to_multiset(file_sizes)
    assert str(tmp_path) not in map(os.fsdecode, driver_scans)
    partition_counts = (
        scan_folder(spark, str(tmp_path))
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) == LISTING_SHARDS
        and max(count for _, count in partition_counts) < 100
    )


def test_non_utf8_file_names_are_read_without_collisions(spark, tmp_path):
    for name in (b"r\xe9sum\xe9.txt", b"enrollment_\xe9.csv", b"enrollment_\xe8.csv"):
        (tmp_path / os.fsdecode(name)).write_text(f"{HEADER}\n{name.hex()}")
    assert to_multiset(
        read_folder(spark, str(tmp_path)).select("file_path", "first_name")
    ) == to_multiset(
        (f"enrollment_\\x{byte:x}.csv", (b"enrollment_%c.csv" % byte).hex())
        for byte in b"\xe8\xe9"
    )


@pytest.mark.parametrize("query", [queries.passthrough_cells, queries.resolve_headers])
def test_file_contents_are_not_shuffled(spark, data_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, data_dir))


def test_fallback_encoding_is_configurable(spark, tmp_path):
    (tmp_path / "enrollment.csv").write_bytes(f"{HEADER}\nАнна,Ли".encode("koi8-r"))
    records_df = read_folder(
        spark, str(tmp_path), ReadOptions(fallback_encoding="koi8-r")
    )
    assert records_df.first().first_name == "Анна"


@pytest.mark.parametrize("piece_bytes", [16, 10_000])
def test_file_deleted_after_listing_is_reported_without_failing_others(
    spark, tmp_path, piece_bytes
):
    for name in ("kept.csv", "vanished.csv"):
        (tmp_path / name).write_text(f"{HEADER}\nAnn,Lee")
    listing_df = list_folder(spark, str(tmp_path))
    (tmp_path / "vanished.csv").unlink()
    files = CsvFiles(listing_df, ReadOptions(piece_bytes=piece_bytes))
    validation_df = files.verdicts.select("file_path", "reason")
    assert to_multiset(validation_df) == to_multiset(
        [("kept.csv", None), ("vanished.csv", "unreadable")]
    )


def test_detect_file_encodings(spark, data_dir):
    encodings_df = queries.detect_file_encodings(spark, data_dir).drop("byte_count")
    assert to_multiset(encodings_df) == to_multiset(
        (
            file.path,
            file.encoding,
            len(file.text),
            file.text.replace("\r", "\n").split("\n")[0],
        )
        for file in parse_inbox_files(data_dir)
    )


def test_resolve_headers(spark, data_dir, loadable):
    assert to_multiset(queries.resolve_headers(spark, data_dir)) == to_multiset(
        (file.path, field, rule, column and file.header[column - 1], column)
        for file in loadable
        for field, (rule, column) in file.fields.items()
    )


def test_quarantine_files(spark, data_dir, loadable):
    def format_missing_columns(file):
        return ",".join(file.missing) if file.reason == "missing_column" else None

    assert to_multiset(queries.quarantine_files(spark, data_dir)) == to_multiset(
        (file.path, not file.reason, file.reason, format_missing_columns(file))
        for file in loadable
    )


def test_passthrough_cells(spark, data_dir, usable):
    assert to_multiset(queries.passthrough_cells(spark, data_dir)) == to_multiset(
        (file.path, row_no, column, header, file.cell(record, column))
        for file in usable
        for row_no, record in enumerate(file.records, 1)
        for column, header in enumerate(file.header, 1)
        if file.cell(record, column)
        and column not in [position for _, position in file.fields.values()]
    )


def test_layout_inventory(spark, data_dir, district, usable):
    mtimes = dict(
        district.table("inbox_files").select("file_path", "modified_at").collect()
    )
    files_by_layout = defaultdict(list)
    for file in usable:
        files_by_layout["|".join(file.header)].append(file)
    assert to_multiset(queries.layout_inventory(spark, data_dir)) == to_multiset(
        (
            layout,
            len(files),
            sum(len(file.records) for file in files),
            min(mtimes[file.path] for file in files),
            max(mtimes[file.path] for file in files),
            sum(rule == "absent" for rule, _ in files[0].fields.values()),
        )
        for layout, files in files_by_layout.items()
    )


def test_duplicate_files(spark, data_dir, district):
    files_by_text = defaultdict(list)
    for path, modified_at, content in district.table("inbox_files").collect():
        files_by_text[ParsedFile(path, content).text].append(
            (modified_at, path, content)
        )
    assert to_multiset(queries.duplicate_files(spark, data_dir)) == to_multiset(
        (path, min(files)[1], content == min(files)[2], len(files))
        for text, files in files_by_text.items()
        for _, path, content in sorted(files)[1:]
        if text
    )


def test_input_counts(spark, data_dir, district, loadable, usable):
    record_counts = [len(file.records) for file in usable]
    student_counts = district.table("stu").count(), len(
        run_named_query("build_roster", data_dir)
    )
    file_counts = len(parse_inbox_files(data_dir)), len(loadable), len(usable)
    assert queries.input_counts(spark, data_dir).collect() == [
        (*student_counts, *file_counts, sum(record_counts), max(record_counts))
    ]
