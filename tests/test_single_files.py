"""Tests for exporting each source as a single CSV file."""

from pyspark.sql.functions import col

from rosterlink.sinks import csv_exports


def test_small_files_skip_part_merge_even_across_arrow_batches(
    spark, settings, tmp_path, monkeypatch
):
    monkeypatch.delattr(csv_exports, "join_parts")
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    row_counts = {f"{size}.csv": size for size in range(9)}
    rows = [
        (name, n, ["é", None])
        for name, size in row_counts.items()
        for n in range(size, 0, -1)
    ]
    sources = [(name, ["a", "b"], size) for name, size in row_counts.items()]
    csv_exports.write_single_files(
        spark.createDataFrame(
            rows, "source_file STRING, row_no LONG, cells ARRAY<STRING>"
        ),
        ["row_no"],
        spark.createDataFrame(
            sources, "source_file STRING, header ARRAY<STRING>, last_row LONG"
        ),
        str(tmp_path),
        col("source_file"),
    )
    assert {file.name: file.read_text("utf-8") for file in tmp_path.iterdir()} == {
        name: '"a","b","row_no"\n' + "".join(f'"é",,"{n + 1}"\n' for n in range(size))
        for name, size in row_counts.items()
    }
