"""Tests for small exports written directly by tasks, alongside exports committed by Spark."""

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from rosterlink.sinks.csv_exports import read_exports, write_exports_with_cells
from tests.support import to_multiset


def export(spark, folder, row_counts):
    rows = [
        (name, n, [f'"{n}\n'])
        for name, size in row_counts.items()
        for n in range(1, size + 1)
    ]
    sources = [(name, ["cell"], size) for name, size in row_counts.items()]
    write_exports_with_cells(
        spark.createDataFrame(
            rows, "source_file STRING, row_no LONG, cells ARRAY<STRING>"
        ),
        ["row_no"],
        spark.createDataFrame(
            sources, "source_file STRING, header ARRAY<STRING>, last_row LONG"
        ),
        str(folder),
        col("source_file"),
        rows_per_part=4,
    )
    return [(n, cells[0], name) for name, n, cells in rows]


def collect_exported_rows(spark, folder):
    return to_multiset(read_exports(spark, str(folder), "row_no LONG, cell STRING"))


def test_new_small_exports_bypass_spark_commit(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "text")
    rows = export(spark, tmp_path, {"a": 3, "b [1]": 1, "empty": 0})
    assert collect_exported_rows(spark, tmp_path) == to_multiset(rows)
    assert [part.read_text() for part in tmp_path.glob("*=empty/*")] == [
        '"row_no","cell"\n'
    ]


def test_export_is_fully_overwritten_regardless_of_writer(spark, tmp_path):
    first_rows = export(spark, tmp_path, {"shrinks": 9, "grows": 2, "stays": 1})
    second_rows = export(spark, tmp_path, {"shrinks": 1, "grows": 9, "new": 2})
    assert collect_exported_rows(spark, tmp_path) == to_multiset(
        [first_rows[-1], *second_rows]
    )


def test_overwriting_small_exports_bypasses_spark_commit(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "text")
    export(spark, tmp_path, {"shrinks": 3, "empties": 2})
    (tmp_path / "export=shrinks/.unfinished.draft").write_text("left by a stopped task")
    rows = export(spark, tmp_path, {"shrinks": 1, "empties": 0})
    assert collect_exported_rows(spark, tmp_path) == to_multiset(rows)


def test_export_file_listing_uses_default_parallelism(spark, tmp_path):
    rows = export(spark, tmp_path, {f"file{n}": 1 for n in range(60)})
    sc, job_group = spark.sparkContext, str(tmp_path)
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        read_exports(spark, str(tmp_path), "row_no LONG")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_exported_rows(spark, tmp_path) == to_multiset(rows)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup(job_group)
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == sc.defaultParallelism
