"""Tests for the CLI and the session's storage location for intermediate results."""

import shutil
from types import SimpleNamespace

import pytest

from rosterlink.cli import main, get_builtin_jobs
from rosterlink.session import get_shared_folder
from tests.odd_tables import HEADER
from tests.support import assert_equals_sql


@pytest.fixture
def folders(district, data_dir, tmp_path):
    """Return CLI arguments for a drop folder with one synthetic student and appendable tables."""
    shutil.copytree(
        data_dir, tmp_path / "tables", ignore=shutil.ignore_patterns("pgm.*")
    )
    district.table("pgm").write.parquet(f"{tmp_path}/tables/pgm.parquet")
    (tmp_path / "in").mkdir()
    (tmp_path / "in/enrollment_1.csv").write_text(f"{HEADER}\nAnna,Leah,3/7/2015")
    return [f"{tmp_path}/in", f"{tmp_path}/out", "--tables", f"{tmp_path}/tables"]


def test_load_accepts_threshold_and_program_code(spark, folders, tmp_path):
    assert main(["load", *folders, "--threshold", "70", "--program-code", "555"]) == 0
    inserted_df = spark.read.parquet(f"{tmp_path}/tables/pgm.parquet").filter(
        "cd = 555"
    )
    assert inserted_df.select("pid", "sq").collect() == [(1, 10)]


def test_programs_can_be_bucketed_in_the_catalog_and_outputs_compacted(
    spark, district, folders, tmp_path
):
    spark.sql("CREATE SCHEMA district")
    for name in ("stu", "loc"):
        district.table(name).write.saveAsTable(f"district.{name}")
    assert main(["bucket", folders[-1], "district", "--buckets", "4"]) == 0
    for collation in ("database", "exact"):
        (tmp_path / f"in/enrollment_{collation}.csv").write_text(
            f"{HEADER}\nPadded,Program,,11"
        )
        assert (
            main(
                [
                    "load",
                    *folders[:2],
                    "--catalog",
                    "district",
                    "--collation",
                    collation,
                ]
            )
            == 0
        )
        assert spark.table("district.pgm").filter("pid = 11").count() == (
            collation == "exact"
        )
    assert main(["compact", folders[1]]) == 0
    assert spark.read.parquet(f"{tmp_path}/out/status/batch=2/holds=all").count() == 3


def test_export_reports_invalid_file_and_continues(folders, tmp_path, capsys):
    (tmp_path / "in/enrollment_2.csv").write_text("First,Last")
    assert main(["export", *folders]) == 1
    assert "missing_column" in capsys.readouterr().out
    assert (tmp_path / "out/matched/export=matched_enrollment_1").is_dir()


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["export", f"{tmp_path}/in", f"{tmp_path}/out", "--tables", str(tmp_path)])


def test_builtin_jobs_can_be_listed_and_run(spark, data_dir, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert capsys.readouterr().out.splitlines()[::2] == sorted(get_builtin_jobs())
    assert main(["run", "open_programs", data_dir, "--save", f"{tmp_path}/result"]) == 0
    assert_equals_sql(
        spark.read.parquet(f"{tmp_path}/result"), "open_programs", data_dir
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
