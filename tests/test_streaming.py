"""Streaming results must equal batch results regardless of micro-batching, restarts and replays."""

import pyarrow.parquet as pq
import pytest

from rosterlink.plans.enrollment_changes import CurrentEnrollments, has_enrollment_key
from rosterlink.plans.stored_roster import StoredRoster
from rosterlink.sinks.keyed_table import KeyedTable
from rosterlink.sources.schemas import ENROLLMENT_FIELDS, ROW_KEY
from rosterlink.sources.tables import read_table_stream
from rosterlink.streaming import deduplication, linking, upserts
from rosterlink.streaming.runner import StreamRun
from tests.support import (
    MATCH_COLUMNS,
    make_arrow_table,
    assert_equals_sql,
    to_multiset,
    get_physical_plan,
)


class ReplayingRunner(StreamRun):
    """Processes each micro-batch twice, simulating Spark's replay after a crash before commit."""

    def each_batch(self, stream, handler, output_mode="append"):
        def process_twice(batch_df, batch_id):
            handler(batch_df, batch_id)
            handler(batch_df, batch_id)

        return super().each_batch(stream, process_twice, output_mode)


@pytest.fixture
def run_over(spark, data_dir, tmp_path):
    """Stream a table in two interleaved halves, restarting the job between them."""

    def run(table_name, start_query):
        arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for half in (1, 0):
            pq.write_table(arrow_table[half::2], landing_dir / f"{half}.parquet")
            stream_df = read_table_stream(spark, str(landing_dir), table_name)
            start_query(
                stream_df, ReplayingRunner(f"{tmp_path}/progress")
            ).awaitTermination()

    return run


def with_batch_number(df, tmp_path):
    """Add a `batch` column identifying the micro-batch in which `run_over` delivered each row."""
    first_batch_df = df.sparkSession.read.parquet(f"{tmp_path}/landing/1.parquet")
    joined_df = df.join(
        first_batch_df.selectExpr(*ROW_KEY, "0 AS batch"), list(ROW_KEY), "left"
    )
    return joined_df.fillna(1, "batch")


def test_micro_batches_use_aqe_for_skew_handling(run_over):
    plans = []

    def capture_plan(batch_df, _):
        plans.append(get_physical_plan(batch_df.distinct()))

    run_over("loc", lambda loc, runner: runner.each_batch(loc, capture_plan))
    assert plans and all("AdaptiveSparkPlan" in plan for plan in plans)


def test_matching(spark, run_over, district, data_dir, tmp_path):
    sink_path = f"{tmp_path}/sink"
    run_over(
        "enrollment_rows",
        lambda df, runner: linking.start_matching_stream(
            df, district.matcher, sink_path, runner
        ),
    )
    assert_equals_sql(
        spark.read.parquet(sink_path).select(MATCH_COLUMNS),
        "match_enrollments",
        data_dir,
    )


def test_running_stream_uses_latest_roster_version(spark, district, tmp_path):
    stu = district.table("stu")
    loc = district.table("loc")
    roster = StoredRoster(spark, f"{tmp_path}/roster")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream_df = read_table_stream(spark, str(landing_dir), "enrollment_rows")
    runner = StreamRun(f"{tmp_path}/progress", interval="100 milliseconds")
    query = linking.start_latest_roster_matching_stream(
        stream_df, roster, f"{tmp_path}/sink", runner
    )
    try:
        for row_no, students_df in enumerate([stu.filter("id != 6"), stu]):
            roster.rebuild(students_df, loc)
            row = {"source_file": "a.csv", "row_no": row_no, "school_id": "6"}
            pq.write_table(
                make_arrow_table("enrollment_rows", [row]), tmp_path / "upload"
            )
            (tmp_path / "upload").rename(landing_dir / f"{row_no}.parquet")
            while (
                sum(progress.numInputRows > 0 for progress in query.recentProgress)
                <= row_no
            ):
                query.processAllAvailable()
    finally:
        query.stop()
    links_df = spark.read.parquet(f"{tmp_path}/sink").select(
        "row_no", "id", "roster_version"
    )
    assert to_multiset(links_df) == to_multiset([(0, None, 1), (1, 6, 2)])


def test_daily_rates(spark, run_over, district, data_dir, tmp_path):
    table = linking.get_daily_rate_table(spark, f"{tmp_path}/rates")
    run_over(
        "enrollment_rows",
        lambda df, runner: linking.start_daily_rate_stream(
            df, district.matcher, table, runner
        ),
    )
    assert_equals_sql(table.read(), "daily_match_rates", data_dir)


def test_deduplication(spark, run_over, district, tmp_path):
    sink_path = f"{tmp_path}/sink"
    run_over(
        "enrollment_rows",
        lambda df, runner: deduplication.start_deduplication_stream(
            df, sink_path, runner
        ),
    )
    deduped_df = spark.read.parquet(sink_path)
    input_df = district.table("enrollment_rows")
    assert to_multiset(deduped_df.select(*ENROLLMENT_FIELDS)) == to_multiset(
        input_df.select(*ENROLLMENT_FIELDS).distinct()
    )
    assert deduped_df.subtract(input_df.select(deduped_df.columns)).isEmpty()
    first_seen_df = (
        with_batch_number(input_df, tmp_path).groupBy(*ENROLLMENT_FIELDS).min("batch")
    )
    assert to_multiset(
        with_batch_number(deduped_df, tmp_path).select(*ENROLLMENT_FIELDS, "batch")
    ) == to_multiset(first_seen_df)


def test_file_triggers(spark, run_over, data_dir, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/triggers", ["file_path"])
    run_over(
        "folder_events",
        lambda events_df, runner: deduplication.start_trigger_tracking_stream(
            events_df, table, runner
        ),
    )
    assert_equals_sql(table.read(), "file_triggers", data_dir)


def test_current_enrollments(spark, run_over, district, data_dir, tmp_path):
    enrollments = CurrentEnrollments(spark, f"{tmp_path}/enrollments")
    run_over(
        "enrollment_rows",
        lambda df, runner: upserts.start_enrollment_upserts(df, enrollments, runner),
    )
    assert_equals_sql(enrollments.read(), "merge_snapshot_deltas", data_dir)
    missing_key_df = district.table("enrollment_rows").filter(~has_enrollment_key())
    assert to_multiset(enrollments.keyless.read()) == to_multiset(missing_key_df)


def test_roster_upserts(spark, run_over, district, data_dir, tmp_path):
    roster = StoredRoster(spark, f"{tmp_path}/roster")
    loc = district.table("loc")
    run_over(
        "stu",
        lambda stu, runner: upserts.start_roster_upserts(stu, loc, roster, runner),
    )
    assert_equals_sql(roster.read(), "build_roster", data_dir)
