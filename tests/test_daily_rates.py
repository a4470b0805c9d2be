"""Tests for input reads in the daily match rate stream. All students are synthetic."""

from datetime import datetime

from rosterlink.sources.tables import read_table_stream
from rosterlink.streaming.linking import get_daily_rate_table, start_daily_rate_stream
from rosterlink.streaming.runner import StreamRun
from tests.support import table


def test_micro_batch_is_read_once(spark, district, tmp_path):
    row = {
        "source_file": "a.csv",
        "received_at": datetime(2026, 1, 5),
        "first_name": "Quix",
    }
    input_df = table(spark, "enrollment_rows", [row | {"row_no": n} for n in range(5)])
    input_df.write.parquet(f"{tmp_path}/landing")
    stream_df = read_table_stream(spark, f"{tmp_path}/landing", "enrollment_rows")
    rate_table = get_daily_rate_table(spark, f"{tmp_path}/rates")
    query = start_daily_rate_stream(
        stream_df, district.matcher, rate_table, StreamRun(f"{tmp_path}/progress")
    )
    query.awaitTermination()
    assert [row.total_rows for row in rate_table.read().collect()] == [5]
    assert sum(progress.numInputRows for progress in query.recentProgress) == 5
