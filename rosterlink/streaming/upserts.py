"""Streaming upserts into keyed tables.

Each table keeps one row per key, chosen by a total ordering, so neither arrival order nor a
replayed batch can change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rosterlink.plans.enrollment_changes import CurrentEnrollments
from rosterlink.plans.stored_roster import StoredRoster
from rosterlink.streaming.runner import StreamRun


def start_roster_upserts(
    students_df: DataFrame, schools_df: DataFrame, roster: StoredRoster, run: StreamRun
) -> StreamingQuery:
    """Upsert a stream of student rows into the stored roster."""
    return run.each_batch(
        students_df, lambda batch_df, _: roster.add(batch_df, schools_df)
    )


def start_enrollment_upserts(
    rows_df: DataFrame, current_enrollments: CurrentEnrollments, run: StreamRun
) -> StreamingQuery:
    """Merge a stream of snapshot and delta rows into the current enrollments table."""
    return run.each_batch(
        rows_df, lambda batch_df, _: current_enrollments.merge(batch_df)
    )
