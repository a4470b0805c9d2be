"""Configure and start streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming query.

    With an `interval` such as "10 seconds", the query keeps running. Without one, it processes the
    available data and stops. In both cases it resumes from `checkpoint_dir` on restart.
    """

    checkpoint_dir: str
    interval: str | None = None

    def seconds_between_polls(self, spark: SparkSession) -> float:
        """Return the trigger `interval` in seconds as parsed by Spark, or 0 if it is not set."""
        if not self.interval:
            return 0
        trigger = spark._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
            self.interval
        )
        return trigger.intervalMs() / 1000

    def writer(
        self, stream_df: DataFrame, output_mode: str = "append"
    ) -> DataStreamWriter:
        """Return a writer for `stream_df` with everything configured except the sink."""
        trigger_options = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.option("checkpointLocation", self.checkpoint_dir)
        return writer.outputMode(output_mode).trigger(**trigger_options)

    def each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `handler` with each batch and its ID. Failed batches replay."""
        return self.writer(stream_df, output_mode).foreachBatch(handler).start()
