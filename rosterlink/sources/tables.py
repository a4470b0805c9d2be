"""Batch and streaming readers for the Parquet input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterlink.sources.schemas import SCHEMAS

# By default a file stream skips a new file that is a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in `folder`, regardless of their modification time."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if `df` has fewer partitions; otherwise do nothing."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
