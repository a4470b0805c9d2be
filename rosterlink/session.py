"""Spark session setup and helpers for materializing intermediate results in shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# None of these settings affect results, so the library also runs in an externally built session.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A long-running stream checkpoints in every batch; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state is never evicted, so keep it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # One linking batch generates more classes than the default codegen cache of 100 entries holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # With isolation, each new stream gets its own class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column operator triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark re-renders the plan after every adaptive stage; simple mode is much faster.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "rosterlink",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings; `settings` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_single_machine(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="rosterlink-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder for the outputs of one run."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new Parquet table at `path`, which must not exist, and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_iteration(df: DataFrame) -> DataFrame:
    """Materialize the result of one loop iteration as Parquet, for use in the next iteration.

    A checkpoint retains Spark's size estimate, which every join multiplies. After about a dozen
    iterations, computing that estimate dominates planning time. A written table has a measured size.
    """
    return store(df, new_work_folder(df.sparkSession, "step"))


def materialize_high_cardinality(df: DataFrame) -> DataFrame:
    """Like `materialize_iteration`, but without dictionary encoding, trading space for speed.

    Intended for large tables of names and records. Their values are mostly distinct, so building
    Parquet dictionaries would dominate the write time.
    """
    path = new_work_folder(df.sparkSession, "step")
    df.write.option("parquet.enable.dictionary", False).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to make use of otherwise idle cores.

    Waits for all steps to finish, then returns their results or raises the error of the first
    failed step in argument order.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so that no Python workers are needed."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    )


def drop_size_estimate(df: DataFrame) -> DataFrame:
    """Discard the size estimate, so Spark broadcasts derived data only based on runtime stats."""
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def get_task_count(spark: SparkSession) -> int:
    """Return the number of tasks for work whose cost Spark cannot infer from its size in bytes."""
    num_cores = spark.sparkContext.defaultParallelism
    if _is_single_machine(spark):
        return num_cores
    return max(num_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
