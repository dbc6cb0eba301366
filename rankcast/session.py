"""Spark session setup, shared scratch storage and concurrent job execution."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from threading import Event
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankcast.sources.folders import Folder

T = TypeVar("T")

# Unique per run, unlike the application ID, which a restarted driver may reuse.
_RUN_ID = uuid.uuid4().hex


def session_builder(app_name: str = "rankcast") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The jobs also run on any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "256k")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rankcast-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{_get_application_dir(spark)}/{uuid.uuid4().hex}"


def get_cache_dir(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return a cache directory for later jobs. Without ``output_dir``, it is deleted on exit."""
    if output_dir:
        return f"{resolve_output_dir(spark, output_dir)}/{name}"
    path = f"{_get_application_dir(spark)}/{name}-{_RUN_ID}"
    cache_dir = Folder(spark, path)
    cache_dir.create()
    cache_dir.remove_at_exit()
    return path


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch directory."""
    return output_dir.rstrip("/") if output_dir else new_scratch_dir(spark)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize ``df`` in shared storage. It survives executor loss and is deleted on exit."""
    path = new_scratch_dir(df.sparkSession)
    df.write.parquet(path, partitionBy=partition_by)
    Folder(df.sparkSession, path).remove_at_exit()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve partitioning and the row order within each partition."""
    shared_dir = get_shared_dir(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    checkpointed_df = df.checkpoint()
    path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    Folder(df.sparkSession, path).remove_at_exit()
    return checkpointed_df


def get_driver_memory_bytes(spark: SparkSession) -> int:
    """Return the driver's maximum JVM heap size in bytes."""
    return spark._jvm.java.lang.Runtime.getRuntime().maxMemory()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small local DataFrame, e.g. of coefficients, that is read without Spark tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int | None = None
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order.

    At most ``max_workers`` jobs run at a time. After a failure or an interrupt, running jobs
    finish and queued jobs are skipped.
    """
    jobs, stop_event = list(jobs), Event()
    max_workers = max_workers or max(len(jobs), 1)

    def run_job(index: int) -> T | None:
        try:
            return (
                None if index >= max_workers and stop_event.is_set() else jobs[index]()
            )
        except BaseException:
            stop_event.set()
            raise

    with ThreadPoolExecutor(max_workers) as pool:
        try:
            indices = range(len(jobs))
            futures = [
                pool.submit(inheritable_thread_target(spark)(run_job), i)
                for i in indices
            ]
            return [future.result() for future in futures]
        finally:
            stop_event.set()


def _get_application_dir(spark: SparkSession) -> str:
    return f"{get_shared_dir(spark).rstrip('/')}/rankcast/{spark.sparkContext.applicationId}"
