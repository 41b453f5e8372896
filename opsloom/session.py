"""Spark session setup and helpers for keeping intermediate data in shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
ALLOW_DUPLICATE_KEYS_CONF_KEY = "spark.sql.variant.allowDuplicateKeys"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow duplicate keys in JSON objects; the last value is kept.
    ALLOW_DUPLICATE_KEYS_CONF_KEY: "true",
    # Let Spark clean up unreferenced checkpoints, which long-running streams need.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs with many stages exceed the default of 100 entries and would recompile generated code for each micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike the INT96 default, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches sent to Python are held in several off-heap copies, so large batches use a lot of memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, the one passed to spark-submit is used."""
    builder = SparkSession.builder.appName("opsloom").config(
        map={**RECOMMENDED_SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(
    spark: SparkSession, values: Mapping[str, str], *, force: bool = False
) -> Iterator[None]:
    """Temporarily apply Spark settings. Keys already set on the session are overridden only if `force` is true."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    changed_keys = [key for key in values if force or original_values[key] is None]
    for key in changed_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in changed_keys:
            if original_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_values[key])


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="opsloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path in shared storage, for runs that have no output directory."""
    return f"{get_shared_dir(spark)}/opsloom-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet in shared storage and read it back.

    The result survives executor loss, so upstream shuffle files are cleaned up immediately.
    Unlike a checkpoint, it has accurate size statistics and supports column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark)
    with settings(spark, _STAGING_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for reuse across several outputs, and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
