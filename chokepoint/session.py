"""Spark session setup, the shared checkpoint directory, and lineage truncation via checkpointing or staging."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chokepoint.sources.files import remove

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Joins too large to broadcast rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep sketches per commodity and year in hash aggregation instead of falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # A refresh or stream reuses several hundred generated classes, but the default cache holds only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session, and a per-session class loader slows compilation of generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_setup_lock = threading.RLock()
_staged_paths: ContextVar[list[str]] = ContextVar("staged")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("chokepoint").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set in `spark.checkpoint.dir`, which must be accessible to all executors.

    Only a local session may leave it unset, in which case a temporary directory is created.
    """
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_SETTING, None)
            or spark.sparkContext.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chokepoint-"))
        return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint so downstream consumers share a single scan of the fact data."""
    spark_context = df.sparkSession.sparkContext
    with _setup_lock:
        checkpoint_dir = get_checkpoint_dir(df.sparkSession)
        if spark_context.getCheckpointDir() is None:
            spark_context.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `df` as a Parquet staging table under the checkpoint directory.

    Unlike a checkpoint, the result has a measurable size and supports column pruning.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path, compression=compression)
    _staged_paths.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that `stage` created in this block. Write any dependent results before exiting."""
    token = _staged_paths.set([])
    try:
        yield
    finally:
        for path in _staged_paths.get():
            remove(spark, path)
        _staged_paths.reset(token)


def run_concurrently(
    spark: SparkSession, tasks: Mapping[str, Callable[[], T]], width: int = 8
) -> dict[str, T]:
    """Run independent Spark jobs on up to `width` threads and return their results by name.

    All jobs run to completion even if one fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(width) as pool:
        with_session = inheritable_thread_target(spark)
        futures = {
            name: pool.submit(copy_context().run, with_session(task))
            for name, task in tasks.items()
        }
    return {name: future.result() for name, future in futures.items()}
