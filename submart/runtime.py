"""Spark session setup, shared scratch storage and concurrent job submission."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType

from submart.sinks.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # When enabled, Spark 4.1 returns incorrect results when grouping the union of two bucketed tables.
    "spark.sql.unionOutputPartitioning": "false",
    # A load or micro-batch generates more classes than the default cache size of 100, forcing recompilation each time.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply unless spark-submit or the caller overrides them.
DEFAULT_TUNING = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join, which avoids sorting the large side, when every build-side partition fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A row compresses to about ten bytes, so even a few megabytes are worth splitting across cores.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Unlike the default INT96, this type lets timestamp filters skip row groups through predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_intermediate_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the library's defaults. Resource sizing is left to spark-submit and `settings`."""
    builder = SparkSession.builder.appName("submart").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in DEFAULT_TUNING.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Local sessions fall back to a temporary one, deleted at exit."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="submart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result. Inside `disposable_steps`, it is deleted on block exit."""
    temp_dir = _intermediate_folder.get()
    return (
        f"{temp_dir}/{uuid.uuid4().hex}"
        if temp_dir
        else new_scratch_path(spark, "step")
    )


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write `frame` to the shared folder and read it back, using `spark` if provided.

    Unlike caching, this survives executor loss, truncates the lineage and gives the planner size statistics.
    """
    spark = spark or frame.sparkSession
    path = new_intermediate_path(spark)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def disposable_steps(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit. Final results must be written before then."""
    with Folder(spark, get_shared_folder(spark)).temporary_subfolder() as temp_dir:
        token = _intermediate_folder.set(temp_dir)
        try:
            yield
        finally:
            _intermediate_folder.reset(token)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literals. Unlike `createDataFrame`, this does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    values = array(*(struct(*map(lit, row)).cast(schema.toNullable()) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(values.cast(ArrayType(schema.toNullable())))
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so that small jobs use capacity left idle by large ones.

    Returns their results in order. If any step fails, all steps finish before the first error is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
