"""Spark session setup, shared scratch storage, and caching and materialization helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.sources.files import ManagedFolders

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark configuration used by the CLI. Query results do not depend on these settings.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default type, this one has Parquet statistics, so date range filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, cached results keep all their shuffle partitions, so small ones are written as tiny files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A batch generates more classes than the default codegen cache holds, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_scratch: ContextVar[ManagedFolders | None] = ContextVar("scratch", default=None)


def build_session(app_name: str = "airshed") -> SparkSession:
    """Build the CLI session, using Spark's defaults for the master, memory and shuffle partition count."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces the small ones."""
    aqe = "spark.sql.adaptive"
    get_conf = spark.conf.get
    can_coalesce = all(
        get_conf(f"{aqe}.{name}").lower() == "true"
        for name in ("enabled", "coalescePartitions.enabled")
    )
    initial_partitions = (
        get_conf(f"{aqe}.coalescePartitions.initialPartitionNum", None)
        if can_coalesce
        else None
    )
    return int(initial_partitions or get_conf("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors. It must be configured unless running in local mode."""
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if folder:
        return folder
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that the whole cluster shares"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="airshed-"))
    return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/airshed/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files :func:`materialize` wrote inside the block. Write out all results before then."""
    folders = ManagedFolders(spark, f"{get_shared_folder(spark).rstrip('/')}/airshed")
    token = _scratch.set(folders)
    try:
        yield
    finally:
        _scratch.reset(token)
        folders.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives the optimizer accurate size
    statistics before join planning, so the rows are broadcast exactly when they are below the broadcast threshold.
    """
    spark, scratch = rows.sparkSession, _scratch.get()
    folder = (
        f"{scratch.parent}/{scratch.new_name('scratch-')}"
        if scratch
        else new_work_folder(spark, "scratch")
    )
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small or empty DataFrame as a local relation, which Spark reads without starting Python workers."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
