"""Session settings, shared scratch space and concurrent execution of independent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wardhouse.sources.folders import Folder

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Defaults for unattended jobs. None of them affects results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A load runs the same few hundred stages for every date; keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Avoid one listing task per file when streaming small site files.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Let a task write accepted and rejected rows concurrently, which avoids a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings, extended or overridden by ``settings``."""
    builder = SparkSession.builder.appName("wardhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def read_with_defaults(
    spark: SparkSession,
    defaults: Mapping[str, str],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Read files with default settings scoped to this read; session values take precedence.

    A file source keeps reading its config from the session that opened it, and a stream does so
    for as long as it runs. ``read_fn`` therefore gets a new session, and its DataFrame is passed
    back to ``spark`` through a global temp view.
    """
    read_session = spark.newSession()
    view_name = f"files_{uuid.uuid4().hex}"
    for name, value in {
        **defaults,
        **spark.conf.getAll,
    }.items() - read_session.conf.getAll.items():
        read_session.conf.set(name, value)
    read_fn(read_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder that is
    deleted when the application exits.
    """
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    temp_root = Folder(spark, f"file:{tempfile.gettempdir()}")
    spark.sparkContext.setCheckpointDir(
        temp_root.make_temporary(f"wardhouse-{uuid.uuid4().hex}")
    )
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).make_temporary(
        f"{label}-{uuid.uuid4().hex}"
    )


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, so that losing an executor can't change them."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialise(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch folder and read them back.

    Unlike a checkpoint, this gives Spark accurate size statistics for planning downstream joins.
    """
    folder = f"{create_scratch_folder(rows.sparkSession, label)}/rows"
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up each action's shuffle files as soon as the action ends.

    A job of several materialised steps then needs local disk for its largest step, not their sum.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent actions concurrently and return their results in order.

    All tasks run to completion before the first error, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
