"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`.

Intermediate results are kept there as Parquet tables. They outlive any executor, and whoever reads them back
gets column pruning and a true size to plan joins by.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from plumehouse.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPE_SETTING = "spark.plumehouse.scratchScope"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SCRATCH_ROOT_LOCK = Lock()


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="plumehouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path. Its contents are kept until the `scratch_scope` or the application ends."""
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Return a context manager for a new temporary directory that is deleted on exit."""
    return FileSystem(spark, _scratch_root(spark)).own_folder(prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store the scratch tables the session creates in this block under one directory, and delete it on exit.

    A job's lazy result may depend on its scratch tables, so the caller that consumes the result must own the scope.
    """
    previous_root = _scratch_root(spark)
    with temporary_folder(spark, "scope") as scope_dir:
        spark.conf.set(_SCOPE_SETTING, scope_dir)
        try:
            yield
        finally:
            spark.conf.set(_SCOPE_SETTING, previous_root)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write `rows` to Parquet and read them back, truncating the lineage and avoiding recomputation."""
    spark = rows.sparkSession
    path = path or new_folder(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column, path: str | None = None
) -> tuple[DataFrame, list]:
    """Materialize `rows` and collect aggregate metrics during the write, avoiding a second scan."""
    observation = Observation()
    metrics = (aggregate.alias(f"figure_{i}") for i, aggregate in enumerate(aggregates))
    return materialize(rows.observe(observation, *metrics), path), list(
        observation.get.values()
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` in a temporary directory. The result is only valid inside the `with` block."""
    with temporary_folder(rows.sparkSession, "stage") as staging_dir:
        yield materialize(rows, staging_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Use instead of `materialize` when partitioning and row order must be preserved exactly."""
    spark = rows.sparkSession
    checkpoint_dir = shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def _scratch_root(spark: SparkSession) -> str:
    with _SCRATCH_ROOT_LOCK:
        if not spark.conf.get(_SCOPE_SETTING, None):
            spark.conf.set(
                _SCOPE_SETTING,
                FileSystem(spark, shared_folder(spark)).own_folder_until_exit(
                    "plumehouse"
                ),
            )
        return spark.conf.get(_SCOPE_SETTING)
