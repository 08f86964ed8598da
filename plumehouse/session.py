"""Spark session setup and tuning, and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance tuning only. Results do not depend on these settings or on the session time zone.
_COMMON_SETTINGS = {
    # The two-level aggregate hash map hashes strings byte by byte, and nearly all grouping keys here contain strings.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load reuses the same few hundred generated classes for every year.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_LOCAL_SETTINGS = {
    # The feeds compress to a few bytes per row, so even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.driver.memory": "12g",
    # Short runs would otherwise spend much of their time growing JVM memory and zeroing large pages for small tasks.
    "spark.driver.defaultJavaOptions": (
        "-XX:+UseParallelGC -XX:InitialRAMPercentage=20 -XX:MetaspaceSize=512m -XX:+UseTransparentHugePages"
    ),
    "spark.buffer.pageSize": "4m",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the `spark-submit` master, or in local mode if `local_cores` is set."""
    builder = SparkSession.builder.appName("plumehouse").config(map=_COMMON_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config(
            map={**_LOCAL_SETTINGS, "spark.sql.shuffle.partitions": str(local_cores)}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of `spark` overridden by `settings`, leaving concurrent jobs unaffected."""
    session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


@contextmanager
def in_background(
    spark: SparkSession, at_once: int
) -> Iterator[Callable[[Callable[[], Result]], Future[Result]]]:
    """Yield a non-blocking function that submits a Spark action to a pool of `at_once` threads.

    All actions finish before the context exits and before the first failure is raised, so a retry never races with
    an in-flight write.
    """
    futures = []

    def submit(action: Callable[[], Result]) -> Future[Result]:
        futures.append(pool.submit(inheritable_thread_target(spark)(action)))
        return futures[-1]

    with ThreadPoolExecutor(at_once) as pool:
        yield submit
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = list(actions)
    with in_background(spark, len(actions) or 1) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
