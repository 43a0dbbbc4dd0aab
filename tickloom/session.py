"""SparkSession setup with the library's default settings, and related helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Each lag generates a class. A larger codegen cache lets micro-batches reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column makes wide window plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 4


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. `master` defaults to the spark-submit setting."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("tickloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    enable_cached_partition_coalescing(spark)
    return spark


def enable_cached_partition_coalescing(spark: SparkSession) -> None:
    """Let AQE coalesce cached plans' partitions if shuffle partitions outnumber the cores.

    By default Spark keeps them all, so a small result would be written as hundreds of tiny files.
    """
    if (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        > spark.sparkContext.defaultParallelism
    ):
        spark.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which Spark uses to choose broadcast joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Yield a function that submits `action(*args)` to a thread pool without blocking.

    On exit, wait for all actions and re-raise the first failure in submission order.
    """
    futures = []
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:

        def submit(action: Callable[..., None], *args) -> None:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))

        yield submit
    for future in futures:
        future.result()
