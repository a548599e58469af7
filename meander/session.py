"""Spark session configuration, size limits and concurrent job execution."""

import math
import re
import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.meander.broadcastBytes"
ROWS_PER_KEY = "spark.meander.rowsPerKey"
STATE_BUCKETS = "spark.meander.stateBuckets"
_CODEGEN_ID_IN_CLASS_NAME = "spark.sql.codegen.useIdInClassName"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.metricsEnabled": "true",
    # Loops and micro-batches repeat the same plans, so keep their generated code cached.
    _CODEGEN_ID_IN_CLASS_NAME: "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LOCAL_CONF = {
    "spark.ui.showConsoleProgress": "false",
    "spark.buffer.pageSize": "4m",
    "spark.driver.defaultJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:ReservedCodeCacheSize=512m"
    ),
}

_MIN_TASK_ROWS = 10_000
_MAX_TASK_ROWS = 1_000_000

T = TypeVar("T")


def session_builder(app_name: str = "meander") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, which don't affect results."""
    return SparkSession.builder.appName(app_name).config(map=_RECOMMENDED_CONF)


def local_builder(threads: int, memory: str = "8g") -> SparkSession.Builder:
    """Return a local-mode session builder tuned for many short tasks."""
    return (
        session_builder()
        .master(f"local[{threads}]")
        .config("spark.sql.shuffle.partitions", threads)
        .config("spark.driver.memory", memory)
        .config(map=_LOCAL_CONF)
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that may be broadcast.

    Defaults to 1/32 of the smallest heap that must hold the table, capped at 256 MB.
    """
    configured = spark.conf.get(BROADCAST_BYTES, None)
    if configured is not None:
        return int(configured)
    memory_keys = ["spark.driver.memory"] + (
        [] if is_local(spark) else ["spark.executor.memory"]
    )
    return min(
        256 << 20,
        *(_parse_heap_bytes(spark.conf.get(key, "1g")) // 32 for key in memory_keys),
    )


def _parse_heap_bytes(size: str) -> int:
    """Parse a size such as ``8g`` into bytes. The default unit is megabytes."""
    number, unit = re.match(r"\s*(\d+)([bkmgt]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgt".index(unit or "m")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_max_rows_per_key(spark: SparkSession) -> int:
    """Return the maximum rows per key in one task, above which a skewed key is split."""
    return int(spark.conf.get(ROWS_PER_KEY, "100000"))


def get_state_buckets(spark: SparkSession) -> int:
    """Return the bucket count for new keyed tables. Changing a row rewrites its whole bucket."""
    return int(spark.conf.get(STATE_BUCKETS, "16"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def get_full_parallelism(spark: SparkSession) -> int:
    """Return the shuffle partition count before AQE coalescing, with at least one per core."""
    return max(get_default_parallelism(spark), get_shuffle_partitions(spark))


def estimate_task_count(spark: SparkSession, expected_rows: int) -> int:
    """Estimate a step's task count from its expected output rows; Spark would use input size."""
    expected_rows = max(expected_rows, 1)
    parallelism = min(
        get_default_parallelism(spark), math.ceil(expected_rows / _MIN_TASK_ROWS)
    )
    return parallelism * math.ceil(expected_rows / _MAX_TASK_ROWS / parallelism)


def enable_codegen_reuse(spark: SparkSession) -> None:
    """Let identical stages in a loop share a generated class, unless configured otherwise.

    This affects only the generated class names and avoids recompiling on every iteration.
    """
    if spark.conf.get(_CODEGEN_ID_IN_CLASS_NAME, None) is None:
        spark.conf.set(_CODEGEN_ID_IN_CLASS_NAME, "false")


def enable_shuffle_cleanup(spark: SparkSession) -> None:
    """Have Spark delete a query's shuffle files when it ends, unless configured otherwise.

    By default they remain until garbage collection, so iterative jobs accumulate them on disk.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is None:
        spark.conf.set(_SHUFFLE_CLEANUP, "true")


def pickle_modules_by_value(*module_names: str) -> None:
    """Register modules for pickling by value, so executors don't need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int = 5
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in input order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(job)) for job in jobs
        ]
        return [future.result() for future in futures]
