"""Spark session setup, broadcast and task sizing settings, and concurrent action helpers."""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.ratingloom.broadcastBytes"
TASK_ROWS = "spark.ratingloom.taskRows"
MAX_CONCURRENT_ACTIONS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile longer methods, which very wide factor vectors can produce.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Python workers reuse freed array memory instead of paging it in for every batch.
    "spark.executorEnv.MALLOC_MMAP_THRESHOLD_": str(32 << 20),
    "spark.executorEnv.MALLOC_TRIM_THRESHOLD_": str(128 << 20),
}


class _SettingsRefCounts(dict):
    """Maps a session and its overrides to a thread count and an ExitStack that reverts them."""

    def __init__(self):
        self.lock = Lock()

    def __reduce__(self) -> tuple:
        """Pickle as an empty instance so task closures exclude the lock and sessions."""
        return type(self), ()


_settings_ref_counts = _SettingsRefCounts()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("ratingloom")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def configured_jointly(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Like `configured`, but restore only when the last thread using these settings exits."""
    key = spark, *settings.items()
    with _settings_ref_counts.lock:
        ref_count, exit_stack = _settings_ref_counts.get(key) or (0, ExitStack())
        if not ref_count:
            exit_stack.enter_context(configured(spark, settings))
        _settings_ref_counts[key] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _settings_ref_counts.lock:
            ref_count, _ = _settings_ref_counts.pop(key)
            if ref_count > 1:
                _settings_ref_counts[key] = ref_count - 1, exit_stack
            else:
                exit_stack.close()


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in uncompressed bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 << 20)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rating rows per task."""
    return int(spark.conf.get(TASK_ROWS, "2000000"))


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses every core and keeps each task within `get_rows_per_task`."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / get_rows_per_task(spark)),
    )


def max_concurrent_fits(spark: SparkSession, n_rows: int) -> int:
    """Return how many fits of `n_rows` ratings can be cached at once, at one full task per core."""
    return max(
        1,
        spark.sparkContext.defaultParallelism
        * get_rows_per_task(spark)
        // max(n_rows, 1),
    )


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_most: int = MAX_CONCURRENT_ACTIONS
) -> list[Any]:
    """Run independent Spark actions in a thread pool and return their results in order."""
    with ThreadPoolExecutor(min(at_most, MAX_CONCURRENT_ACTIONS)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
