"""Spark session configuration and a helper for running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.app.name": "martwright",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full job generates more classes than the default cache holds, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Fail on overflow and division by zero instead of returning nulls.
    "spark.sql.ansi.enabled": "true",
    # Let AQE choose broadcast joins and split skewed partitions based on runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

ROWS_PER_TASK_SETTING = "spark.martwright.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and the cluster config override `SQL_DEFAULTS`."""
    builder = SparkSession.builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_config_defaults(spark, SQL_DEFAULTS)
    return spark


def apply_config_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply defaults to unset config keys and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def defaults_applied(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults to unset config keys for the duration of the `with` block."""
    applied_keys = apply_config_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task, assuming narrow rows."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def compute_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses all cores and limits the rows per partition."""
    return max(
        spark.sparkContext.defaultParallelism, ceil(row_count / rows_per_task(spark))
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets one action's short or straggling stages overlap with other work. All actions are
    awaited before the first failure, if any, is raised.
    """
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
