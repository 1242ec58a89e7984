"""Spark session configuration and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# By default Spark skips skew join optimization if it would add a shuffle. A single tenant can
# account for a third of a table, so the extra shuffle is always worth it here.
RUNTIME_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # AQE regenerates the full plan description after every stage, even with the UI disabled.
    "spark.sql.ui.explainMode": "simple",
    # A job generates a few hundred classes, which exceeds the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

PARALLEL_ACTIONS = 12


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the payroll jobs. On a cluster, spark-submit sets ``master``."""
    builder = SparkSession.builder.appName("wagemill")
    if master is not None:
        builder = builder.master(master)
    conf = {**STARTUP_SETTINGS, **RUNTIME_SETTINGS, **(settings or {})}
    return builder.config(map=conf).getOrCreate()


def apply_runtime_settings(spark: SparkSession) -> None:
    """Apply the required runtime settings to an existing session, keeping any already set."""
    for key, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent actions concurrently so that straggler tasks overlap with other work."""
    with ThreadPoolExecutor(PARALLEL_ACTIONS) as pool:
        # Wrap each action separately so that each thread gets its own copy of the job properties.
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
