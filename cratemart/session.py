"""Spark session setup, shared directory resolution and concurrent job execution."""

import contextlib
import functools
import re
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Performance tuning only; these settings do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when all partitions on one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A mart build compiles several hundred stages, many of them more than once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming queries run in their own sessions, which would otherwise recompile everything.
    "spark.sql.artifact.isolation.enabled": "false",
    # AQE regenerates the full plan description after every stage; simple mode is much cheaper.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of each expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("cratemart").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    configured_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
    if configured_dir:
        return configured_dir
    if re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master")):
        return _get_local_temp_dir().name
    raise RuntimeError(
        f"set {SHARED_DIR_CONFIG_KEY} to a folder that every executor can reach"
    )


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="cratemart-", ignore_cleanup_errors=True)


@contextlib.contextmanager
def wider_shuffles(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily raise the session's shuffle partition count to at least `partitions`."""
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    if not partitions or partitions <= int(original_value):
        yield
        return
    spark.conf.set(config_key, partitions)
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so small ones don't leave the cluster idle.

    Waits for all actions, then returns their results or raises the first error in argument order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
