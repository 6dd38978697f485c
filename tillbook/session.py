"""Spark session setup and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Performance and reliability settings; none of them affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, and parsing wide feeds generates them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Stages and micro-batches repeat the same plans, so cache and share their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings.

    Leave ``master`` unset when running under ``spark-submit``.
    """
    builder = SparkSession.builder.appName("tillbook")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits calls to a thread pool, and wait for all of them on exit.

    Their Spark jobs inherit the caller's job group and tags, so cancellation propagates to them.
    """
    with ThreadPoolExecutor() as pool:

        def submit(action: Callable, *args: object) -> Future:
            target = inheritable_thread_target(spark)(action)
            return pool.submit(copy_context().run, target, *args)

        yield submit


def run_concurrently[T, R](
    spark: SparkSession, items: Iterable[T], action: Callable[[T], R]
) -> dict[T, R]:
    """Run a Spark action concurrently over a small set of items and return results by item."""
    with background(spark) as submit:
        futures = {item: submit(action, item) for item in items}
    return {item: future.result() for item, future in futures.items()}
