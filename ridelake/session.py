"""SparkSession setup and concurrent execution of independent jobs within a session."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Defaults for local mode, where jobs are short and fixed overhead dominates.
_LOCAL_MODE_CONF = {
    # Listing local files on the driver is cheaper than scheduling a task per date partition.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    # Limit AQE coalescing so that all cores write a month's many small daily files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Without Hadoop's native library, writing a local file spawns a subprocess, so skip .crc checksum files.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # The monthly jobs repeat the same query plans, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``.

    Jobs can run on any session and do not depend on the session time zone. Cluster settings are
    left unchanged; a ``local`` master gets defaults tuned for a single machine.
    """
    builder = SparkSession.builder.appName("ridelake").config(
        "spark.ui.enabled", "false"
    )
    if master:
        builder = builder.master(master).config(
            map=_LOCAL_MODE_CONF if master.startswith("local") else {}
        )
    spark = builder.config(map=dict(conf or {})).getOrCreate()
    if is_local(spark) and spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def override_conf(
    spark: SparkSession, values: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session-wide configuration for the duration of a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool and return the results in input order.

    A single month rarely saturates a cluster, and executors sit idle during its commit. Jobs must write
    to different directories or partitions. Exceptions propagate after the running jobs have finished.
    """
    thread_targets = [
        inheritable_thread_target(spark)(partial(job, item)) for item in items
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        return list(pool.map(lambda target: target(), thread_targets))
