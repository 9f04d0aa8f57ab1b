"""SparkSession helpers for the CLI and local development. Jobs also accept an existing session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_COMMON_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column makes plans over wide tables slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query runs in a cloned session. No job adds JARs, so all clones can share one
    # class loader and reuse Spark's compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Plans repeat for each batch, feed and table, but the codegen cache defaults to 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_defaults_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_defaults_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a UTC session; the master and cluster size come from ``spark-submit``."""
    builder = SparkSession.builder.appName("lakewarden")
    return builder.config(map={**_COMMON_SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local session with shuffle and file listing parallelism set to ``cores``."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    Settings are reference-counted across threads and unset when the last context using them exits.
    """
    with _defaults_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        managed_keys = [
            key
            for key in settings
            if key in unset_keys or _defaults_ref_counts[spark, key]
        ]
        for key in managed_keys:
            if key in unset_keys:
                spark.conf.set(key, settings[key])
            _defaults_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _defaults_lock:
            for key in managed_keys:
                _defaults_ref_counts[spark, key] -= 1
                if not _defaults_ref_counts[spark, key]:
                    del _defaults_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle.

    Results are returned in input order. All jobs finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
