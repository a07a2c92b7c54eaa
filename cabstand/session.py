"""Spark session helpers for the CLI and tests. The jobs themselves work with any session."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # A sum that overflows must fail the job instead of returning null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

JOB_ERRORS = (PySparkException, Py4JJavaError)
"""Exceptions that Spark raises for invalid plans or failed tasks."""

_MAX_CONCURRENT_JOBS = 8
_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

_settings_lock = Lock()
_previous_settings: dict[tuple[SparkSession, str], list[str]] = {}


def is_read_failure(error: Exception) -> bool:
    """Return whether the error indicates a corrupt file. Cluster failures, by contrast, must abort the job."""
    return any(
        error_class in str(error)
        for error_class in ("FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER")
    )


def build_session(
    app_name: str = "cabstand",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting within a ``with`` block. Use this when Spark has no matching reader or writer option.

    If blocks overlap across threads, the last one to exit restores the original value.
    """
    with _settings_lock:
        current_value = spark.conf.get(name)
        spark.conf.set(name, value)
        previous_values = _previous_settings.setdefault((spark, name), [])
        previous_values.append(current_value)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(name, previous_values.pop())
            if not previous_values:
                del _previous_settings[spark, name]


def limit_split_size(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Cap the input split size at ``max_bytes`` within a ``with`` block, keeping the configured size if smaller."""
    number, unit = re.match(
        r"\s*([0-9]+)([kmgtp]?)", spark.conf.get(_SPLIT_SETTING).lower()
    ).groups()
    configured_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return session_setting(spark, _SPLIT_SETTING, str(min(max_bytes, configured_bytes)))


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = _MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    Each action inherits the caller's job group, tags and context. Results are returned in the order of ``items``.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
