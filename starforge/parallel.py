"""Concurrent submission of independent Spark jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 16


def run_in_parallel(
    spark: SparkSession, names: Iterable[str], func: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``func(name)`` concurrently for each name, so small tables do not wait for large ones.

    Jobs inherit the caller's job group and tags. A failure is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each thread needs its own copies of the caller's context and local properties.
        futures = {
            name: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), name
            )
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
