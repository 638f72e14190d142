"""Run independent Spark jobs concurrently so that small tables do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def for_each_table(
    spark: SparkSession, table_names: Iterable[str], job: Callable[[str], Result]
) -> dict[str, Result]:
    """Run ``job`` for each table concurrently in the caller's job group; raise the first error."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(job), name)
            for name in table_names
        }
    return {name: future.result() for name, future in futures.items()}
