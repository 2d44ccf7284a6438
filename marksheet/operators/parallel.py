"""Submit independent Spark actions concurrently so that small jobs do not leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def parallel_map(
    spark: SparkSession,
    action: Callable[[Any], Any],
    items: Iterable[Any],
    max_workers: int | None = None,
) -> list:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    Jobs inherit the caller's job group and tags. On error, pending calls are cancelled and the exception
    is raised once the running calls have finished.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run the actions concurrently and return their results in input order."""
    return parallel_map(spark, lambda action: action(), actions)
