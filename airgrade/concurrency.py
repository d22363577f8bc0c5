"""Run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Key], Result],
    keys: Iterable[Key],
    threads: int = 4,
) -> dict[Key, Result]:
    """Run ``func`` for each key concurrently, inheriting the caller's job group and scheduler pool.

    Useful when a single job leaves cores idle, as random forest training does between tree levels.
    Pending calls are cancelled after a failure.
    """
    pool = ThreadPoolExecutor(threads)
    try:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(func), key)
            for key in keys
        }
        return {key: future.result() for key, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)
