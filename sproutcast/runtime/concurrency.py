"""Run independent Spark actions concurrently, so that executors left idle by one job can be used by another."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], n_threads: int = 8
) -> list[Result]:
    """Run the actions under the caller's job group and return their results in order.

    After a failure, actions that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(n_threads)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
