"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run the actions concurrently and return their results in order.

    A report consists of many small jobs, which would underutilise the cluster if run sequentially.
    All actions finish before the first failure, if any, is raised.
    """
    with_job_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(with_job_properties(action)) for action in actions]
    return [future.result() for future in futures]
