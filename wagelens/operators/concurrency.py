"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent tasks in threads and return their results in order.

    This lets the low-parallelism final stages of one action overlap with the more parallel stages
    of the others. Jobs inherit the caller's job group. If any tasks fail, the first exception in
    submission order is raised after all tasks have finished.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(task)) for task in tasks
        ]
    return [future.result() for future in futures]
