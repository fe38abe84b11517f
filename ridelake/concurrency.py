"""Submit independent Spark jobs concurrently, so that small tables don't queue behind large ones."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on every item in a thread pool and return the results in input order.

    A failing job does not cancel the others. Once all jobs have finished, the first exception is
    raised, with any others attached as notes.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    errors = [error for future in futures if (error := future.exception())]
    for other_error in errors[1:]:
        errors[0].add_note(f"Another job failed as well: {other_error!r}")
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run jobs that take no arguments concurrently. See :func:`map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)
