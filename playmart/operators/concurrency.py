"""Concurrency and repartitioning helpers that improve cluster utilization."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run ``job`` concurrently for a small number of items, so straggler tasks do not leave the cluster idle.

    Jobs inherit the caller's job group and tags. All jobs run to completion before the first
    error, if any, is raised.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_speculatively(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Like :func:`run_concurrently`, for jobs whose results are only needed if the first job succeeds.

    The remaining jobs wait while the first saturates the cluster, and never start if it fails during that time.
    """
    items = list(items)
    if len(items) < 2:
        return run_concurrently(spark, job, items)
    with ThreadPoolExecutor(max_workers=1) as pool:
        first_future = pool.submit(inheritable_thread_target(spark)(job), items[0])
        while not first_future.done() and not _has_idle_cores(spark):
            wait([first_future], timeout=0.1)
        if first_future.done() and (error := first_future.exception()):
            raise error
        remaining_results = run_concurrently(spark, job, items[1:])
    return {items[0]: first_future.result(), **remaining_results}


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Ensure a stored or pinned ``df`` has at least one partition per core before expensive per-row work.

    Spark sizes tasks by bytes rather than compute cost. Input with enough partitions is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= num_cores else df.repartition(num_cores)


def _has_idle_cores(spark: SparkSession) -> bool:
    """Return whether stages are running with fewer remaining tasks than cores."""
    tracker = spark.sparkContext.statusTracker()
    stages = filter(None, map(tracker.getStageInfo, tracker.getActiveStageIds()))
    return (
        0
        < sum(stage.numTasks - stage.numCompletedTasks for stage in stages)
        < spark.sparkContext.defaultParallelism
    )
