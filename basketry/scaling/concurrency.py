"""Run independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run ``jobs`` in separate threads so each can use cores the others leave idle.

    Results are returned in input order. If a job fails, its exception is raised after all finish.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inherit_properties(job)) for job in jobs]
    return [future.result() for future in futures]
