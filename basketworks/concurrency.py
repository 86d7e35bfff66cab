"""Run independent Spark jobs concurrently, so that small jobs don't leave the cluster idle."""

from __future__ import annotations

import contextvars
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")


def submit(
    pool: ThreadPoolExecutor,
    spark: SparkSession,
    job: Callable[[Key], Result],
    key: Key,
) -> Future[Result]:
    """Submit ``job(key)`` to the pool, inheriting the caller's job group and scratch scope."""
    return pool.submit(
        contextvars.copy_context().run, inheritable_thread_target(spark)(job), key
    )


def run_concurrently(
    spark: SparkSession, keys: Iterable[Key], job: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Run ``job`` concurrently for each key. Wait for all jobs, then raise the first failure, if any."""
    keys = list(keys)
    with ThreadPoolExecutor(max(len(keys), 1)) as pool:
        futures = {key: submit(pool, spark, job, key) for key in keys}
    return {key: future.result() for key, future in futures.items()}
