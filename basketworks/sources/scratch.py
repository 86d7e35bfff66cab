"""Intermediate tables in the cluster's shared checkpoint folder.

A result used by several downstream steps is materialized once. Unlike a cached DataFrame, it survives
executor loss, and it gives Spark accurate size statistics for choosing a join strategy.
"""

from __future__ import annotations

import gc
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from basketworks.sources.files import (
    OwnedFolder,
    attach_observation,
    open_partitions,
    unique_folder_name,
)

# Each Parquet writer buffers a row group in memory, so a task keeps only a few open.
_MAX_OPEN_PARTITIONS = 8

_application_folders: dict[tuple[str, str], str] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _checkpoint_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="basketworks-"))
    return sc.getCheckpointDir()


def application_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the checkpoint folder, creating it on first use."""
    key = (spark.sparkContext.applicationId, _checkpoint_folder(spark))
    if key not in _application_folders:
        folder = OwnedFolder(spark, key[1], "basketworks")
        folder.remove_on_exit()
        _application_folders[key] = folder.path
    return _application_folders[key]


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage, deleted when the application or enclosing scope exits."""
    parent = _scope.get() or application_folder(spark)
    return f"{parent}/{unique_folder_name(label)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that it doesn't accumulate across loads."""
    folder = OwnedFolder(spark, application_folder(spark), "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def release_finished_jobs(spark: SparkSession) -> None:
    """Trigger garbage collection so that Spark cleans up unreferenced plans, broadcasts and shuffle files.

    Spark detects them only after a garbage collection, and its own periodic GC runs just every 30 minutes.
    """
    gc.collect()
    spark._jvm.System.gc()


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return a DataFrame that reads it back."""
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    with (
        open_partitions(spark, _MAX_OPEN_PARTITIONS) if partition_by else nullcontext()
    ):
        df.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(path)


def materialize_observed(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and also return the given aggregates, plus the row count under the key ``rows``."""
    observed_df, observation = attach_observation(df, **aggregates)
    return materialize(observed_df), observation.get


class IterationState:
    """Checkpointed state of an iterative algorithm. Each step's table is deleted once the next is written."""

    def __init__(self, spark: SparkSession):
        self._parent = scratch_path(spark, "steps")
        self._latest: OwnedFolder | None = None

    def store(
        self, df: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialize like ``materialize_observed``, then delete the previous step, invalidating its DataFrame."""
        spark = df.sparkSession
        folder = OwnedFolder(spark, self._parent, "step")
        observed_df, observation = attach_observation(df, **aggregates)
        observed_df.write.parquet(f"{folder.path}/rows")
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return (
            spark.read.schema(df.schema).parquet(f"{folder.path}/rows"),
            observation.get,
        )
