"""Replay stored tables through a streaming job, to backfill it or compare it with a batch job."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.concurrency import run_concurrently
from basketworks.sources.files import StoragePath, open_partitions
from basketworks.sources.scratch import scratch_path
from basketworks.streaming.runner import read_landing


def replay(
    spark: SparkSession, tables: Mapping[str, DataFrame], num_waves: int = 3
) -> Iterator[dict[str, DataFrame]]:
    """Split each table into partitions (waves) and land one at a time, yielding the streams after each.

    The caller runs its job on every yield, so the job is stopped and resumed between waves.
    """
    root = scratch_path(spark, "replay")

    def write_waves(name: str) -> None:
        with_wave_df = tables[name].withColumn(
            "wave", F.monotonically_increasing_id() % num_waves
        )
        with_wave_df.write.parquet(f"{root}/waiting/{name}", partitionBy="wave")
        StoragePath(spark, f"{root}/landed/{name}").make_folder()

    with open_partitions(spark, num_waves):
        run_concurrently(spark, tables, write_waves)
    streams = {
        name: read_landing(spark, f"{root}/landed/{name}", df.schema.toDDL())
        for name, df in tables.items()
    }
    for wave in range(num_waves):
        for name in tables:
            staged_path = StoragePath(spark, f"{root}/waiting/{name}/wave={wave}")
            if staged_path.exists():
                staged_path.move_to(f"{root}/landed/{name}/wave-{wave}")
        yield streams
