"""Shared streaming utilities: file sources and an exactly-once micro-batch sink."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from basketworks.sources.scratch import scratch_scope
from basketworks.sources.snapshots import Snapshot, StoredTable

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing(
    spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int = 10_000
) -> DataFrame:
    """Stream Parquet files from a landing folder and its subfolders, using a fixed schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(folder, recursiveFileLookup=True)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this block, unless the session configures another.

    These jobs have no watermark, so their state grows too large to keep on the JVM heap.
    """
    unset_keys = [
        key for key in _ROCKSDB_STATE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _ROCKSDB_STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    writer: DataStreamWriter, checkpoint_location: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if unset, processes the available data and stops."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(**trigger)
        .start()
    )


def maintain_tables(
    stream_df: DataFrame,
    folder: str,
    stage_tables: Callable[[Snapshot, DataFrame], Mapping[str, StoredTable]],
    interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the tables under ``folder`` from a stream.

    ``stage_tables`` computes the next table versions from the current snapshot and a micro-batch,
    which it must evaluate exactly once. The tables are published with the batch ID, so a batch that
    Spark replays after a crash is not applied twice.
    """
    spark = stream_df.sparkSession
    current = Snapshot.latest(spark, folder)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal current
        if batch_id <= current.notes.get("batch_id", -1):
            # This batch is already published, but it must still be evaluated to update the state store.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            current = current.publish(stage_tables(current, batch), batch_id=batch_id)

    with _use_rocksdb_state_store(spark):
        writer = stream_df.writeStream.outputMode("update").foreachBatch(apply_batch)
        return start(writer, f"{folder}/_progress", interval)


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()
