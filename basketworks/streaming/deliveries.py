"""Refresh the warehouse whenever a delivery arrives.

A delivery consists of many files across three feeds, and Gold may only be loaded once all of them
have arrived. After the last file, the sender therefore writes a marker file with a new name ending
in ``.ready`` to any of that day's folders. The marker may be empty.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketworks.plans.refresh import refresh_pending_deliveries
from basketworks.plans.warehouse import initialize_warehouse
from basketworks.sources.deliveries import find_dated_deliveries
from basketworks.sources.files import StoragePath
from basketworks.streaming.runner import start

log = logging.getLogger(__name__)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def refresh_on_arrival(
    spark: SparkSession,
    landing_folder: str,
    location: str,
    strict: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Watch a landing folder of dated feeds and load new and changed deliveries, oldest first.

    A delivery without a ready marker is logged and deferred. A rolled-back delivery is recorded and
    the stream continues. The warehouse log tracks processed deliveries, so a replayed batch is a no-op.
    """
    warehouse = initialize_warehouse(spark, location)
    StoragePath(spark, landing_folder).make_folder()

    def load_ready_deliveries(_new_files: DataFrame, _batch_id: int) -> None:
        ready_deliveries = []
        for delivery in find_dated_deliveries(spark, landing_folder):
            if delivery.is_ready(spark):
                ready_deliveries.append(delivery)
            else:
                log.warning(
                    "the delivery of %s is waiting for a .ready file",
                    delivery.load_date,
                )
        refresh_pending_deliveries(warehouse, ready_deliveries, strict)

    files_df = spark.readStream.load(
        landing_folder, "binaryFile", _FILE_SCHEMA, recursiveFileLookup=True
    )
    return start(
        files_df.writeStream.foreachBatch(load_ready_deliveries),
        f"{location}/_progress",
        interval,
    )
