"""Strict batch ingestion of multiple deliveries, each loaded or rejected in full."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.concurrency import run_concurrently
from basketworks.model import BRONZE
from basketworks.operators.joins import lookup, union_with_label
from basketworks.plans.warehouse import Warehouse
from basketworks.sources.deliveries import Delivery
from basketworks.sources.feeds import is_data_file, screen_feed
from basketworks.sources.scratch import materialize, materialize_observed

_ROW_COUNT_COLUMNS = {
    "transactions": "transaction_rows",
    "gifts": "gift_rows",
    "shipping": "shipping_rows",
}


@dataclass(frozen=True)
class IngestionResult:
    """The ingestion status and errors for each delivery."""

    outcomes: DataFrame
    """One row per delivery: delivery, status, bad_records, and the row count loaded into each Bronze table."""
    faults: DataFrame
    """One row per failure cause: delivery, feed, file_path, reason and records."""


def _delivery_name() -> Column:
    return F.regexp_extract("file_path", r"(?s)\A(.*)/", 1)


def _build_file_listing(warehouse: Warehouse, source: Delivery) -> DataFrame:
    files = [
        {"feed": feed, "file_path": file.path}
        for feed, file in source.files(warehouse.spark)
        if is_data_file(file.path)
    ]
    table = pa.Table.from_pylist(
        files, pa.schema({"feed": pa.string(), "file_path": pa.string()})
    )
    return warehouse.spark.createDataFrame(table).selectExpr(
        "*", "string(NULL) AS reason", "0 AS records"
    )


def ingest_deliveries(warehouse: Warehouse, source: Delivery) -> IngestionResult:
    """Overwrite Bronze with the valid deliveries in ``source``, or leave it unchanged if there are none.

    The files in each feed's ``<feed>/<name>/`` subfolder form the delivery of that name. Its status is
    ``incomplete`` if a feed has no file, else ``refused`` if any record violates a Bronze type,
    not-null or length constraint, and otherwise ``loaded``. The files are parsed only once.
    """
    spark = warehouse.layer("bronze").spark

    def parse_feed(feed: str) -> DataFrame:
        return materialize(
            screen_feed(spark, source.folders[feed], BRONZE[feed]).drop("record")
        )

    parsed_feeds = run_concurrently(spark, source.folders, parse_feed)
    entries = _build_file_listing(warehouse, source)
    if parsed_feeds:
        entries = entries.union(
            union_with_label(parsed_feeds, "feed").select(
                "feed", "file_path", "reason", F.lit(1)
            )
        )
    record_counts = entries.groupBy("feed", "file_path", "reason").agg(
        F.sum("records").alias("records")
    )
    record_counts = materialize(
        record_counts.select(_delivery_name().alias("delivery"), "*")
    )

    def count_records(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("records")).otherwise(0))

    missing_feeds = F.array_except(F.lit(list(BRONZE)), F.collect_set("feed"))
    bad_count = count_records(F.isnotnull("reason"))
    status = (
        F.when(F.size(missing_feeds) > 0, "incomplete")
        .when(bad_count > 0, "refused")
        .otherwise("loaded")
    )
    loaded_counts = [
        F.when(status == "loaded", count_records(F.col("feed") == feed))
        .otherwise(0)
        .alias(name)
        for feed, name in _ROW_COUNT_COLUMNS.items()
    ]
    delivery_summary = record_counts.groupBy("delivery").agg(
        status.alias("status"),
        bad_count.alias("bad_records"),
        *loaded_counts,
        missing_feeds.alias("lacking"),
    )
    outcomes, metrics = materialize_observed(
        delivery_summary, loaded=F.count_if(F.col("status") == "loaded")
    )
    if metrics["loaded"]:
        valid_deliveries = outcomes.filter("status = 'loaded'")
        labeled_feeds = {
            feed: df.withColumn("delivery", _delivery_name())
            for feed, df in parsed_feeds.items()
        }
        tables = {
            feed: lookup(df, valid_deliveries, ["delivery"], "left_semi")
            for feed, df in labeled_feeds.items()
        }
        warehouse.replace("bronze", tables, load_date=source.load_date)

    missing_feed_errors = outcomes.selectExpr(
        "delivery", "explode(lacking) AS feed", "'no_file' AS reason", "0L AS records"
    )
    errors = record_counts.filter("reason IS NOT NULL").unionByName(
        missing_feed_errors, allowMissingColumns=True
    )
    return IngestionResult(outcomes.drop("lacking"), errors)
