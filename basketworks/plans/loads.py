"""Layer loads: CSV feeds to Bronze, Bronze to Silver, and Silver to Gold.

Each load checks that its tables exist before writing, publishes its layer atomically, and propagates
failures to the caller. Each layer records the upstream layer version it was built from.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.concurrency import run_concurrently
from basketworks.model import BRONZE, SILVER
from basketworks.operators.silver import clean_gifts, clean_tables, clean_transactions
from basketworks.plans.gold_load import (
    SOURCE_COLUMNS,
    ConstraintError,
    GoldLoad,
    resolve_table_dependencies,
)
from basketworks.plans.warehouse import Warehouse, quarantine_table_name
from basketworks.sources.deliveries import Delivery
from basketworks.sources.feeds import screen_feed
from basketworks.sources.inputs import load_dates
from basketworks.sources.scratch import materialize, scratch_scope
from basketworks.sources.snapshots import Snapshot, StoredTable

log = logging.getLogger(__name__)

REJECTS_SCHEMA = "file_path string, reason string, record string"


@dataclass(frozen=True)
class LoadReport:
    """Duration of a load and the resulting stored and quarantined row counts per table."""

    layer: str
    rows: Mapping[str, int]
    set_aside: Mapping[str, int]
    seconds: float


def get_load_date(snapshot: Snapshot) -> date | None:
    """Return the load date from a snapshot's metadata, or None if it is not set."""
    iso_date = snapshot.notes.get("load_date")
    return date.fromisoformat(iso_date) if iso_date else None


def _build_load_report(
    warehouse: Warehouse,
    layer: str,
    start_time: float,
    reject_counts: Mapping[str, int],
) -> LoadReport:
    report = LoadReport(
        layer, warehouse.rows(layer), reject_counts, time.monotonic() - start_time
    )
    log.info(
        "loaded %s in %.1f s: %s, set aside: %s",
        layer,
        report.seconds,
        report.rows,
        reject_counts,
    )
    return report


def _stage_feed(
    bronze: Snapshot, feed: str, folder: str | None, tolerated: Collection[str]
) -> dict[str, StoredTable]:
    """Stage a feed's Bronze and quarantine tables as two partitions of a single write."""
    table, partition_counts = BRONZE[feed], {}
    if folder:
        is_rejected = F.col("reason").isNotNull() & ~F.col("reason").isin(*tolerated)
        reject_columns = [
            F.when(is_rejected, F.col(name)).alias(name)
            for name in ("file_path", "reason", "record")
        ]
        records = screen_feed(bronze.spark, folder, table)
        records = records.select(
            *table.columns, *reject_columns, is_rejected.cast("int").alias("rejected")
        )
        partition_counts = bronze.stage(feed, records, partition_by="rejected").folders
    accepted, rejected = (
        {path: count for path, count in partition_counts.items() if path.endswith(flag)}
        for flag in "01"
    )
    return {
        feed: StoredTable(table.schema, accepted),
        quarantine_table_name(feed): StoredTable(REJECTS_SCHEMA, rejected),
    }


def load_bronze(
    warehouse: Warehouse,
    delivery: Delivery,
    strict: bool = False,
    tolerated: Collection[str] = (),
) -> LoadReport:
    """Overwrite Bronze with a delivery's records, leaving their values unchanged.

    Invalid records are quarantined with their file path and rejection reason, unless the reason is in
    ``tolerated``. If ``strict``, they raise ``ConstraintError`` instead and Bronze is left unchanged.
    """
    start_time = time.monotonic()
    bronze = warehouse.layer("bronze")
    fingerprint = delivery.fingerprint(warehouse.spark)

    def stage_feed(feed: str) -> dict[str, StoredTable]:
        return _stage_feed(bronze, feed, delivery.folders.get(feed), tolerated)

    with scratch_scope(warehouse.spark):
        tables_by_feed = run_concurrently(warehouse.spark, BRONZE, stage_feed)
    staged = {
        name: table
        for tables in tables_by_feed.values()
        for name, table in tables.items()
    }
    rejects = {feed: staged[quarantine_table_name(feed)] for feed in BRONZE}
    for feed, rejected in rejects.items():
        if strict and rejected.rows:
            path, reason, _ = bronze.scan(rejected).first()
            raise ConstraintError(
                f"{feed} has {rejected.rows} bad records, such as a {reason} in {path}"
            )
    bronze.publish(staged, load_date=delivery.load_date, fingerprint=fingerprint)
    return _build_load_report(
        warehouse,
        "bronze",
        start_time,
        {feed: rejected.rows for feed, rejected in rejects.items()},
    )


def load_silver(warehouse: Warehouse) -> LoadReport:
    """Overwrite Silver with cleaned and deduplicated Bronze rows."""
    start_time = time.monotonic()
    bronze = warehouse.layer("bronze")
    with scratch_scope(warehouse.spark):
        cleaned_tables = clean_tables({name: bronze.read(name) for name in BRONZE})
        warehouse.replace(
            "silver",
            cleaned_tables,
            built_from=bronze.version,
            load_date=get_load_date(bronze),
        )
    return _build_load_report(warehouse, "silver", start_time, {})


def begin_gold_load(
    warehouse: Warehouse, silver: Snapshot, strict: bool = False
) -> GoldLoad:
    """Create a ``GoldLoad`` from the given Silver snapshot without staging any tables."""
    tables = {name: silver.read(name) for name in SILVER}
    return GoldLoad(warehouse.layer("gold"), tables, get_load_date(silver), strict)


def load_gold(warehouse: Warehouse, strict: bool = False) -> LoadReport:
    """Atomically merge Silver into the ten dimensions and overwrite both fact tables.

    Products without a name and orders without a date are quarantined. If ``strict``, they raise
    ``ConstraintError`` instead, as does any key constraint violation, and Gold is left unchanged.
    """
    start_time = time.monotonic()
    silver = warehouse.layer("silver")
    load = begin_gold_load(warehouse, silver, strict)
    with scratch_scope(warehouse.spark):
        load.stage()
    load.publish(built_from=silver.version, load_date=get_load_date(silver))
    return _build_load_report(warehouse, "gold", start_time, load.set_aside)


def backfill_dimensions(
    warehouse: Warehouse, history: Mapping[str, DataFrame], table_names: Iterable[str]
) -> None:
    """Merge historical deliveries, oldest first, into only the given dimensions and their dependencies.

    ``history`` contains Bronze transactions and, if needed, gifts, each with a load_date column.
    Transactions are cleaned in a single pass, and the dimensions are published after each delivery.
    """
    table_names = resolve_table_dependencies(table_names)
    columns = sorted(
        {"order_id", "load_date"}.union(*(SOURCE_COLUMNS[name] for name in table_names))
    )
    cleaned_df = clean_transactions(history["transactions"], within=["load_date"])
    transactions_df = materialize(cleaned_df.select(*columns), partition_by="load_date")
    for load_date in load_dates(*history.values()):
        matches_load_date = F.col("load_date") == load_date
        silver = {"transactions": transactions_df.filter(matches_load_date)}
        if "gifts" in history:
            silver["gifts"] = clean_gifts(history["gifts"].filter(matches_load_date))
        load = GoldLoad(warehouse.layer("gold"), silver, load_date)
        with scratch_scope(warehouse.spark):
            load.stage(table_names)
        load.publish(load_date=load_date)
