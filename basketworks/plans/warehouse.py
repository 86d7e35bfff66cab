"""A warehouse on shared storage, with its layers, run log and SQL views."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.concurrency import run_concurrently
from basketworks.model import AUDIT_FIELDS, LAYERS, RETIRED_COLUMNS, RETIRED_TABLES
from basketworks.operators.baskets import pair_metrics
from basketworks.operators.joins import union_with_label
from basketworks.operators.reports import order_products
from basketworks.operators.sales import StoredSales
from basketworks.sources.files import StoragePath, unique_folder_name
from basketworks.sources.snapshots import Snapshot, StoredTable, empty_table

PAIR_VIEW = "basket_pairs"
ORDER_PRODUCTS_VIEW = "order_products"
# Per-layer session config key that records which warehouse the views point to.
_VIEW_CONFIG_KEY = "basketworks.views.{}"

RUN_SCHEMA = (
    "load_date date, fingerprint string, started_at timestamp, seconds double, status string, error string, "
    "steps array<struct<layer: string, rows: map<string, bigint>, "
    "set_aside: map<string, bigint>, seconds: double>>, "
    "gold_rows map<string, bigint>"
)


class MissingTablesError(RuntimeError):
    """Raised when a layer is missing tables because the warehouse has not been initialized."""


def quarantine_table_name(table: str) -> str:
    """Return the name of the table holding the rows rejected from ``table`` by the latest load."""
    return f"quarantine_{table}"


@dataclass(frozen=True)
class Warehouse:
    """The Bronze, Silver and Gold layers under ``location``. Each layer is published atomically."""

    spark: SparkSession
    location: str

    def snapshot(self, layer: str) -> Snapshot:
        """Return the layer's latest published snapshot without checking for missing tables."""
        latest = Snapshot.latest(self.spark, f"{self.location}/{layer}")
        return replace(latest, on_publish=partial(self._move_views_on, layer))

    def layer(self, layer: str) -> Snapshot:
        """Return the layer's latest snapshot, raising ``MissingTablesError`` if any table is missing."""
        snapshot = self.snapshot(layer)
        missing_tables = [name for name in LAYERS[layer] if name not in snapshot.tables]
        if missing_tables:
            raise MissingTablesError(
                f"{snapshot.root} lacks {', '.join(missing_tables)}; run the setup first"
            )
        return snapshot

    def tables(self, layer: str) -> dict[str, DataFrame]:
        """Return the layer's tables by name, all read from the same snapshot."""
        snapshot = self.layer(layer)
        return {name: snapshot.read(name) for name in LAYERS[layer]}

    def rows(self, layer: str) -> dict[str, int]:
        """Return the row count of each table in the layer, as recorded at write time."""
        stored_tables = self.snapshot(layer).tables
        return {
            name: stored_tables[name].rows
            for name in LAYERS[layer]
            if name in stored_tables
        }

    def replace(
        self, layer: str, tables: Mapping[str, DataFrame], **metadata: Any
    ) -> None:
        """Atomically overwrite the given tables in the layer."""
        snapshot = self.layer(layer)

        def stage_table(name: str) -> StoredTable:
            columns = [field.name for field in LAYERS[layer][name].stored_fields]
            return snapshot.stage(name, tables[name].selectExpr(*columns))

        snapshot.publish(run_concurrently(self.spark, tables, stage_table), **metadata)

    def quarantine(self, layer: str, table: str) -> DataFrame:
        """Return the table's quarantined rows from the layer's latest load."""
        return self.layer(layer).read(quarantine_table_name(table))

    def inventory(self, *layers: str) -> DataFrame:
        """Return non-audit column counts and row counts per table for the given layers (default: all)."""
        audit_columns = {field.name for field in AUDIT_FIELDS}

        def summarize_table(df: DataFrame) -> DataFrame:
            column_count = F.lit(len(set(df.columns) - audit_columns)).alias(
                "column_count"
            )
            return df.agg(column_count, F.count("*").alias("row_count"))

        def summarize_layer(layer: str) -> DataFrame:
            return union_with_label(
                {name: summarize_table(df) for name, df in self.tables(layer).items()},
                "table_name",
            )

        return union_with_label(
            {layer: summarize_layer(layer) for layer in layers or LAYERS}, "layer"
        )

    def sales(self) -> StoredSales:
        """Return the sales model backed by the current Gold snapshot, for reporting and analysis."""
        return StoredSales(self.layer("gold").read, self.rows("gold"))

    def expose_views(self, *layers: str) -> None:
        """Register temp views, such as ``gold_dim_order``, for the given layers (default: all).

        Gold also gets the non-materialized views ``basket_pairs`` and ``order_products``. Views are
        session-scoped and are refreshed whenever this session publishes a load.
        """
        for layer in layers or LAYERS:
            tables = self.tables(layer)
            self.spark.conf.set(_VIEW_CONFIG_KEY.format(layer), self.location)
            for name, df in tables.items():
                df.createOrReplaceTempView(f"{layer}_{name}")
            if layer == "gold":
                sales = StoredSales(tables.__getitem__, self.rows(layer))
                pair_metrics(sales.basket_items()).createOrReplaceTempView(PAIR_VIEW)
                order_products(sales).createOrReplaceTempView(ORDER_PRODUCTS_VIEW)

    def _move_views_on(self, layer: str) -> None:
        if self.spark.conf.get(_VIEW_CONFIG_KEY.format(layer), None) == self.location:
            self.expose_views(layer)

    def record_run(self, run: Mapping[str, Any]) -> None:
        """Append an entry matching ``RUN_SCHEMA`` to the run log."""
        StoragePath(
            self.spark, f"{self.location}/runs/{unique_folder_name('run')}.json"
        ).create_json(run)

    def runs(self) -> DataFrame:
        """Return the run log: one row per refresh, with its status, row counts and timings."""
        folder = f"{self.location}/runs"
        if not StoragePath(self.spark, folder).exists():
            return empty_table(self.spark, RUN_SCHEMA)
        return self.spark.read.json(folder, RUN_SCHEMA, multiLine=True)


def initialize_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Create any missing layers and empty tables with their schemas, leaving existing ones unchanged."""
    warehouse = Warehouse(spark, location)
    for layer, tables in LAYERS.items():
        snapshot = warehouse.snapshot(layer)
        missing_tables = {
            name: StoredTable(tables[name].schema)
            for name in tables
            if name not in snapshot.tables
        }
        if missing_tables:
            # Empty tables correspond to version 1 of the upstream layer, its initial empty snapshot.
            snapshot.publish(missing_tables, built_from=1)
    return warehouse


def migrate(warehouse: Warehouse) -> list[str]:
    """Atomically drop retired columns and tables from Gold and return the affected table names."""
    gold = warehouse.snapshot("gold")
    changes: dict[str, StoredTable | None] = {
        name: None for name in RETIRED_TABLES if name in gold.tables
    }
    for name in RETIRED_COLUMNS.keys() & gold.tables.keys():
        df = gold.read(name)
        if set(RETIRED_COLUMNS[name]) & set(df.columns):
            changes[name] = gold.stage(name, df.drop(*RETIRED_COLUMNS[name]))
    if changes:
        gold.publish(changes)
    return sorted(changes)
