"""Shared input readers and setup helpers for queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketworks.operators.prepare import AttributionRules
from basketworks.operators.sales import ORDER_DETAILS, DerivedSales
from basketworks.operators.silver import clean_gifts, clean_tables, clean_transactions
from basketworks.plans.warehouse import Warehouse, initialize_warehouse
from basketworks.sources.inputs import read_bronze_history, read_input
from basketworks.sources.scratch import materialize, scratch_path


def read_rules(spark: SparkSession, data_dir: str) -> AttributionRules:
    """Read the traffic attribution rules from the input tables."""
    table_names = ("channel_keywords", "channel_groups", "declared_sources")
    return AttributionRules(
        *(read_input(spark, data_dir, name) for name in table_names)
    )


def read_bronze(
    spark: SparkSession, data_dir: str, *feeds: str
) -> dict[str, DataFrame]:
    """Read the given Bronze feeds (default: all), treating all deliveries as a single load."""
    history = read_bronze_history(spark, data_dir, *feeds)
    return {feed: df.drop("load_date") for feed, df in history.items()}


def read_bronze_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the Bronze transactions table."""
    return read_bronze(spark, data_dir, "transactions")["transactions"]


def derive_sales(
    spark: SparkSession, data_dir: str, *details: str, gifts: bool = False
) -> DerivedSales:
    """Build a sales model from cleaned transactions, materializing only the columns needed for ``details``."""
    transactions_df = clean_transactions(
        read_bronze_transactions(spark, data_dir)
    ).selectExpr(*DerivedSales.columns_for(*details))
    gifts_df = (
        clean_gifts(read_input(spark, data_dir, "bronze_gifts")) if gifts else None
    )
    return DerivedSales(materialize(transactions_df), gifts_df)


def materialize_baskets(
    spark: SparkSession, data_dir: str, *order_columns: str
) -> DataFrame:
    """Materialize basket items in a scratch table for analyses that read them multiple times."""
    details = [name for name in order_columns if name in ORDER_DETAILS]
    return materialize(
        derive_sales(spark, data_dir, *details).basket_items(*order_columns)
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch storage."""
    return initialize_warehouse(spark, scratch_path(spark, "warehouse"))


def create_warehouse_with_silver(
    spark: SparkSession, data_dir: str, *feeds: str
) -> Warehouse:
    """Create a warehouse and load Silver with cleaned rows from the given feeds (default: all)."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace("silver", clean_tables(read_bronze(spark, data_dir, *feeds)))
    return warehouse
