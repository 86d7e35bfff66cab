"""Schemas and readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from basketworks.model import BRONZE, ORDER_EXPORT

INPUT_SCHEMAS = {
    **{
        f"bronze_{name}": f"{table.schema}, load_date date"
        for name, table in BRONZE.items()
    },
    "order_export": ORDER_EXPORT.schema,
    "export_workbooks": "file_path string, file_bytes binary",
    "feed_files": "file_path string, feed string, file_text string",
    "stored_customers": "customer_id bigint, customer_email string, customer_name string",
    "product_taxonomy": "entry_no bigint, product_name string, category string, sub_category string",
    "channel_keywords": "priority bigint, keyword string, channel string",
    "channel_groups": "channel string, traffic_source string",
    "declared_sources": "declared_source string, traffic_source string",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_bronze_history(
    spark: SparkSession, data_dir: str, *feeds: str
) -> dict[str, DataFrame]:
    """Read the full Bronze history, including load_date, for the given feeds (all by default)."""
    return {
        feed: read_input(spark, data_dir, f"bronze_{feed}") for feed in feeds or BRONZE
    }


def load_dates(*dfs: DataFrame) -> list[date]:
    """Return the distinct load dates across the DataFrames in ascending order."""
    dates_df = reduce(DataFrame.union, (df.select("load_date") for df in dfs))
    return sorted(row.load_date for row in dates_df.distinct().collect())
