"""Queries for individual Silver and Gold tables, built in one full load or incrementally per delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.concurrency import run_concurrently
from basketworks.functions.dates import date_id
from basketworks.model import DIMENSIONS, MEASURES, ORDER_ATTRIBUTES, PRODUCT_KEY
from basketworks.operators import gold
from basketworks.operators.joins import lookup, union_with_label
from basketworks.operators.merge import to_dimension_rows
from basketworks.operators.ranking import add_row_numbers
from basketworks.operators.sales import (
    ORDER_DETAILS,
    GEOGRAPHY_COLUMNS,
    PRODUCT_COLUMNS,
    StoredSales,
)
from basketworks.operators.silver import clean_gifts, clean_shipping, clean_transactions
from basketworks.plans.loads import backfill_dimensions
from basketworks.queries.context import (
    derive_sales,
    create_scratch_warehouse,
    read_bronze_transactions,
)
from basketworks.sources.inputs import read_bronze_history, read_input
from basketworks.sources.scratch import materialize

NAMED_ORDER_COLUMNS = (
    "order_id",
    "date_id",
    "customer_email",
    *GEOGRAPHY_COLUMNS,
    *ORDER_ATTRIBUTES,
)


def silver_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned and typed sale lines, deduplicated by order and product name."""
    return clean_transactions(read_bronze_transactions(spark, data_dir))


def silver_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trimmed gift lines, dropping those without a name."""
    return clean_gifts(read_input(spark, data_dir, "bronze_gifts"))


def silver_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipping lines with the fee cast to the money type, dropping negative fees."""
    return clean_shipping(read_input(spark, data_dir, "bronze_shipping"))


def _assign_initial_ids(name: str, members: DataFrame) -> DataFrame:
    """Assign dimension members the surrogate keys they would get in an initial load."""
    return add_row_numbers(
        members, DIMENSIONS[name].match_key, DIMENSIONS[name].generated_id
    )


def gold_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions, provinces and districts with their surrogate keys and parent keys."""
    locations = materialize(gold.places(silver_transactions(spark, data_dir)))
    regions = _assign_initial_ids("dim_region", gold.regions(locations))
    provinces = _assign_initial_ids(
        "dim_province", gold.resolve_province_keys(regions, locations)
    )
    districts = _assign_initial_ids(
        "dim_district", gold.resolve_district_keys(provinces, locations)
    )
    provinces = lookup(provinces, regions, ["region_id"])
    districts = lookup(districts, provinces, ["province_id"])
    levels = {
        "district": districts.withColumnsRenamed(
            {"district_id": "member_id", "province_id": "parent_id"}
        ),
        "province": provinces.withColumnsRenamed(
            {"province_id": "member_id", "region_id": "parent_id"}
        ),
        "region": regions.withColumnRenamed("region_id", "member_id"),
    }
    return union_with_label(levels, "geo_level").select(
        "geo_level", "region_name", *GEOGRAPHY_COLUMNS, "member_id", "parent_id"
    )


def gold_name_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return manufacturers, categories and gifts with their surrogate keys."""
    lines = silver_transactions(spark, data_dir)
    product_attributes = materialize(
        lines.select("manufacturer", "product_category").distinct()
    )
    members = {
        "manufacturer": gold.manufacturers(product_attributes),
        "category": gold.categories(product_attributes),
        "gift": gold.gift_names(silver_gifts(spark, data_dir)),
    }

    def assign_member_ids(entity: str) -> DataFrame:
        return _assign_initial_ids(f"dim_{entity}", members[entity]).toDF(
            "member_name", "member_id"
        )

    return union_with_label(
        run_concurrently(spark, members, assign_member_ids), "dimension"
    )


def gold_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one customer per email address, with surrogate keys assigned in email order."""
    customers = gold.customers(silver_transactions(spark, data_dir))
    return _assign_initial_ids("dim_customer", customers).select(
        *DIMENSIONS["dim_customer"].columns
    )


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension, covering every day from the first order date to the last."""
    return gold.calendar(silver_transactions(spark, data_dir))


def gold_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one product per name and version, with its most frequent category and manufacturer."""
    products = gold.products(silver_transactions(spark, data_dir)).filter(
        "product_name IS NOT NULL"
    )
    return _assign_initial_ids("dim_product", products).select(
        "product_id", *PRODUCT_COLUMNS
    )


def gold_dim_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per dated order, built from its first line, with customer and district where known."""
    orders = derive_sales(spark, data_dir, *ORDER_DETAILS).orders(*ORDER_DETAILS)
    return orders.withColumn("date_id", date_id("order_date")).select(
        *NAMED_ORDER_COLUMNS
    )


def gold_fact_order_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measures of the cleaned lines that match both a product and an order."""
    sales = derive_sales(spark, data_dir)
    lines = sales.lines_of(
        sales.orders(), _assign_initial_ids("dim_product", sales.products())
    )
    return lines.select("order_id", "product_id", *PRODUCT_KEY, *MEASURES)


def gold_fact_gift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row, with a surrogate key, for each gift line that matches an order."""
    gifts = silver_gifts(spark, data_dir)
    orders = gold.get_first_line_per_order(silver_transactions(spark, data_dir)).filter(
        "order_date IS NOT NULL"
    )
    dim_gift = _assign_initial_ids("dim_gift", gold.gift_names(gifts))
    return lookup(gold.build_gift_facts(gifts, dim_gift, orders), dim_gift, ["gift_id"])


def _backfill(
    spark: SparkSession, data_dir: str, names: list[str], *feeds: str
) -> StoredSales:
    warehouse = create_scratch_warehouse(spark)
    backfill_dimensions(warehouse, read_bronze_history(spark, data_dir, *feeds), names)
    return warehouse.sales()


def merge_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery into the customers stored from prior years and return each customer's merge outcome."""
    warehouse = create_scratch_warehouse(spark)
    dimension = DIMENSIONS["dim_customer"]
    existing_customers = to_dimension_rows(
        dimension, read_input(spark, data_dir, "stored_customers")
    )
    warehouse.replace("gold", {dimension.name: existing_customers})
    backfill_dimensions(
        warehouse,
        read_bronze_history(spark, data_dir, "transactions"),
        [dimension.name],
    )
    outcome = (
        F.when(F.col("first_load").isNotNull(), "inserted")
        .when(F.col("update_count") > 0, "updated")
        .otherwise("unchanged")
    )
    customers = warehouse.layer("gold").read(dimension.name)
    return customers.select(
        *dimension.columns, outcome.alias("outcome"), "update_count"
    )


def merge_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery's products, applying category and manufacturer changes."""
    products = _backfill(spark, data_dir, ["dim_product"], "transactions").with_names(
        "dim_product"
    )
    return products.select("product_id", *PRODUCT_COLUMNS, "first_load", "update_count")


def merge_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery's orders, so that cancellations and corrections replace earlier values."""
    orders = _backfill(spark, data_dir, ["dim_order"], "transactions").with_names(
        "dim_order"
    )
    return orders.select(*NAMED_ORDER_COLUMNS, "first_load", "update_count")


def merge_insert_only_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivery into the seven insert-only dimensions and return their final members."""
    names = [
        name for name, dimension in DIMENSIONS.items() if not dimension.overwritten
    ]
    sales = _backfill(spark, data_dir, names, "transactions", "gifts")

    def read_members(name: str) -> DataFrame:
        dimension = DIMENSIONS[name]
        column_renames = {
            dimension.natural_key[0]: "member_name",
            dimension.primary_key[0]: "member_id",
        }
        members = sales.with_names(name).withColumnsRenamed(column_renames)
        return members.withColumn("member_name", F.col("member_name").cast("string"))

    all_members = union_with_label(
        {name.removeprefix("dim_"): read_members(name) for name in names}, "dimension"
    )
    return all_members.select(
        "dimension",
        "member_name",
        "province_name",
        "region_name",
        "first_load",
        "member_id",
    )
