"""Dimensional modelling: derive dimension and fact rows from one Silver load.

The first group of functions extracts dimension members by natural key. The second resolves natural keys to the
parent dimensions' surrogate keys. ``operators.merge`` then merges the members into the stored dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.functions.dates import calendar_columns, date_id
from basketworks.functions.text import (
    PLACEHOLDER,
    is_placeholder,
    null_to_empty,
    region_of,
)
from basketworks.model import MEASURES, ORDER_ATTRIBUTES, PRODUCT_KEY
from basketworks.operators.joins import lookup, split_lookup
from basketworks.operators.ranking import first_per_group, add_row_numbers


def places(transactions: DataFrame) -> DataFrame:
    """Return (region_name, province_name, district_name) for each distinct location, including nulls."""
    locations = transactions.select("branch", "province", "district").distinct()
    return locations.select(
        region_of(F.col("branch")).alias("region_name"),
        F.col("province").alias("province_name"),
        F.col("district").alias("district_name"),
    )


def regions(locations: DataFrame) -> DataFrame:
    """Return the distinct sales regions. An empty string is a valid name."""
    return locations.select("region_name").dropna().distinct()


def customers(transactions: DataFrame) -> DataFrame:
    """Return one customer per non-placeholder email address, with its lexicographically greatest name."""
    customer_lines = transactions.filter(~is_placeholder(F.col("customer_email")))
    # max() on strings uses a sort-based aggregate, so deduplicate the (email, name) pairs first.
    # Spark would optimize away a plain distinct here as redundant.
    name_variants = (
        customer_lines.groupBy("customer_email", "customer_name")
        .count()
        .filter("count > 0")
    )
    return name_variants.groupBy("customer_email").agg(
        F.max("customer_name").alias("customer_name")
    )


def manufacturers(transactions: DataFrame) -> DataFrame:
    """Return the distinct manufacturers, excluding the placeholder."""
    valid_lines = transactions.filter(F.col("manufacturer") != PLACEHOLDER)
    return valid_lines.select(
        F.col("manufacturer").alias("manufacturer_name")
    ).distinct()


def categories(transactions: DataFrame) -> DataFrame:
    """Return the distinct product categories, including placeholders."""
    return (
        transactions.select(F.col("product_category").alias("category_name"))
        .dropna()
        .distinct()
    )


def gift_names(gifts: DataFrame) -> DataFrame:
    """Return the distinct gift names, including those with no matching order."""
    return gifts.select("gift_name").distinct()


def calendar(transactions: DataFrame) -> DataFrame:
    """Generate one row per day from the first order date to the last."""
    date_range = transactions.agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last")
    )
    days = date_range.select(
        F.explode(F.sequence("first", "last")).alias("calendar_date")
    )
    return days.select(*calendar_columns(F.col("calendar_date")))


def with_product_key(transactions: DataFrame) -> DataFrame:
    """Replace a null product_version with an empty string to match the product key."""
    return transactions.withColumn("product_version", null_to_empty("product_version"))


def is_valid_product_line() -> Column:
    """Check whether a line has positive quantity and revenue, a category and a known manufacturer."""
    return (
        (F.col("quantity") > 0)
        & (F.col("revenue") > 0)
        & F.col("product_category").isNotNull()
        & (F.col("manufacturer") != PLACEHOLDER)
    )


def filter_product_lines(transactions: DataFrame) -> DataFrame:
    """Return the lines that qualify as a source for the product dimension."""
    return with_product_key(transactions).filter(is_valid_product_line())


def products(transactions: DataFrame) -> DataFrame:
    """Return each product with its most frequent category and manufacturer.

    The two are selected as a pair. Products without a name are retained for the caller to filter out.
    """
    attribute_counts = (
        filter_product_lines(transactions)
        .groupBy(
            *PRODUCT_KEY,
            F.col("product_category").alias("category_name"),
            F.col("manufacturer").alias("manufacturer_name"),
        )
        .count()
    )
    order_by = [F.desc("count"), "category_name", "manufacturer_name"]
    return first_per_group(attribute_counts, PRODUCT_KEY, order_by).drop("count")


def get_first_line_per_order(transactions: DataFrame) -> DataFrame:
    """Return the first line of each order, sorted by product name with nulls first.

    Orders without a date are retained for the caller to filter out. The catalogue bounds the lines per
    order, so they are repartitioned first to avoid each scan task sorting its entire input.
    """
    return first_per_group(
        transactions.repartition("order_id"), ["order_id"], ["product_name"]
    )


def resolve_province_keys(dim_region: DataFrame, locations: DataFrame) -> DataFrame:
    """Return (province_name, region_id) for each province and every region that delivers to it."""
    provinces = locations.select("province_name", "region_name").dropna().distinct()
    return lookup(provinces, dim_region, ["region_name"]).select(
        "province_name", "region_id"
    )


def resolve_district_keys(dim_province: DataFrame, locations: DataFrame) -> DataFrame:
    """Return (district_name, province_id) for each district and every province row matching its province name."""
    districts = locations.select("district_name", "province_name").dropna().distinct()
    return lookup(districts, dim_province, ["province_name"]).select(
        "district_name", "province_id"
    )


def resolve_product_keys(
    products_df: DataFrame, dim_category: DataFrame, dim_manufacturer: DataFrame
) -> DataFrame:
    """Look up each product's category_id and manufacturer_id."""
    return (
        products_df.transform(lookup, dim_category, ["category_name"])
        .transform(lookup, dim_manufacturer, ["manufacturer_name"])
        .select(*PRODUCT_KEY, "category_id", "manufacturer_id")
    )


def resolve_order_keys(
    orders: DataFrame,
    dim_customer: DataFrame,
    dim_district: DataFrame,
    dim_province: DataFrame,
) -> DataFrame:
    """Resolve each order's date_id and, where matched, its customer_id and district_id.

    A district may be stored under several regions. The lowest district_id is used because it
    stays stable across later loads.
    """
    districts = (
        lookup(dim_district, dim_province, ["province_id"])
        .groupBy(
            F.col("province_name").alias("province"),
            F.col("district_name").alias("district"),
        )
        .agg(F.min("district_id").alias("district_id"))
    )
    return (
        orders.transform(lookup, dim_customer, ["customer_email"], "left")
        .transform(lookup, districts, ["province", "district"], "left")
        .select(
            "order_id",
            date_id("order_date").alias("date_id"),
            "customer_id",
            "district_id",
            *ORDER_ATTRIBUTES,
        )
    )


def build_order_line_facts(
    transactions: DataFrame,
    dim_product: DataFrame,
    dim_order: DataFrame,
    product_count: int = 0,
) -> DataFrame:
    """Build fact rows with the measures of the lines that match both a product and an order.

    ``product_count`` is the row count of ``dim_product``, used to avoid broadcasting a large catalogue in full.
    """
    return (
        with_product_key(transactions)
        .transform(split_lookup, dim_product, PRODUCT_KEY, product_count)
        .transform(lookup, dim_order, ["order_id"], "left_semi")
        .select("order_id", "product_id", *MEASURES)
    )


def build_gift_facts(
    gifts: DataFrame, dim_gift: DataFrame, dim_order: DataFrame
) -> DataFrame:
    """Build one fact row, with a sequential id, per gift that has a matching order."""
    matched_gifts = (
        gifts.transform(lookup, dim_gift, ["gift_name"])
        .transform(lookup, dim_order, ["order_id"], "left_semi")
        .select("order_id", "gift_id")
    )
    gift_facts = add_row_numbers(matched_gifts, ["order_id", "gift_id"], "fact_gift_id")
    return gift_facts.select("fact_gift_id", "order_id", "gift_id")
