"""Sales reporting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketworks.operators import reports, sketches
from basketworks.operators.sales import GEOGRAPHY_COLUMNS, DerivedSales
from basketworks.plans.warehouse import ORDER_PRODUCTS_VIEW
from basketworks.queries.context import derive_sales
from basketworks.queries.tables import silver_shipping, silver_transactions
from basketworks.sources.scratch import materialize


def product_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average unit price of each product."""
    return reports.average_prices(derive_sales(spark, data_dir))


def order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a denormalized order line view for reporting, excluding cancelled and returned orders."""
    reports.order_products(derive_sales(spark, data_dir)).createOrReplaceTempView(
        ORDER_PRODUCTS_VIEW
    )
    return spark.table(ORDER_PRODUCTS_VIEW)


def order_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gift lines with their order's date, customer and status."""
    return reports.order_gifts(
        derive_sales(spark, data_dir, "customer_email", "customer_name", gifts=True)
    )


def revenue_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every calendar day, with rolling 7-day and year-to-date amounts received."""
    return reports.daily_revenue(derive_sales(spark, data_dir))


def revenue_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, quarter and year, with a year-over-year comparison."""
    return reports.compute_period_revenue(
        derive_sales(spark, data_dir, "customer_email")
    )


def revenue_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, recency and spend per customer, ranked by amount received."""
    return reports.compute_customer_revenue(
        derive_sales(spark, data_dir, "customer_email", "customer_name")
    )


def revenue_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by selling region, delivery province and district, with subtotals."""
    sales = derive_sales(spark, data_dir, *GEOGRAPHY_COLUMNS)
    return reports.compute_geography_revenue(sales, sales.transactions)


def revenue_by_product_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by category and manufacturer, with subtotals and a grand total."""
    return reports.compute_product_hierarchy_revenue(derive_sales(spark, data_dir))


def revenue_by_province_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by delivery province and category for inventory planning."""
    return reports.aggregate_sales_by(
        derive_sales(spark, data_dir, *GEOGRAPHY_COLUMNS),
        ["province_name", "category_name"],
    )


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, cancellations, revenue, gifts and shipping fees by traffic source and payment method."""
    sales = derive_sales(
        spark, data_dir, "traffic_source", "payment_method", gifts=True
    )
    return reports.compute_channel_revenue(sales, silver_shipping(spark, data_dir))


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per month and category."""
    return reports.find_best_sellers(derive_sales(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for monthly cohorts of new customers."""
    return reports.compute_customer_cohorts(
        derive_sales(spark, data_dir, "customer_email")
    )


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per traffic source by month, year and overall from stored monthly sketches."""
    monthly_sketches = sketches.build_monthly_reach_sketches(
        DerivedSales(silver_transactions(spark, data_dir))
    )
    return sketches.estimate_reach_by_period(materialize(monthly_sketches))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of order value per traffic source."""
    return sketches.estimate_order_value_quantiles(
        derive_sales(spark, data_dir, "traffic_source")
    )
