"""Approximate aggregations using fixed-size, mergeable sketches. Each task shuffles one sketch per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.functions.dates import month_start, explode_periods
from basketworks.operators.checks import aggregate_metrics
from basketworks.operators.sales import Sales

# 2^14 HyperLogLog registers take at most 16 KB and give a standard error of 0.8%.
REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

IDENTIFYING_COLUMNS = (
    "order_id",
    "product_name",
    "customer_email",
    "product_category",
    "manufacturer",
    "order_status",
    "traffic_source",
    "payment_method",
    "province",
    "district",
    "product_version",
)


def distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch of a column's distinct non-null values.

    The values are hashed first, because the sketch ignores empty strings and supports few data types.
    """
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), REGISTER_BITS
    )


def estimate_cardinalities(
    df: DataFrame, columns: Sequence[str] = IDENTIFYING_COLUMNS
) -> DataFrame:
    """Estimate each column's distinct count in one pass, returning (column_name, distinct_estimate)."""
    estimates = {name: F.hll_sketch_estimate(distinct_sketch(name)) for name in columns}
    return aggregate_metrics(df, estimates).toDF("column_name", "distinct_estimate")


def build_monthly_reach_sketches(sales: Sales) -> DataFrame:
    """Count active orders that have a customer and sketch those customers, per traffic source and month."""
    orders = sales.active_orders("customer_email", "traffic_source").filter(
        "customer_email IS NOT NULL"
    )
    return orders.groupBy(
        "traffic_source", month_start("order_date").alias("month_start")
    ).agg(
        F.count("*").alias("order_count"),
        distinct_sketch("customer_email").alias("customers"),
    )


def estimate_reach_by_period(monthly_sketches: DataFrame) -> DataFrame:
    """Roll up ``build_monthly_reach_sketches`` to order counts and customer estimates by month, year and overall."""
    periods = monthly_sketches.select(
        "*", explode_periods("month_start", "month", "year", "all")
    )
    return periods.groupBy("traffic_source", "period_kind", "period_start").agg(
        F.sum("order_count").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customer_estimate"),
    )


def estimate_order_value_quantiles(
    sales: Sales, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate order value percentiles for each traffic source."""
    quantiles = F.percentile_approx(
        "amount_received", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        sales.order_totals("traffic_source")
        .groupBy("traffic_source")
        .agg(F.count("*").alias("order_count"), quantiles.alias("order_value"))
        .withColumn("pct", F.lit(list(percentiles)))
        .select(
            "traffic_source",
            "order_count",
            F.inline(F.arrays_zip("pct", "order_value")),
        )
        .select("traffic_source", "pct", "order_count", "order_value")
    )
