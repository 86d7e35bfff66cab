"""Reconciliation of raw Bronze sale lines against the order-line fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.functions.dates import month_start
from basketworks.functions.numbers import sum_money_columns, to_money
from basketworks.functions.text import null_to_empty
from basketworks.model import LINE_KEY, PRODUCT_KEY
from basketworks.operators.gold import with_product_key
from basketworks.operators.joins import lookup
from basketworks.operators.sales import Sales
from basketworks.operators.silver import clean_lines


def _build_signed_entries(
    lines: DataFrame, outcome: Column, sign: int = 1
) -> DataFrame:
    return lines.select(
        month_start("order_date").alias("month_start"),
        outcome.alias("outcome"),
        F.lit(sign).alias("row_count"),
        (to_money(F.col("revenue")) * sign).alias("revenue"),
    )


def reconcile_revenue(bronze: DataFrame, silver: DataFrame, sales: Sales) -> DataFrame:
    """Return row counts and revenue by month and outcome. Both sum to the Bronze totals.

    Every line with an order id is first counted as dropped by deduplication. The lines retained in
    Silver are then subtracted and added back under their actual outcome, which avoids numbering the
    duplicates within each key.
    """
    retained = with_product_key(silver)
    matched = lookup(
        clean_lines(bronze),
        retained.selectExpr(*LINE_KEY, "product_version AS kept_version"),
        LINE_KEY,
    )
    is_duplicate = null_to_empty("product_version") == F.col("kept_version")

    products = sales.products().selectExpr(*PRODUCT_KEY, "true AS has_product")
    orders = sales.orders().selectExpr("order_id", "true AS has_order")
    resolved = lookup(
        lookup(retained, products, PRODUCT_KEY, "left"), orders, ["order_id"], "left"
    )
    outcome = (
        F.when(F.isnull("has_product"), "no_product")
        .when(F.isnull("has_order"), "no_order")
        .otherwise("in_fact")
    )
    return (
        _build_signed_entries(bronze.filter("order_id IS NULL"), F.lit("no_order_id"))
        .union(
            _build_signed_entries(
                matched, F.when(is_duplicate, "duplicate").otherwise("other_version")
            )
        )
        .union(_build_signed_entries(retained, F.lit("duplicate"), sign=-1))
        .union(_build_signed_entries(resolved, outcome))
        .groupBy("month_start", "outcome")
        .agg(F.sum("row_count").alias("row_count"), *sum_money_columns("revenue"))
        .filter("row_count > 0")
    )
