"""Sales reports. Each covers only the lines of active orders unless stated otherwise."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketworks.functions.dates import month_name, month_start, explode_periods
from basketworks.functions.numbers import sum_money_columns, total
from basketworks.functions.orders import WITHDRAWN_STATUSES, is_active
from basketworks.functions.text import region_of
from basketworks.model import MEASURES, MONEY_TOTAL, PRODUCT_KEY
from basketworks.operators.gold import get_first_line_per_order
from basketworks.operators.joins import lookup, union_with_label
from basketworks.operators.ranking import rank_descending, top_n_per_group
from basketworks.operators.sales import (
    ORDER_DETAILS,
    GEOGRAPHY_COLUMNS,
    PRODUCT_COLUMNS,
    Sales,
)
from basketworks.sources.scratch import materialize


def _measure_aggs() -> list[Column]:
    quantity, *amounts = MEASURES
    return [total(quantity).alias(quantity), *sum_money_columns(*amounts)]


def _aggregate_with_subtotals(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    label_col: str,
    aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate over named grouping sets in one pass. The first level must include every grouping column."""
    columns = list(next(iter(levels.values())))
    grouped = df.groupingSets([list(keys) for keys in levels.values()], *columns)
    aggregated = grouped.agg(F.grouping_id().alias("_omitted"), *aggs)

    def get_grouping_id(keys: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )

    level_labels = [
        F.when(F.col("_omitted") == get_grouping_id(keys), name)
        for name, keys in levels.items()
    ]
    return aggregated.select(F.coalesce(*level_labels).alias(label_col), "*").drop(
        "_omitted"
    )


def aggregate_sales_by(sales: Sales, attributes: Sequence[str]) -> DataFrame:
    """Count orders and sum measures, grouped by the given order and product attributes."""
    lines = sales.active_lines(*(name for name in attributes if name in ORDER_DETAILS))
    order_count = F.count_distinct("order_id").alias("order_count")
    return lines.groupBy(*attributes).agg(order_count, *_measure_aggs())


def average_prices(sales: Sales) -> DataFrame:
    """Compute each product's unweighted mean unit price over paid lines, regardless of order status."""
    paid_lines = sales.lines_of(sales.orders(), sales.product_names()).filter(
        "quantity > 0 AND revenue > 0"
    )
    unit_price = F.col("revenue").cast("double") / F.col("quantity")
    return paid_lines.groupBy(*PRODUCT_KEY).agg(
        F.count("*").alias("line_count"), F.avg(unit_price).alias("avg_price")
    )


def order_products(
    sales: Sales, excluded_statuses: Sequence[str] = WITHDRAWN_STATUSES
) -> DataFrame:
    """Return denormalized order lines for reporting tools, omitting orders with a null or excluded status."""
    status = F.col("order_status")
    orders = sales.orders().filter(
        status.isNotNull() & ~status.isin(*excluded_statuses)
    )
    return sales.lines_of(orders, sales.products()).select(
        "order_id",
        "product_name",
        "category_name",
        "manufacturer_name",
        "order_date",
        F.year("order_date").alias("order_year"),
        month_name("order_date").alias("month_name"),
    )


def order_gifts(sales: Sales) -> DataFrame:
    """Return gifts from orders of any status, with the order date, status and customer, if known."""
    gifts = sales.gifts_of(sales.orders("customer_email"))
    return lookup(gifts, sales.customers(), ["customer_email"], "left").select(
        "order_id",
        "gift_name",
        "order_date",
        "order_status",
        "customer_email",
        "customer_name",
    )


def daily_revenue(sales: Sales) -> DataFrame:
    """Aggregate sales per calendar day, with rolling 7-day and year-to-date totals of amount received.

    The windows operate on one row per day, regardless of sales volume.
    """
    orders = sales.order_totals().withColumnRenamed("order_date", "calendar_date")
    daily_totals = (
        orders.unionByName(
            sales.calendar().select("calendar_date"), allowMissingColumns=True
        )
        .groupBy("calendar_date")
        .agg(F.count("order_id").alias("order_count"), *_measure_aggs())
    )
    # Copy each year's last six days into the next year's partition so its first 7-day windows are complete.
    calendar_year = F.year("calendar_date")
    lookahead_year = F.year(F.date_add("calendar_date", 6))
    by_year = daily_totals.withColumn(
        "year", F.explode(F.sequence(calendar_year, lookahead_year))
    )
    in_year = F.col("year") == calendar_year
    year_window = Window.partitionBy("year").orderBy("calendar_date")
    running_totals = {
        "received_7d": F.sum("amount_received").over(year_window.rowsBetween(-6, 0)),
        "received_ytd": F.sum(F.when(in_year, F.col("amount_received"))).over(
            year_window
        ),
    }
    money_totals = {
        name: expr.cast(MONEY_TOTAL) for name, expr in running_totals.items()
    }
    return by_year.withColumns(money_totals).filter(in_year).drop("year")


def compute_period_revenue(sales: Sales) -> DataFrame:
    """Aggregate sales by month, quarter and year, with the amount received in the same period a year earlier."""
    amount_aggs = sum_money_columns("revenue", "amount_received")
    period_totals = (
        sales.order_totals("customer_email")
        .select("*", explode_periods("order_date", "month", "quarter", "year"))
        .groupBy("period_kind", "period_start")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_email").alias("customer_count"),
            *amount_aggs,
        )
    )
    prior_year_window = (
        Window.partitionBy("period_kind", F.month("period_start"))
        .orderBy(F.year("period_start"))
        .rangeBetween(-1, -1)
    )
    return period_totals.withColumn(
        "received_year_before", F.max("amount_received").over(prior_year_window)
    )


def compute_customer_activity(sales: Sales) -> DataFrame:
    """Compute each customer's order count, spend and recency in days relative to the latest customer order."""
    activity = materialize(
        sales.order_totals("customer_email")
        .filter("customer_email IS NOT NULL")
        .groupBy("customer_email")
        .agg(
            F.count("*").alias("order_count"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            *sum_money_columns("revenue", "amount_received"),
        )
    )
    latest_date = activity.agg(F.max("last_date")).scalar()
    return activity.withColumn("recency_days", F.datediff(latest_date, "last_date"))


def compute_customer_revenue(sales: Sales) -> DataFrame:
    """Add customer names and a rank by amount received to ``compute_customer_activity``. Ties share a rank."""
    ranked = rank_descending(
        compute_customer_activity(sales), "amount_received", "spend_rank"
    )
    return ranked.join(sales.customers(), "customer_email", "left").select(
        "customer_email",
        "customer_name",
        "order_count",
        "first_date",
        "last_date",
        "recency_days",
        "revenue",
        "amount_received",
        "spend_rank",
    )


def compute_geography_revenue(sales: Sales, transactions: DataFrame) -> DataFrame:
    """Aggregate sales by selling region, delivery province and district, with subtotals.

    A district can map to multiple regions in Gold, so the region is derived from the selling
    branch, which is still available in the Silver ``transactions`` table.
    """
    regions = get_first_line_per_order(transactions).select(
        "order_id", region_of(F.col("branch")).alias("region_name")
    )
    orders = sales.order_totals(*GEOGRAPHY_COLUMNS).join(regions, "order_id")
    hierarchy = ("region_name", *GEOGRAPHY_COLUMNS)
    levels = {
        "district": hierarchy,
        "province": hierarchy[:2],
        "region": hierarchy[:1],
        "total": (),
    }
    aggs = [
        F.count("*").alias("order_count"),
        total("quantity").alias("quantity"),
        *sum_money_columns("revenue", "amount_received"),
    ]
    return _aggregate_with_subtotals(orders, levels, "geo_level", aggs)


def compute_product_hierarchy_revenue(sales: Sales) -> DataFrame:
    """Aggregate sales by category and manufacturer, with subtotals for each and a grand total.

    Only distinct order counts need line-level data at every level. Other measures roll up from product totals.
    """
    levels = {
        "both": ("category_name", "manufacturer_name"),
        "category": ("category_name",),
        "manufacturer": ("manufacturer_name",),
        "total": (),
    }
    lines = sales.active_lines()
    product_totals = lines.groupBy(*PRODUCT_COLUMNS).agg(*_measure_aggs())
    product_aggs = [F.count("*").alias("product_count"), *_measure_aggs()]
    subtotals = _aggregate_with_subtotals(
        product_totals, levels, "group_level", product_aggs
    )
    orders = _aggregate_with_subtotals(
        lines,
        levels,
        "group_level",
        [F.count_distinct("order_id").alias("order_count")],
    )
    return lookup(orders, subtotals, ["group_level", *levels["both"]])


def compute_channel_revenue(sales: Sales, shipping: DataFrame) -> DataFrame:
    """Compute order counts, cancellations and active-order totals by traffic source and payment method.

    Lines, gifts and Silver ``shipping`` rows are unioned rather than joined to each other, which avoids
    join fan-out for orders with multiple gifts or fees.
    """
    group_keys = ("traffic_source", "payment_method")
    orders = materialize(
        sales.orders(*group_keys).withColumn("active", is_active(F.col("order_status")))
    )
    active_orders = orders.filter("active")
    entries = {
        "order": orders,
        "line": sales.lines_of(active_orders, sales.products()),
        "gift": sales.gifts_of(active_orders),
        "fee": lookup(shipping, active_orders, ["order_id"]),
    }
    is_order = F.col("kind") == "order"
    return (
        union_with_label(entries, "kind")
        .groupBy(*group_keys)
        .agg(
            F.count_if(is_order).alias("order_count"),
            F.count_if(is_order & ~F.col("active")).alias("inactive_orders"),
            *sum_money_columns("revenue", "amount_received"),
            F.count("gift_name").alias("gift_count"),
            *sum_money_columns("shipping_fee"),
        )
    )


def find_best_sellers(sales: Sales, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` products by amount received for each month and category."""
    keys = ("month_start", "category_name")
    monthly = (
        sales.active_lines()
        .withColumn("month_start", month_start("order_date"))
        .groupBy(*keys, *PRODUCT_KEY)
        .agg(total("quantity").alias("quantity"), *sum_money_columns("amount_received"))
    )
    top_products = top_n_per_group(
        monthly, keys, [F.desc("amount_received"), *PRODUCT_KEY], limit, "product_rank"
    )
    return top_products.select(
        *keys, "product_rank", *PRODUCT_KEY, "quantity", "amount_received"
    )


def compute_customer_cohorts(sales: Sales) -> DataFrame:
    """Compute monthly retention and amount received for customer cohorts, defined by first purchase month.

    Orders are pre-aggregated by customer and month, so each window partition has at most one row per month.
    """
    customer_months = (
        sales.active_lines("customer_email")
        .filter("customer_email IS NOT NULL")
        .groupBy("customer_email", month_start("order_date").alias("month"))
        .agg(*sum_money_columns("amount_received"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_email"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        customer_months.groupBy("cohort_month", months_since)
        .agg(
            F.count("*").alias("buying_customers"),
            *sum_money_columns("amount_received"),
        )
        .withColumn(
            "cohort_size",
            F.max("buying_customers").over(Window.partitionBy("cohort_month")),
        )
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "buying_customers",
            "amount_received",
        )
        .withColumn("retention", F.col("buying_customers") / F.col("cohort_size"))
    )
