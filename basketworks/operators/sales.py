"""Denormalized views of Gold: orders, order lines and gifts with surrogate keys resolved to names.

``StoredSales`` joins the published snowflake schema. ``DerivedSales`` computes the same rows directly
from Silver, for analysing a delivery without loading a warehouse. Every report, basket analysis
and model runs on either.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import copy
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.functions.dates import date_from_key
from basketworks.functions.orders import customer_email_or_null, is_active
from basketworks.functions.text import basket_item, has_words, null_to_empty
from basketworks.model import GOLD, MEASURES, PRODUCT_KEY
from basketworks.operators import gold
from basketworks.operators.joins import lookup, with_join_hint

GEOGRAPHY_COLUMNS = ("province_name", "district_name")
PRODUCT_COLUMNS = (*PRODUCT_KEY, "category_name", "manufacturer_name")
ORDER_BASICS = ("order_id", "order_date", "order_status")
# Optional order columns. Each costs a join or a wider shuffle, so none is included by default.
ORDER_DETAILS = (
    "customer_email",
    *GEOGRAPHY_COLUMNS,
    "traffic_source",
    "payment_method",
)


class Sales(ABC):
    """Interface to the sales data model. ``details`` are always column names from ``ORDER_DETAILS``."""

    _withdrawn_statuses: tuple[str, ...] = ()

    @abstractmethod
    def calendar(self) -> DataFrame:
        """Return the date dimension."""

    @abstractmethod
    def customers(self) -> DataFrame:
        """Return customer_email and customer_name for each customer."""

    @abstractmethod
    def products(self) -> DataFrame:
        """Return one row per product, with at least ``PRODUCT_COLUMNS``."""

    @abstractmethod
    def orders(self, *details: str) -> DataFrame:
        """Return one row per order, with ``ORDER_BASICS`` and the requested detail columns."""

    @abstractmethod
    def gifts_of(self, orders: DataFrame) -> DataFrame:
        """Return the gifts for the given orders, with the order columns and gift_name."""

    @abstractmethod
    def lines_of(self, orders: DataFrame, products: DataFrame) -> DataFrame:
        """Return the lines for the given orders and products, with the columns of both and ``MEASURES``."""

    def product_names(self) -> DataFrame:
        """Return the products, for callers that need only the name and version."""
        return self.products()

    def without_statuses(self, statuses: Iterable[str]) -> Self:
        """Return a copy that also treats orders with these statuses (exact match) as inactive."""
        filtered = copy(self)
        filtered._withdrawn_statuses += tuple(statuses)
        return filtered

    def _standing(self, orders: DataFrame) -> DataFrame:
        status = F.col("order_status")
        return orders.filter(
            is_active(status) & ~status.isin(*self._withdrawn_statuses)
        )

    def active_orders(self, *details: str) -> DataFrame:
        """Return the orders whose status is active and not excluded."""
        return self._standing(self.orders(*details))

    def active_lines(self, *details: str) -> DataFrame:
        """Return the lines of active orders."""
        return self.lines_of(self.active_orders(*details), self.products())

    def order_totals(self, *details: str) -> DataFrame:
        """Return one row per active order that has lines, with its date, details and summed measures."""
        sums = [F.sum(measure).alias(measure) for measure in MEASURES]
        lines = self.lines_of(self.active_orders(*details), self.product_names())
        return lines.groupBy("order_id", "order_date", *details).agg(*sums)

    def basket_items(self, *order_columns: str) -> DataFrame:
        """Return the distinct (order_id, item) pairs of active orders, plus any requested order columns.

        Product names are shortened to item names once per product rather than once per line.
        """
        product_name = F.col("product_name")
        items = (
            self.product_names()
            .filter(has_words(product_name))
            .withColumn("item", basket_item(product_name))
        )
        orders = self.active_orders(
            *(name for name in order_columns if name in ORDER_DETAILS)
        )
        lines = self.lines_of(orders, items).filter("order_id IS NOT NULL")
        # Eliminate nulls here so downstream queries add no null filters and can all reuse one shuffle.
        return lines.select(
            "order_id", null_to_empty("item").alias("item"), *order_columns
        ).distinct()


class DerivedSales(Sales):
    """Sales computed directly from Silver, matching what an initial Gold load would publish.

    ``transactions`` is scanned several times, so it should be a stored table. It can be pruned to
    the columns that ``columns_for`` returns for the required details.
    """

    def __init__(self, transactions: DataFrame, gifts: DataFrame | None = None):
        self.transactions = transactions
        self._gifts = gifts

    @staticmethod
    def columns_for(*details: str) -> list[str]:
        """Return the Silver columns required for order lines, ``ORDER_BASICS`` and the given details."""
        columns = [
            *ORDER_BASICS,
            *PRODUCT_KEY,
            "product_category",
            "manufacturer",
            *MEASURES,
        ]
        for detail in details:
            columns += (
                ["branch", "province", "district"]
                if detail in GEOGRAPHY_COLUMNS
                else [detail]
            )
        return list(dict.fromkeys(columns))

    def calendar(self) -> DataFrame:
        return gold.calendar(self.transactions)

    def customers(self) -> DataFrame:
        return gold.customers(self.transactions)

    def products(self) -> DataFrame:
        return gold.products(self.transactions).filter("product_name IS NOT NULL")

    def product_names(self) -> DataFrame:
        return (
            gold.filter_product_lines(self.transactions)
            .select(*PRODUCT_KEY)
            .dropna()
            .distinct()
        )

    def orders(self, *details: str) -> DataFrame:
        return self._as_orders(
            gold.get_first_line_per_order(self.transactions), details
        ).select(*ORDER_BASICS, *details)

    def order_totals(self, *details: str) -> DataFrame:
        """Find each order's first line and sum its lines for known products in a single aggregation."""
        sums = [
            F.sum(F.when(F.col("known"), F.col(measure))).alias(measure)
            for measure in MEASURES
        ]
        orders = self._active_with(details, F.some("known").alias("has_lines"), *sums)
        return orders.filter("has_lines").select(
            "order_id", "order_date", *details, *MEASURES
        )

    def basket_items(self, *order_columns: str) -> DataFrame:
        """Find each order's first line and collect its items for known products in a single aggregation."""
        items = F.collect_set(
            F.when(F.col("known"), basket_item(F.col("product_name")))
        ).alias("items")
        orders = self._active_with(
            [name for name in order_columns if name in ORDER_DETAILS], items
        )
        return orders.filter("order_id IS NOT NULL").select(
            "order_id", F.explode("items").alias("item"), *order_columns
        )

    def gifts_of(self, orders: DataFrame) -> DataFrame:
        if self._gifts is None:
            raise ValueError("these sales were derived without Silver's gifts")
        return lookup(self._gifts, orders, ["order_id"])

    def lines_of(self, orders: DataFrame, products: DataFrame) -> DataFrame:
        lines = gold.with_product_key(self.transactions).select(
            "order_id", *PRODUCT_KEY, *MEASURES
        )
        return lookup(lookup(lines, products, PRODUCT_KEY), orders, ["order_id"])

    def _marked_lines(self) -> DataFrame:
        """Flag lines whose product exists as ``known``. Lines that define a product themselves skip the join."""
        lines = gold.with_product_key(self.transactions)
        defines_product = (
            gold.is_valid_product_line() & F.isnotnull("product_name")
        ).eqNullSafe(True)
        products = self.product_names().withColumn("known", F.lit(True))
        joined = lookup(lines.filter(~defines_product), products, PRODUCT_KEY, "left")
        return (
            lines.filter(defines_product)
            .withColumn("known", F.lit(True))
            .unionByName(joined)
        )

    def _active_with(self, details: Sequence[str], *aggs: Column) -> DataFrame:
        """Return active orders with the detail columns and ``aggs`` computed over ``_marked_lines``."""
        detail_columns = [
            name
            for name in self.columns_for(*details)
            if name not in self.columns_for()
        ]
        first_line = F.min(
            F.struct("product_name", "order_date", "order_status", *detail_columns)
        ).alias("lead")
        # Repartition first, or this sort-based aggregation would sort each scan task's entire input.
        orders = (
            self._marked_lines()
            .repartition("order_id")
            .groupBy("order_id")
            .agg(first_line, *aggs)
        )
        return self._standing(self._as_orders(orders.select("*", "lead.*"), details))

    def _as_orders(self, first_lines: DataFrame, details: Sequence[str]) -> DataFrame:
        first_lines = first_lines.filter("order_date IS NOT NULL")
        if "customer_email" in details:
            first_lines = first_lines.withColumn(
                "customer_email", customer_email_or_null(F.col("customer_email"))
            )
        return (
            self._with_known_place(first_lines)
            if set(GEOGRAPHY_COLUMNS) & set(details)
            else first_lines
        )

    def _with_known_place(self, first_lines: DataFrame) -> DataFrame:
        """Add geography names where the district is set and some line maps its province to a branch (region)."""
        provinces = self.transactions.dropna(subset=["branch", "province"]).select(
            "province"
        )
        served_provinces = provinces.distinct().withColumn("served", F.lit(True))
        is_known = F.col("served") & F.col("district").isNotNull()
        return lookup(first_lines, served_provinces, ["province"], "left").withColumns(
            {
                f"{level}_name": F.when(is_known, F.col(level))
                for level in ("province", "district")
            }
        )


class StoredSales(Sales):
    """Sales backed by a snowflake schema whose tables ``read`` returns by name.

    ``sizes`` holds the table row counts, used to avoid broadcasting large dimensions.
    """

    def __init__(
        self, read: Callable[[str], DataFrame], sizes: Mapping[str, int] | None = None
    ):
        self._read = read
        self._sizes = sizes or {}

    def calendar(self) -> DataFrame:
        return self._table("dim_date")

    def customers(self) -> DataFrame:
        return self._table("dim_customer").drop("customer_id")

    def products(self) -> DataFrame:
        return self.with_names("dim_product").select("product_id", *PRODUCT_COLUMNS)

    def product_names(self) -> DataFrame:
        return self._read("dim_product").select("product_id", *PRODUCT_KEY)

    def orders(self, *details: str) -> DataFrame:
        orders = self._table("dim_order").withColumn(
            "order_date", date_from_key(F.col("date_id"))
        )
        if "customer_email" in details:
            orders = self._with_parent(orders, "dim_customer")
        if set(GEOGRAPHY_COLUMNS) & set(details):
            orders = self._with_parent(orders, "dim_district")
        return orders.select(*ORDER_BASICS, *details)

    def gifts_of(self, orders: DataFrame) -> DataFrame:
        gifts = self._with_parent(self._table("fact_gift"), "dim_gift")
        return lookup(
            gifts.select("order_id", "gift_name"),
            self._sized(orders, "dim_order"),
            ["order_id"],
        )

    def lines_of(self, orders: DataFrame, products: DataFrame) -> DataFrame:
        lines = lookup(
            self._table("fact_order_line"),
            self._sized(products, "dim_product"),
            ["product_id"],
        )
        return lookup(
            lines.drop("product_id"), self._sized(orders, "dim_order"), ["order_id"]
        )

    def with_names(self, name: str) -> DataFrame:
        """Denormalize a stored table by joining every dimension it references, directly or transitively."""
        return self._with_parents(self._read(name), name)

    def _table(self, name: str) -> DataFrame:
        return self._read(name).select(*GOLD[name].columns)

    def _sized(self, dim_df: DataFrame, name: str) -> DataFrame:
        return with_join_hint(dim_df, self._sizes.get(name, 0))

    def _with_parents(self, df: DataFrame, name: str) -> DataFrame:
        for key in GOLD[name].foreign_keys:
            df = self._with_parent(df, key.parent)
        return df

    def _with_parent(self, df: DataFrame, parent: str) -> DataFrame:
        parent_df = self._with_parents(self._table(parent), parent)
        return lookup(
            df, self._sized(parent_df, parent), GOLD[parent].primary_key, "left"
        )
