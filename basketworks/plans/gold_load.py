"""Load Silver into the Gold snowflake schema: stage and validate each table, then publish atomically."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketworks.concurrency import submit
from basketworks.model import DIMENSIONS, GOLD, LINE_KEY, ORDER_ATTRIBUTES, PRODUCT_KEY
from basketworks.operators import gold
from basketworks.operators.constraints import RULES, violations
from basketworks.operators.joins import with_join_hint, union_with_label
from basketworks.operators.merge import merge_dimension
from basketworks.plans.warehouse import quarantine_table_name
from basketworks.sources.ranges import OrderRanges
from basketworks.sources.scratch import materialize, materialize_observed
from basketworks.sources.snapshots import Snapshot, StoredTable

# String lengths are checked in Bronze. The files have no column width limit, so long values are safe here.
ENFORCED_RULES = tuple(rule for rule in RULES if rule != "length")
# Tables are built and validated concurrently, so about this many broadcasts share the memory budget for one.
_MAX_CONCURRENT_BROADCASTS = 8

_GEOGRAPHY_SOURCE_COLUMNS = ("branch", "province", "district")
# The Silver transaction columns that each dimension is built from.
SOURCE_COLUMNS = {
    "dim_region": _GEOGRAPHY_SOURCE_COLUMNS,
    "dim_province": _GEOGRAPHY_SOURCE_COLUMNS,
    "dim_district": _GEOGRAPHY_SOURCE_COLUMNS,
    "dim_customer": ("customer_email", "customer_name"),
    "dim_manufacturer": ("manufacturer",),
    "dim_category": ("product_category",),
    "dim_date": ("order_date",),
    "dim_product": (
        *PRODUCT_KEY,
        "product_category",
        "manufacturer",
        "quantity",
        "revenue",
    ),
    "dim_order": (
        *LINE_KEY,
        "order_date",
        "customer_email",
        "province",
        "district",
        *ORDER_ATTRIBUTES,
    ),
    "dim_gift": (),
}


class ConstraintError(ValueError):
    """Raised when a load would violate a Gold constraint. Nothing is published."""


def resolve_table_dependencies(names: Iterable[str]) -> list[str]:
    """Return the given Gold tables and their transitive foreign key dependencies, parents first."""
    required = set(names)
    for name in reversed(GOLD):
        if name in required:
            required.update(key.parent for key in GOLD[name].foreign_keys)
    return [name for name in GOLD if name in required]


class GoldLoad:
    """Merges Silver into the dimensions of ``previous`` and rebuilds its fact tables.

    Readers see no changes until ``publish``, so a load can safely fail or be abandoned at any point.
    Products without a name and orders without a date are quarantined, or fail the load if ``strict``.
    Orders are read, rewritten and validated only in the order_id ranges present in Silver.
    """

    def __init__(
        self,
        previous: Snapshot,
        silver: Mapping[str, DataFrame],
        load_date: date | None = None,
        strict: bool = False,
    ):
        self._previous = previous
        self._silver = silver
        self._load_date = load_date
        self._strict = strict
        self._staged: dict[str, Future[StoredTable]] = {}
        self._validated: list[Future[None]] = []
        self._quarantined: dict[str, StoredTable] = {}
        self._refusal: ConstraintError | None = None

    @property
    def set_aside(self) -> dict[str, int]:
        """The number of rows quarantined so far, by target table."""
        return {name: table.rows for name, table in self._quarantined.items()}

    def stage(self, names: Iterable[str] = GOLD) -> None:
        """Write and validate the named tables and their parents.

        Each table waits only for its own parents, so independent tables are built concurrently.
        """
        spark = self._previous.spark
        with ThreadPoolExecutor(2 * len(GOLD)) as pool:
            for name in resolve_table_dependencies(names):
                if name not in self._staged:
                    self._staged[name] = submit(pool, spark, self._write, name)
                    self._validated.append(submit(pool, spark, self._validate, name))
        self._raise_any_failure()

    def publish(self, **notes: Any) -> Snapshot:
        """Atomically publish all staged tables as the current snapshot."""
        self._raise_any_failure()
        tables = {name: future.result() for name, future in self._staged.items()}
        if "dim_order" in tables:
            tables["dim_order"] += self._order_ranges.untouched
        quarantine_tables = {
            quarantine_table_name(name): table
            for name, table in self._quarantined.items()
        }
        return self._previous.publish(tables | quarantine_tables, **notes)

    def _raise_any_failure(self) -> None:
        for validation in self._validated:
            validation.result()

    def _read(self, name: str) -> DataFrame:
        return self._previous.scan(self._staged[name].result()).selectExpr(
            *GOLD[name].columns
        )

    def _weight(self, name: str) -> int:
        """Return a staged table's row count for broadcast decisions, scaled for concurrent broadcasts."""
        return self._staged[name].result().rows * _MAX_CONCURRENT_BROADCASTS

    def _parent(self, name: str) -> DataFrame:
        return with_join_hint(self._read(name), self._weight(name))

    def _stored(self, name: str) -> StoredTable:
        """Return the part of a table this load can affect. For dim_order, that is only the ranges with incoming rows."""
        return (
            self._order_ranges.touched
            if name == "dim_order"
            else self._previous.tables[name]
        )

    def _write(self, name: str) -> StoredTable:
        existing_table = self._stored(name)
        df = self._incoming(name)
        if name in DIMENSIONS:
            existing_df = self._previous.scan(existing_table)
            df = merge_dimension(DIMENSIONS[name], existing_df, df, self._load_date)
            if df is existing_df:
                return existing_table
        if self._refusal:
            raise self._refusal
        if name == "dim_order":
            return self._order_ranges.stage(df)
        # New dimension rows land in separate files, so rebalance to stop small files accumulating across loads.
        return self._previous.stage(
            name,
            df.hint("rebalance") if name in DIMENSIONS and existing_table.rows else df,
        )

    def _validate(self, name: str) -> None:
        if self._staged[name].result() == self._previous.tables[name]:
            return
        sizes = {
            key.parent: self._weight(key.parent) for key in GOLD[name].foreign_keys
        }
        counts = (
            violations(
                GOLD[name], self._read, ENFORCED_RULES, unique_parents=True, sizes=sizes
            )
            .first()
            .asDict()
        )
        errors = [f"{rule} in {count} rows" for rule, count in counts.items() if count]
        if errors:
            raise ConstraintError(f"{name} would break {', '.join(errors)}")

    def _incoming(self, name: str) -> DataFrame:
        """Build a table's incoming rows, with foreign keys resolved."""
        lines = self._silver["transactions"]
        read = self._parent
        builders = {
            "dim_region": lambda: gold.regions(self._places),
            "dim_province": lambda: gold.resolve_province_keys(
                read("dim_region"), self._places
            ),
            "dim_district": lambda: gold.resolve_district_keys(
                read("dim_province"), self._places
            ),
            "dim_customer": lambda: materialize(gold.customers(lines)),
            "dim_manufacturer": lambda: gold.manufacturers(lines),
            "dim_category": lambda: gold.categories(lines),
            "dim_date": lambda: gold.calendar(lines),
            "dim_product": lambda: gold.resolve_product_keys(
                self._named_products(), read("dim_category"), read("dim_manufacturer")
            ),
            "dim_order": lambda: gold.resolve_order_keys(
                self._dated_orders(),
                read("dim_customer"),
                read("dim_district"),
                read("dim_province"),
            ),
            "dim_gift": lambda: gold.gift_names(self._silver["gifts"]),
            "fact_order_line": lambda: gold.build_order_line_facts(
                lines,
                self._read("dim_product"),
                read("dim_order"),
                self._weight("dim_product"),
            ),
            "fact_gift": lambda: gold.build_gift_facts(
                self._silver["gifts"], read("dim_gift"), read("dim_order")
            ),
        }
        return builders[name]()

    @cached_property
    def _order_ranges(self) -> OrderRanges:
        order_ids = union_with_label(
            {name: df.select("order_id") for name, df in self._silver.items()}, "table"
        )
        return OrderRanges.around(
            order_ids, self._previous, "dim_order", GOLD["dim_order"].schema
        )

    @cached_property
    def _places(self) -> DataFrame:
        return materialize(gold.places(self._silver["transactions"]))

    def _named_products(self) -> DataFrame:
        return self._admit(
            "dim_product", gold.products(self._silver["transactions"]), "product_name"
        )

    def _dated_orders(self) -> DataFrame:
        first_lines = gold.get_first_line_per_order(
            self._silver["transactions"].select(*SOURCE_COLUMNS["dim_order"])
        )
        return self._admit("dim_order", first_lines.drop("product_name"), "order_date")

    def _admit(self, name: str, df: DataFrame, required_column: str) -> DataFrame:
        """Return rows where the required column is not null. Quarantine the rest, or raise in strict mode."""
        is_missing = F.isnull(required_column)
        df, metrics = materialize_observed(df, lacking=F.count_if(is_missing))
        if metrics["lacking"] and self._strict:
            self._refusal = ConstraintError(
                f"{name} would get {metrics['lacking']} rows without {required_column}"
            )
            raise self._refusal
        self._quarantined[name] = (
            self._previous.stage(quarantine_table_name(name), df.filter(is_missing))
            if metrics["lacking"]
            else StoredTable.empty_like(df)
        )
        return df.filter(~is_missing)
