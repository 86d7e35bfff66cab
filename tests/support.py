"""Test data builders and result assertions. All people and shops in the test data are fictional."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketworks.model import BRONZE
from basketworks.operators.sales import DerivedSales
from basketworks.operators.silver import clean_transactions
from basketworks.sources.inputs import INPUT_SCHEMAS
from basketworks.sources.scratch import materialize

ACTIVE, CANCELLED = "Không hủy", "Hủy"

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

_DEFAULT_LINE = {
    "manufacturer": "M1",
    "customer_name": "An",
    "customer_email": "an@shop.example",
    "order_date": date(2021, 1, 1),
    "traffic_source": "Direct",
    "branch": "North – Depot",
    "product_category": "Care",
    "province": "Hill",
    "district": "One",
    "order_status": ACTIVE,
    "payment_method": "Cash",
    "revenue": 100,
    "discount_amount": 0.0,
    "total_invoice": 100.0,
    "amount_received": 100.0,
    "quantity": 1,
    "shipping_fee": 0,
}


def line(order_id: int | None, product_name: str | None, **overrides) -> dict:
    """Build a raw sale line from default values and the given column overrides."""
    return {
        **_DEFAULT_LINE,
        "order_id": order_id,
        "product_name": product_name,
        **overrides,
    }


def arrow_table(schema: str, records: Iterable[Mapping | tuple]) -> pa.Table:
    fields = dict(field.split() for field in schema.split(", "))
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(fields, row, strict=True))
        for row in records
    ]
    return pa.Table.from_pylist(
        row_dicts,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields.items()}),
    )


def make_df(
    spark: SparkSession, schema: str, records: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, records), schema)


def bronze(
    spark: SparkSession, transactions=(), gifts=(), shipping=()
) -> dict[str, DataFrame]:
    records_by_feed = {
        "transactions": transactions,
        "gifts": gifts,
        "shipping": shipping,
    }
    return {
        feed: make_df(spark, BRONZE[feed].schema, records)
        for feed, records in records_by_feed.items()
    }


def make_sales(spark: SparkSession, lines: Iterable[dict]) -> DerivedSales:
    return DerivedSales(
        materialize(clean_transactions(bronze(spark, lines)["transactions"]))
    )


def make_basket_items(
    spark: SparkSession, baskets: Iterable[Iterable[str]]
) -> DataFrame:
    order_items = [
        (order_id, item)
        for order_id, basket in enumerate(baskets)
        for item in sorted(set(basket))
    ]
    return make_df(spark, "order_id bigint, item string", order_items)


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping | tuple]]) -> str:
    """Write every input table as Parquet and return the folder path. Omitted tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def apply_column_function(
    spark: SparkSession, function, values: Iterable, data_type: str = "string"
) -> dict:
    """Apply a single-column function and return a mapping from each input value to its result."""
    column: Column = function(F.col("value"))
    return dict(
        make_df(spark, f"value {data_type}", [(value,) for value in values])
        .select("value", column)
        .collect()
    )


def _sort_key(row: tuple) -> str:
    return repr(
        [f"{value + 0.0:.6e}" if isinstance(value, float) else value for value in row]
    )


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only the given columns."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates. Only doubles are compared with a tolerance."""
    actual, expected = (
        sorted(map(tuple, records), key=_sort_key) for records in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_doubles = isinstance(a, float) and isinstance(b, float)
            assert (
                math.isclose(a, b, rel_tol=1e-12) if both_doubles else a == b
            ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, statement: str) -> None:
    columns, expected = run_sql(data_dir, statement)
    assert result.columns == columns
    assert_same_rows(result.collect(), expected)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
