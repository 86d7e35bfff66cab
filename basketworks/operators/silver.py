"""Clean raw Bronze rows into trimmed, typed and deduplicated Silver rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.functions.dates import order_date_parts
from basketworks.functions.numbers import double_to_money, to_money
from basketworks.functions.orders import amount_received
from basketworks.functions.text import is_blank
from basketworks.model import BRONZE, LINE_KEY, MONEY_COLUMNS, SILVER, Field
from basketworks.operators.ranking import first_per_group
from basketworks.operators.repeats import is_possible_duplicate

# The source amount_received is unreliable, so it is recomputed rather than read.
_SOURCE_FIELDS = [
    field for field in BRONZE["transactions"].fields if field.name != "amount_received"
]


def _standardize_value(field: Field) -> Column:
    value = F.col(field.name)
    if field.type == "string":
        return F.trim(value)
    if field.name in MONEY_COLUMNS:
        amount = double_to_money(value) if field.type == "double" else to_money(value)
        return F.abs(amount) if field.name == "discount_amount" else amount
    return F.coalesce(value, F.lit(0)) if field.name == "quantity" else value


def _standardize(bronze: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    columns = [_standardize_value(field).alias(field.name) for field in _SOURCE_FIELDS]
    return bronze.filter("order_id IS NOT NULL").select(*columns, *passthrough_columns)


def _add_derived_columns(
    lines: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    received = amount_received(
        F.col("order_status"), F.col("revenue"), F.col("discount_amount")
    )
    derived = lines.withColumns({**order_date_parts(), "amount_received": received})
    return derived.selectExpr(*SILVER["transactions"].columns, *passthrough_columns)


def clean_lines(bronze: DataFrame) -> DataFrame:
    """Clean every order line that has an order_id, without deduplicating."""
    return _add_derived_columns(_standardize(bronze, ()), ())


def best_lines(lines: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Deduplicate cleaned lines by key, keeping the line with the highest revenue.

    Ties are broken by the remaining columns, ascending, so the result never depends on row order.
    Lines with a unique key skip the sort and shuffle, at the cost of scanning ``lines`` several times.
    """
    tiebreakers = [
        field.name for field in _SOURCE_FIELDS if field.name not in (*key, "revenue")
    ]
    maybe_duplicate = is_possible_duplicate(lines, key)
    deduplicated = first_per_group(
        lines.filter(maybe_duplicate), key, [F.desc("revenue"), *tiebreakers]
    )
    return lines.filter(~maybe_duplicate).union(deduplicated)


def clean_transactions(
    bronze: DataFrame, within: Sequence[str] = (), key: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Build Silver transactions, with one cleaned line per order and product name.

    The default key ignores the version, so an order with two sizes of a product keeps only the line with
    higher revenue. ``within`` lists extra columns, such as load_date, whose groups are deduplicated separately.
    """
    return _add_derived_columns(
        best_lines(_standardize(bronze, within), [*key, *within]), within
    )


def clean_gifts(bronze: DataFrame) -> DataFrame:
    """Keep gifts with an order_id and a non-blank name, and trim the name. Duplicates count as separate gifts."""
    name = F.col("gift_name")
    valid_df = bronze.filter(F.col("order_id").isNotNull() & ~is_blank(name))
    return valid_df.select("order_id", F.trim(name).alias("gift_name"))


def clean_shipping(bronze: DataFrame) -> DataFrame:
    """Keep shipping rows with an order_id and a non-negative fee, and cast the fee to the money type."""
    valid_df = bronze.filter("order_id IS NOT NULL AND shipping_fee >= 0")
    return valid_df.select(
        "order_id", to_money(F.col("shipping_fee")).alias("shipping_fee")
    )


def clean_tables(bronze: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return the Silver table for each of the given Bronze tables."""
    cleaners = {
        "transactions": clean_transactions,
        "gifts": clean_gifts,
        "shipping": clean_shipping,
    }
    return {name: cleaners[name](df) for name, df in bronze.items()}
