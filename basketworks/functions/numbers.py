"""Column expressions for monetary amounts, sums and exactly rounded ratios."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketworks.model import MONEY, MONEY_TOTAL


def to_money(amount: Column) -> Column:
    """Cast to two decimal places, rounding half away from zero. Return 0 on null or overflow."""
    return F.coalesce(amount.try_cast(MONEY), F.lit(0).cast(MONEY))


def double_to_money(amount: Column) -> Column:
    """Apply ``to_money`` to a double. Integer amounts, the common case, skip Spark's string conversion."""
    is_integer = (amount == F.rint(amount)) & (F.abs(amount) < 1e15)
    return F.when(is_integer, to_money(amount.try_cast("bigint"))).otherwise(
        to_money(amount)
    )


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_money_columns(*column_names: str) -> list[Column]:
    """Sum each money column, keeping its name as the alias."""
    return [total(name).cast(MONEY_TOTAL).alias(name) for name in column_names]


def count_if_or_null(condition: Column) -> Column:
    """Count rows matching the condition. Unlike ``count_if``, return null for empty input."""
    return F.sum(F.when(condition, 1).otherwise(0))


def _scaled_divide_half_up(
    numerator: Column, denominator: Column, scale: int
) -> Column:
    return F.call_function(
        "div", numerator * (2 * 10**scale) + denominator, denominator * 2
    )


def rounded_ratio(
    numerator_cols: Sequence[str], denominator_cols: Sequence[str], scale: int = 6
) -> Column:
    """Divide two products of count columns, rounding half up exactly once. Return null if the denominator is 0.

    Uses integer division: on bigints while the products fit in 64 bits, and on decimals otherwise.
    """

    def compute_products(data_type: str) -> list[Column]:
        factor_lists = (
            [F.col(name).cast(data_type) for name in columns]
            for columns in (numerator_cols, denominator_cols)
        )
        return [reduce(operator.mul, factors) for factors in factor_lists]

    numerator, denominator = compute_products("double")
    scaled_ratio = (
        F.when(denominator == 0, None)
        .when(
            numerator * 10**scale + denominator < 4e18,
            _scaled_divide_half_up(*compute_products("bigint"), scale),
        )
        .otherwise(_scaled_divide_half_up(*compute_products("decimal(38,0)"), scale))
    )
    return (scaled_ratio * F.lit(Decimal(1).scaleb(-scale))).cast(
        f"decimal(18,{scale})"
    )


def percentage(numerator_col: str, denominator_col: str, scale: int) -> Column:
    """Return one count as a percentage of another, rounded to ``scale`` decimal places."""
    return (rounded_ratio([numerator_col], [denominator_col], scale + 2) * 100).cast(
        f"decimal(5,{scale})"
    )


def lift(
    pair_count_col: str,
    left_count_col: str,
    right_count_col: str,
    total_col: str = "total_orders",
) -> Column:
    """Compute lift: the ratio of observed basket co-occurrence to that expected under independence."""
    return (
        F.col(pair_count_col).cast("double")
        * F.col(total_col)
        / (F.col(left_count_col).cast("double") * F.col(right_count_col))
    )
