"""Column expressions for date keys, date parts and calendar periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketworks.model import DATE_PART_COLUMNS

# Look up names instead of formatting dates, because formatting depends on the session time zone.
_MONTH_NAMES = "January February March April May June July August September October November December"
_DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday"


def date_id(date_col: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(date_key: Column) -> Column:
    """Convert a ``date_id`` key back to a date."""
    return F.make_date(
        F.floor(date_key / 10000), F.floor(date_key / 100) % 100, date_key % 100
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_name(date_col: Column | str) -> Column:
    """Return the full English month name for a date."""
    return F.element_at(F.split(F.lit(_MONTH_NAMES), " "), F.month(date_col))


def order_date_parts(date_col: Column | str = "order_date") -> dict[str, Column]:
    """Return the order date parts stored in Silver, keyed by column name."""
    return dict(
        zip(
            DATE_PART_COLUMNS,
            (F.year(date_col), F.month(date_col), F.quarter(date_col)),
            strict=True,
        )
    )


def calendar_columns(date_col: Column) -> list[Column]:
    """Return the calendar dimension columns for a date. Weeks start on Sunday (day 1)."""
    return [
        date_id(date_col).alias("date_id"),
        date_col.alias("calendar_date"),
        F.year(date_col).alias("year"),
        F.quarter(date_col).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(date_col)).alias("quarter_name"),
        F.month(date_col).alias("month"),
        month_name(date_col).alias("month_name"),
        F.dayofmonth(date_col).alias("day"),
        F.dayofweek(date_col).alias("week_day"),
        F.element_at(F.split(F.lit(_DAY_NAMES), " "), F.dayofweek(date_col)).alias(
            "week_day_name"
        ),
    ]


def explode_periods(date_col: Column | str, *grains: str) -> Column:
    """Explode a date into one (period_kind, period_start) row per time grain.

    Supported grains are ``month``, ``quarter``, ``year`` and ``all``, whose period_start is null.
    """
    periods = [
        F.struct(
            F.lit(grain).alias("period_kind"),
            (
                F.lit(None).cast("date") if grain == "all" else F.trunc(date_col, grain)
            ).alias("period_start"),
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))
