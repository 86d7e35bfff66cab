"""Forecast daily order counts per category."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from basketworks.functions.numbers import total
from basketworks.learning.calendar_model import forecast_category
from basketworks.learning.outcome import ModelResult, build_and_log_result
from basketworks.operators.sales import Sales
from basketworks.sources.scratch import materialize_observed
from basketworks.tasks import ship_library

_FORECAST_SCHEMA = "category_name string, days_ahead int, actual_orders bigint, forecast_orders double, baseline_orders double"


def forecast_demand(sales: Sales, horizon: int = 28) -> ModelResult:
    """Forecast each category's orders for the last ``horizon`` days, training on the earlier days.

    Spark aggregates the sales to one row per category and day, so each pandas group is bounded by
    the number of calendar days. The metrics compare the total absolute error with that of a
    baseline that predicts the mean of the last four training weeks.
    """
    daily_groups = sales.active_lines().groupBy("category_name", "order_date")
    demand, observed = materialize_observed(
        daily_groups.agg(F.count_distinct("order_id").alias("orders")),
        latest=F.max("order_date"),
    )
    holdout_start = np.datetime64(observed["latest"] or date.max) - (horizon - 1)
    start_date = F.lit(holdout_start.item())

    def forecast(series: pd.DataFrame) -> pd.DataFrame:
        return forecast_category(series, holdout_start, horizon)

    ship_library(demand.sparkSession)
    series = demand.select(
        "category_name",
        F.datediff("order_date", start_date).alias("days_ahead"),
        "orders",
    )
    forecasts, metrics = materialize_observed(
        series.groupBy("category_name").applyInPandas(forecast, _FORECAST_SCHEMA),
        actual_orders=total("actual_orders"),
        absolute_error=total(F.abs(F.col("forecast_orders") - F.col("actual_orders"))),
        baseline_error=total(F.abs(F.col("baseline_orders") - F.col("actual_orders"))),
    )
    predictions = forecasts.select(
        "category_name",
        F.date_add(start_date, "days_ahead").alias("calendar_date"),
        "actual_orders",
        "forecast_orders",
    )
    return build_and_log_result("demand forecast", predictions, **metrics)
