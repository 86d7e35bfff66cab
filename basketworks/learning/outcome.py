"""Shared result type and helpers for the models."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# The maximum vector size, used as the vocabulary size so that no term is dropped.
ALL_TERMS = 2**31 - 1


@dataclass(frozen=True)
class ModelResult:
    """A model's predictions and evaluation metrics."""

    predictions: DataFrame
    quality: Mapping[str, Any]


def build_and_log_result(
    model_name: str, predictions: DataFrame, **metrics: Any
) -> ModelResult:
    """Log the evaluation metrics and return them with the predictions as a ``ModelResult``."""
    log.info("%s: %s", model_name, metrics)
    return ModelResult(predictions, metrics)


def in_last_days(orders: DataFrame, days: int) -> Column:
    """Return whether order_date is in the trailing window of ``days`` days ending on the latest order date."""
    latest_date = orders.agg(F.max("order_date")).first()[0]
    return F.datediff(F.lit(latest_date).cast("date"), "order_date") < days
