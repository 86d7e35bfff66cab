"""Poisson regression of a daily time series on calendar features. Runs on the executors."""

from __future__ import annotations

import numpy as np
import pandas as pd

# Half-life of the sample weights. Older days count less, so the forecast follows the recent trend.
HALF_LIFE_DAYS = 240
# L2 regularization strength (a zero-mean prior on the feature coefficients), in units of orders.
PRIOR_STRENGTH = 5.0
# The baseline forecast is the mean over this many trailing training days.
BASELINE_DAYS = 28
_FITTING_STEPS = 12


def _build_calendar_features(days: np.ndarray, days_ahead: np.ndarray) -> np.ndarray:
    """Build the design matrix: intercept, trend, campaign day (e.g. 11/11), one-hot weekday and day of month."""
    months = days.astype("datetime64[M]")
    month = months.astype(int) % 12
    day_of_month = (days - months).astype(int)
    weekday = days.astype(int) % 7
    is_campaign_day = month == day_of_month
    # The 31 day-of-month features have few observations each, so scale them down for stronger regularization.
    return np.column_stack(
        [
            np.ones(len(days)),
            days_ahead / 365,
            3 * is_campaign_day,
            np.eye(7)[weekday],
            0.3 * np.eye(31)[day_of_month],
        ]
    )


def _fit(
    traits: np.ndarray, orders: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit coefficients for the design matrix ``traits`` using iteratively reweighted least squares (IRLS)."""
    penalty = np.diag([1e-9] + [PRIOR_STRENGTH] * (traits.shape[1] - 1))
    predicted_mean = orders + 0.5
    for _ in range(_FITTING_STEPS):
        weighted_features = traits.T * (sample_weights * predicted_mean)
        working_response = np.log(predicted_mean) + orders / predicted_mean - 1
        coefficients = np.linalg.solve(
            weighted_features @ traits + penalty, weighted_features @ working_response
        )
        predicted_mean = _predict_mean(traits, coefficients)
    return coefficients


def _predict_mean(traits: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(traits @ coefficients, -30, 30))


def forecast_category(
    demand: pd.DataFrame, holdout_start: np.datetime64, horizon: int
) -> pd.DataFrame:
    """Forecast one category's holdout period from its earlier (days_ahead, orders) rows.

    days_ahead is the offset from ``holdout_start``. Missing days are treated as having zero orders.
    """
    first_order_offset = demand["days_ahead"].min()
    days_ahead = np.arange(min(first_order_offset, -BASELINE_DAYS), horizon)
    orders = (
        demand.set_index("days_ahead")["orders"]
        .reindex(days_ahead, fill_value=0)
        .to_numpy()
    )
    features = _build_calendar_features(holdout_start + days_ahead, days_ahead)
    is_train = days_ahead < 0
    coefficients = _fit(
        features[is_train],
        orders[is_train],
        0.5 ** (-days_ahead[is_train] / HALF_LIFE_DAYS),
    )
    forecast = pd.DataFrame(
        {
            "category_name": demand["category_name"].iloc[0],
            "days_ahead": days_ahead[~is_train],
            "actual_orders": orders[~is_train],
            "forecast_orders": _predict_mean(features[~is_train], coefficients),
            "baseline_orders": orders[is_train][-BASELINE_DAYS:].mean(),
        }
    )
    return forecast if first_order_offset < 0 else forecast.head(0)
