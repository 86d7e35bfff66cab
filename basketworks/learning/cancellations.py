"""Predict an order's cancellation probability at the time it is placed."""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.functions.numbers import total
from basketworks.functions.orders import is_active
from basketworks.learning.outcome import (
    ALL_TERMS,
    ModelResult,
    in_last_days,
    build_and_log_result,
)
from basketworks.operators.joins import lookup
from basketworks.operators.sales import GEOGRAPHY_COLUMNS, Sales
from basketworks.sources.scratch import materialize

PREDICTORS = ("traffic_source", "payment_method", *GEOGRAPHY_COLUMNS)

# L2 regularization strength (a zero-mean prior on the feature coefficients), in units of orders.
PRIOR_STRENGTH = 10.0


def _feature_tokens() -> Column:
    """Encode the features known at order time as tokens. Null is treated as its own category."""
    order_date = F.col("order_date")
    features = {
        "source": F.col("traffic_source"),
        "payment": F.col("payment_method"),
        "province": F.col("province_name"),
        "weekday": F.dayofweek(order_date),
        "campaign": F.dayofmonth(order_date) == F.month(order_date),
    }
    return F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in features.items())
    )


def _fit_and_score_risk(
    train_df: DataFrame, orders: DataFrame, train_count: int
) -> DataFrame:
    """Fit a logistic regression and score the orders by joining their features to its coefficients.

    Orders with the same features and label are aggregated into one weighted example. Features
    not seen in training get zero weight.
    """
    examples = materialize(
        train_df.groupBy(
            "traits", F.col("cancelled").cast("double").alias("label")
        ).count()
    )
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=ALL_TERMS
    ).fit(examples)
    model = LogisticRegression(
        weightCol="count",
        regParam=PRIOR_STRENGTH / train_count,
        standardization=False,
        maxIter=30,
        tol=1e-5,
    ).fit(vectorizer.transform(examples))
    weights = orders.sparkSession.createDataFrame(
        pa.table(
            {"trait": vectorizer.vocabulary, "weight": model.coefficients.toArray()}
        )
    )
    order_features = orders.select(
        "order_id", "cancelled", F.explode("traits").alias("trait")
    )
    risk = 1 / (1 + F.exp(-model.intercept - total("weight")))
    return (
        lookup(order_features, weights, ["trait"], "left")
        .groupBy("order_id", "cancelled")
        .agg(risk.alias("risk"))
    )


def score_cancellations(sales: Sales, holdout_days: int = 90) -> ModelResult:
    """Score the cancellation risk of orders in the last ``holdout_days``, training only on earlier orders.

    Statuses, quantities and amounts are excluded from the features to avoid target leakage. The metrics
    are the area under the ROC curve, the mean predicted risk and the actual cancellation rate.
    """
    orders = materialize(sales.orders(*PREDICTORS))
    is_holdout = in_last_days(orders, holdout_days)
    status = F.col("order_status")
    labelled_orders = orders.filter(status != "").withColumns(
        {"cancelled": ~is_active(status), "traits": _feature_tokens()}
    )
    train_df = labelled_orders.filter(~is_holdout)
    test_df = labelled_orders.filter(is_holdout)

    train_count, cancelled_count = train_df.agg(
        F.count("*"), F.count_if("cancelled")
    ).first()
    if 0 < cancelled_count < train_count:
        scored_df = _fit_and_score_risk(train_df, test_df, train_count)
    else:
        scored_df = test_df.withColumn(
            "risk", F.lit((cancelled_count + 1) / (train_count + 2))
        )
    predictions = materialize(scored_df.select("order_id", "cancelled", "risk"))

    eval_df = predictions.withColumn("label", F.col("cancelled").cast("double"))
    test_count, mean_risk, cancel_rate = eval_df.agg(
        F.count("*"), F.avg("risk"), F.avg("label")
    ).first()
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(eval_df)
        if cancel_rate and cancel_rate < 1
        else None
    )
    metrics = {
        "held_out_orders": test_count,
        "area_under_roc": auc,
        "mean_risk": mean_risk,
        "cancelled_share": cancel_rate,
    }
    return build_and_log_result("cancellation risk", predictions, **metrics)
