"""Segment customers by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence
from operator import attrgetter, itemgetter

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketworks.concurrency import run_concurrently
from basketworks.learning.outcome import ModelResult, build_and_log_result
from basketworks.operators.reports import compute_customer_activity
from basketworks.operators.sales import Sales

FEATURE_COLUMNS = ("recency_days", "order_count", "amount_received")
# k-means can converge to a poor local optimum, so keep the best of this many random initializations.
NUM_INITIALIZATIONS = 3


def _standardize_features(customers: DataFrame) -> Column:
    """Log-transform the features and scale them to zero mean and unit variance. Constant features become 0."""
    log_features = [
        F.log1p(F.greatest(F.col(feature).cast("double"), F.lit(0.0)))
        for feature in FEATURE_COLUMNS
    ]
    feature_stats = customers.agg(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in log_features)
    ).first()
    return F.array(
        *(
            (value - mean) / stddev if stddev else F.lit(0.0)
            for value, (mean, stddev) in zip(log_features, feature_stats, strict=True)
        )
    )


def _nearest_centroid_index(point: Column, centroids: Sequence[np.ndarray]) -> Column:
    """Return the zero-based index of the centroid nearest to the point."""
    distances = F.array(
        *(
            sum(
                (point[axis] - float(coord)) ** 2 for axis, coord in enumerate(centroid)
            )
            for centroid in centroids
        )
    )
    return F.array_position(distances, F.array_min(distances)).cast("int") - 1


def segment_customers(
    sales: Sales, num_segments: int = 5, seed: int = 0
) -> ModelResult:
    """Cluster customers with k-means. Segments are numbered from 0 in ascending order of spend.

    The metrics list each segment's size and mean feature values.
    """
    customers = compute_customer_activity(sales).select(
        "customer_email", *FEATURE_COLUMNS
    )
    if customers.isEmpty():
        return build_and_log_result(
            "customer segments", customers.withColumn("segment", F.lit(0)), segments=[]
        )

    scaled_df = customers.withColumn("point", _standardize_features(customers))
    train_df = scaled_df.select(array_to_vector("point").alias("features"))

    def fit(run_index: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed * NUM_INITIALIZATIONS + run_index, tol=1e-2
        ).fit(train_df)

    model = min(
        run_concurrently(
            train_df.sparkSession, range(NUM_INITIALIZATIONS), fit
        ).values(),
        key=attrgetter("summary.trainingCost"),
    )
    sorted_centroids = sorted(
        model.clusterCenters(), key=itemgetter(FEATURE_COLUMNS.index("amount_received"))
    )
    assignments = scaled_df.select(
        *customers.columns,
        _nearest_centroid_index(F.col("point"), sorted_centroids).alias("segment"),
    )

    feature_means = [
        F.avg(feature).cast("double").alias(feature) for feature in FEATURE_COLUMNS
    ]
    summary = assignments.groupBy("segment").agg(
        F.count("*").alias("customers"), *feature_means
    )
    return build_and_log_result(
        "customer segments",
        assignments,
        segments=[row.asDict() for row in sorted(summary.collect())],
    )
