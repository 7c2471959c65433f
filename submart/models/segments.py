"""Cluster customers into five segments by payment frequency, spend and failure rate."""

from functools import partial

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    greatest,
    lit,
    log1p,
    stddev_pop,
    try_divide,
)

from submart.cleaning.ledger import (
    FAILED_DAYS,
    PAID_DAYS,
    Ledger,
    count_days,
    read_ledger,
)
from submart.functions.money import zero_if_null, price_units, to_money
from submart.models.snapshots import ATTEMPT_STATUSES
from submart.models.store import save_model
from submart.runtime import run_concurrently, materialize

MODEL = "segment_model"
SEGMENTS = 5
SEEDS = range(6)
# Convergence threshold for centroid movement, in standard deviations.
TOLERANCE = 0.002
# Round aggregates so that results do not depend on Spark's floating-point summation order.
DIGITS = 6

# Grid cell width for each feature. Two features are logarithms and one is a ratio, so
# the number of cells stays bounded regardless of the number of customers.
CELL_WIDTHS = {"log_successes": 0.1, "log_spend": 0.2, "failure_share": 0.02}


def payment_profiles(ledger: Ledger) -> DataFrame:
    """Return each customer's all-time payment attempt counts and spend, plus the three derived features."""
    totals = (
        ledger.histories()
        .groupBy("customer_id")
        .agg(
            F.sum(count_days(PAID_DAYS)).alias("successes"),
            F.sum(count_days(FAILED_DAYS)).alias("failures"),
            F.sum(count_days(PAID_DAYS) * price_units()).alias("paid"),
        )
    )
    successes = col("successes")
    failures = col("failures")
    return (
        ledger.customers.join(totals, "customer_id", "left")
        .select(
            "customer_id",
            *(zero_if_null(name).alias(name) for name in ("successes", "failures")),
            to_money(zero_if_null("paid")).alias("spend"),
        )
        .withColumns(
            {
                "log_successes": log1p(successes),
                "log_spend": log1p(greatest(col("spend").cast("double"), lit(0.0))),
                "failure_share": zero_if_null(
                    try_divide(failures, successes + failures)
                ),
            }
        )
    )


def train(profiles: DataFrame) -> PipelineModel:
    """Fit k-means on all customers. The model stores the scaling and centroid assignment as SQL transformers."""
    stat_exprs = (
        F.round(agg_fn(name), DIGITS)
        for name in CELL_WIDTHS
        for agg_fn in (avg, stddev_pop)
    )
    means, stddevs = np.reshape(profiles.agg(*stat_exprs).first(), (-1, 2)).T
    scaled_exprs = (
        f"({name} - {mean}D) / {stddev or 1.0}D"
        for name, mean, stddev in zip(CELL_WIDTHS, means, stddevs)
    )
    scaler = SQLTransformer(
        statement=f"SELECT *, array({', '.join(scaled_exprs)}) AS point FROM __THIS__"
    )
    centroids = _refine_centroids(
        scaler.transform(profiles), _initialize_centroids(profiles, scaler)
    )
    return PipelineModel(
        [
            scaler,
            SQLTransformer(
                statement=f"SELECT *, {_nearest_centroid_sql(centroids)} AS segment FROM __THIS__"
            ),
        ]
    )


def _initialize_centroids(profiles: DataFrame, scaler: SQLTransformer) -> np.ndarray:
    """Return the lowest-cost centroids from several k-means runs on grid cells weighted by customer count.

    The cells are sorted to make initialization deterministic.
    """
    binned_cols = (
        (F.round(col(name) / width) * width).alias(name)
        for name, width in CELL_WIDTHS.items()
    )
    cells = (
        profiles.groupBy(*binned_cols)
        .count()
        .repartition(1)
        .sortWithinPartitions(*CELL_WIDTHS)
    )
    features = array_to_vector(col("point")).alias("features")
    cells = materialize(scaler.transform(cells).select(features, "count")).coalesce(1)
    # The default solver fails if there are fewer cells than segments.
    k_means = partial(KMeans, k=SEGMENTS, weightCol="count", tol=1e-2, solver="row")
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(k_means(seed=seed).fit, cells) for seed in SEEDS),
    )
    return np.round(
        min(
            models, key=lambda model: round(model.summary.trainingCost, 3)
        ).clusterCenters(),
        DIGITS,
    )


def _refine_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm until the centroids converge, using one aggregation per iteration."""
    means = [
        F.round(avg(col("point")[axis]), DIGITS) for axis in range(len(CELL_WIDTHS))
    ]
    while True:
        new_centroids = centroids.copy()
        for segment, *mean in (
            points.groupBy(expr(_nearest_centroid_sql(centroids))).agg(*means).collect()
        ):
            new_centroids[segment] = mean
        if np.abs(new_centroids - centroids).max() < TOLERANCE:
            return new_centroids
        centroids = new_centroids


def _nearest_centroid_sql(centroids: np.ndarray) -> str:
    squared_distances = (
        " + ".join(
            f"pow(point[{axis}] - {coord}D, 2)" for axis, coord in enumerate(centroid)
        )
        for centroid in centroids
    )
    distances = f"array({', '.join(squared_distances)})"
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def assign_segments(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    return model.transform(profiles).select(
        "customer_id", "successes", "failures", "spend", "segment"
    )


def customer_segments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Train the segmentation model, save it for scoring new customers, and assign every customer a segment."""
    profiles = materialize(
        payment_profiles(read_ledger(spark, source, ATTEMPT_STATUSES))
    )
    if profiles.isEmpty():
        return profiles.drop(*CELL_WIDTHS).withColumn("segment", lit(0))
    model = train(profiles)
    save_model(spark, target, MODEL, model)
    return assign_segments(model, profiles)
