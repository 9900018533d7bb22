"""Customer segmentation by sales, orders and margin."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.arithmetic import money_ratio, has_multiple_values
from salesmart.session import materialize

# Task count scales with sqrt(customer count): 50 for a million, 5,000 for ten billion.
TASKS_PER_SQRT_ROWS = 0.05
MAX_INITIALISATIONS = 20
# Above this share of unexplained variance a fit may be a local optimum, so more seeds are tried.
GOOD_FIT_THRESHOLD = 0.36
CANDIDATE_FITS = 3
# Training stops once no centre moves by more than this many standard deviations.
CENTRE_TOLERANCE = 0.01


def customer_features() -> dict[str, Column]:
    """Return the clustering features. Log transforms keep large outliers from dominating."""
    return {
        "log_sales": F.log(F.col("sales").cast("double")),
        "log_orders": F.log(F.col("orders").cast("double")),
        "bounded_margin": F.least(F.greatest("margin", F.lit(0.0)), F.lit(1.0)),
    }


def assign_segments(customers_df: DataFrame, k: int) -> DataFrame:
    """Add `segment`: one of `k` k-means clusters, numbered from 1 by descending mean sales.

    `customers_df` has positive `sales`, `orders` and `margin`. There are fewer than `k` segments
    only if there are fewer distinct feature vectors. The assignment is deterministic.
    """
    customers_df = materialize(customers_df)
    scaled_features, row_count = _standardise_features(customers_df)
    # k-means initialisation depends on row position, so partition and sort by feature values only.
    raw_features = F.array(*customer_features().values())
    points_df = (
        customers_df.groupBy(raw_features.alias("raw"), scaled_features.alias("point"))
        .agg(F.count("*").alias("weight"))
        .repartition(
            max(1, math.ceil(TASKS_PER_SQRT_ROWS * math.sqrt(row_count))), "raw"
        )
        .sortWithinPartitions("raw")
    )
    clustered_df = customers_df.withColumn(
        "_cluster",
        _nearest_centre_index(scaled_features, _fit_centres(points_df, k, row_count)),
    )

    cluster_means_df = clustered_df.groupBy("_cluster").agg(
        F.avg("sales").alias("mean_sales")
    )
    segment_id = F.row_number().over(Window.orderBy(F.desc("mean_sales"), "_cluster"))
    # Safe to broadcast: the lookup has only one row per segment.
    lookup_df = F.broadcast(
        cluster_means_df.select("_cluster", segment_id.cast("long").alias("segment"))
    )
    return clustered_df.join(lookup_df, "_cluster").drop("_cluster")


def _standardise_features(customers_df: DataFrame) -> tuple[Column, int]:
    """Return the feature array scaled to zero mean and unit variance, and the customer count."""
    features = list(customer_features().values())
    moments = [
        F.array(F.avg(x), F.when(has_multiple_values(x), F.stddev_pop(x)))
        for x in features
    ]
    row_count, *feature_stats = customers_df.agg(F.count("*"), *moments).collect()[0]
    z_scores = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats, strict=True)
    ]
    return F.array(*z_scores), row_count


def _fit_centres(points_df: DataFrame, k: int, row_count: int) -> list[list[float]]:
    """Return the centres of `k` non-empty clusters, or the points if there are at most `k`."""
    points_df = materialize(points_df)
    sample_rows = points_df.select("point").take(k + 1)
    if len(sample_rows) <= k:
        return [row.point for row in sample_rows]
    training_df = points_df.select(array_to_vector("point").alias("features"), "weight")
    cost_threshold = GOOD_FIT_THRESHOLD * row_count * len(sample_rows[0].point)
    fits = []
    for seed in range(MAX_INITIALISATIONS):
        kmeans = KMeans(k=k, seed=seed, tol=CENTRE_TOLERANCE, weightCol="weight")
        model = kmeans.setInitSteps(2 + seed).fit(training_df)
        if all(model.summary.clusterSizes):
            cost = model.summary.trainingCost
            fits.append((cost, [centre.tolist() for centre in model.clusterCenters()]))
            if cost <= cost_threshold or len(fits) == CANDIDATE_FITS:
                break
    if not fits:
        raise ArithmeticError(
            f"Found no {k} non-empty segments in {MAX_INITIALISATIONS} starts."
        )
    return min(fits)[1]


def _nearest_centre_index(point: Column, centres: list[list[float]]) -> Column:
    squared_distances = [
        sum((point[i] - x) ** 2 for i, x in enumerate(centre)) for centre in centres
    ]
    distances = F.array(*squared_distances).cast("array<double>")
    return F.array_position(distances, F.array_min(distances))


def describe_segments(segmented_df: DataFrame) -> DataFrame:
    """Summarise each segment's size, sales and centre, with the centre in the original units."""
    features = customer_features()
    profiles_df = segmented_df.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.sum("sales").alias("sales"),
        F.exp(F.avg(features["log_sales"])).alias("centre_sales"),
        F.exp(F.avg(features["log_orders"])).alias("centre_orders"),
        F.avg(features["bounded_margin"]).alias("centre_margin"),
    )
    total_sales = F.sum("sales").over(Window.partitionBy())
    return profiles_df.withColumn("share", money_ratio("sales", total_sales))
