"""K-means clustering of customers into four segments by purchase frequency and mean amount."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.money import from_cents
from tallylake.operators.cleaning import clean
from tallylake.sources.lake import open_lake
from tallylake.workspace import materialize

log = logging.getLogger(__name__)

AXES = ("x", "y")
MAX_ITERATIONS = 100

# K-means stops once an iteration reassigns at most this fraction of customers.
CONVERGENCE_TOLERANCE = 0.01

Centroids = dict[int, tuple[float, float]]


def segment_customers(transactions: DataFrame) -> DataFrame:
    """Label each customer with a ``segment`` from 0 to 3.

    Centroids are initialised from the four quadrants around the medians (low or high frequency and amount).
    This makes results reproducible, keeps the labels interpretable, and can only improve on the quadrant split.
    MLlib's k-means does not accept initial centroids. Each iteration is one aggregation into four rows.
    """
    customers = materialize(
        transactions.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("txn_count"),
            from_cents(F.sum("cents") / F.count("*")).alias("mean_amount"),
        )
    )
    points = _standardize_features(customers)
    centroids, _ = _means(points, F.col("quadrant"), F.col("quadrant"))
    previous_segment = F.col("quadrant")
    for _ in range(MAX_ITERATIONS):
        segment = _nearest_centroid(centroids)
        centroids, reassigned_fraction = _means(points, segment, previous_segment)
        previous_segment = segment
        if reassigned_fraction <= CONVERGENCE_TOLERANCE:
            break
    else:
        log.warning(
            "the segments are unsettled: iteration %d still moved %.1f%%",
            MAX_ITERATIONS,
            100 * reassigned_fraction,
        )
    return points.select(
        *customers.columns, _nearest_centroid(centroids).alias("segment")
    )


def _standardize_features(customers: DataFrame) -> DataFrame:
    """Add the z-scores of both log-transformed features and their ``quadrant`` relative to the medians."""
    features = dict(zip(AXES, (F.log("txn_count"), F.log("mean_amount"))))
    stats = (
        F.struct(
            F.avg(feature), F.stddev_pop(feature), F.percentile_approx(feature, 0.5)
        )
        for feature in features.values()
    )
    columns, quadrant = {}, F.lit(0)
    for (axis, feature), (mean, stddev, median) in zip(
        features.items(), customers.agg(*stats).first()
    ):
        columns[axis] = (feature - mean) / stddev if stddev else F.lit(0.0)
        quadrant = 2 * quadrant + (feature > F.lit(median)).cast("int")
    return customers.withColumns({**columns, "quadrant": quadrant})


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the label of the centroid nearest to each point."""
    if not centroids:
        return F.lit(0)
    distances = (
        F.struct(
            F.hypot(F.col("x") - x, F.col("y") - y).alias("distance"),
            F.lit(label).alias("label"),
        )
        for label, (x, y) in sorted(centroids.items())
    )
    return F.array_min(F.array(*distances))["label"]


def _means(
    points: DataFrame, segment: Column, previous_segment: Column
) -> tuple[Centroids, float]:
    """Return each segment's centroid and the fraction of points that changed segment."""
    clusters = (
        points.select(*AXES, segment.alias("label"), previous_segment.alias("previous"))
        .groupBy("label")
        .agg(
            *(F.avg(axis).alias(axis) for axis in AXES),
            F.count("*").alias("size"),
            F.count_if(F.col("label") != F.col("previous")).alias("moved"),
        )
        .collect()
    )
    reassigned_fraction = sum(cluster.moved for cluster in clusters) / max(
        1, sum(cluster.size for cluster in clusters)
    )
    return {
        cluster.label: (cluster.x, cluster.y) for cluster in clusters
    }, reassigned_fraction


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by purchase frequency and mean amount."""
    return segment_customers(clean(open_lake(spark, data_dir).rows(), merchant=False))
