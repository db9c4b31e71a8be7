"""Customer segmentation using k-means on purchase frequency and total spend.

Centroids are initialized from equal-frequency spend buckets, a simple baseline segmentation. No iteration
increases the within-cluster variance, so the result is reproducible and never worse than that baseline.
MLlib's DataFrame-based k-means doesn't accept initial centroids, so the loop is implemented here. Each
iteration is a single aggregation that returns one row per segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.folders import ScratchSpace
from tillhouse.functions.measures import money_sum_or_zero, total
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.numbering import assign_dense_ids

Point = tuple[float, float]

# Stop when another iteration would reassign at most this fraction of customers.
_CONVERGENCE_TOLERANCE = 0.01


def segment_customers(
    sales_df: DataFrame, scratch: ScratchSpace, num_segments: int = 5
) -> DataFrame:
    """Return each buyer's purchase count, spend and ``segment``, numbered from 0 in ascending order of spend."""
    sales_by_customer = sales_df.filter(F.col("customer_id").isNotNull()).groupBy(
        "customer_id"
    )
    customers_df = scratch.table(
        sales_by_customer.agg(
            *alias_columns(
                purchase_count=F.count("*"),
                total_spent=money_sum_or_zero("total_price"),
            )
        )
    )
    features_df = _standardize(
        customers_df,
        x=F.log1p("purchase_count"),
        y=F.log1p(F.greatest("total_spent", F.lit(0)).cast("double")),
    )
    # Many customers have identical features, so cluster distinct points weighted by customer count.
    points_df = scratch.table(
        features_df.groupBy("x", "y").agg(F.count("*").alias("weight"))
    )
    initial_centroids = _init_centroids_by_spend(features_df, num_segments, scratch)
    centroids = (
        sorted(
            _run_kmeans(points_df, initial_centroids, num_segments),
            key=lambda centroid: centroid[::-1],
        )
        if initial_centroids
        else [(0.0, 0.0)]
    )
    return features_df.select(
        *customers_df.columns, _nearest_centroid(centroids).alias("segment")
    )


def _standardize(df: DataFrame, **features: Column) -> DataFrame:
    """Add the features as columns scaled to zero mean and unit variance. Constant features become 0."""
    feature_stats = [
        F.struct(
            F.avg(feature),
            F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature)),
        )
        for feature in features.values()
    ]
    for (name, feature), (mean, stddev) in zip(
        features.items(), df.agg(*feature_stats).first()
    ):
        df = df.withColumn(name, (feature - mean) / stddev if stddev else F.lit(0.0))
    return df


def _init_centroids_by_spend(
    features_df: DataFrame, num_buckets: int, scratch: ScratchSpace
) -> list[Point]:
    ranked_df, num_customers = assign_dense_ids(
        features_df, "rank", scratch, order_by=("total_spent", "customer_id")
    )
    bucket = F.floor(
        F.try_divide((F.col("rank") - 1) * num_buckets, F.lit(num_customers))
    )
    return sorted(
        (x, y)
        for _, x, y in ranked_df.groupBy(bucket).agg(F.avg("x"), F.avg("y")).collect()
    )


def _centroid_distances(centroids: Sequence[Point]) -> Column:
    return F.array(*[F.hypot(F.col("x") - x, F.col("y") - y) for x, y in centroids])


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    distances = _centroid_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _run_kmeans(
    points_df: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Run Lloyd's algorithm, reseeding each empty cluster with the point farthest from its nearest centroid."""
    weight = F.col("weight")
    measures = alias_columns(
        x=F.sum(F.col("x") * weight) / F.sum(weight),
        y=F.sum(F.col("y") * weight) / F.sum(weight),
        customers=F.sum(weight),
        points=F.count("*"),
    )
    previous_centroids = None
    previous_segment = F.lit(None)
    while True:
        segment = _nearest_centroid(centroids)
        reassigned_count = total(F.when(segment != previous_segment, weight)).alias(
            "moved"
        )
        clusters = sorted(
            points_df.groupBy(segment.alias("segment"))
            .agg(*measures, reassigned_count)
            .collect()
        )
        if (
            previous_centroids
            and sum(
                cluster.moved - _CONVERGENCE_TOLERANCE * cluster.customers
                for cluster in clusters
            )
            <= 0
        ):
            return previous_centroids

        means = [(cluster.x, cluster.y) for cluster in clusters]
        if len(clusters) < num_segments and any(
            cluster.points > 1 for cluster in clusters
        ):
            previous_centroids = None
            centroids = [*means, _farthest_point(points_df, means)]
        else:
            previous_centroids = centroids
            previous_segment = segment
            centroids = means


def _farthest_point(points_df: DataFrame, centroids: Sequence[Point]) -> Point:
    farthest = points_df.orderBy(
        F.desc(F.array_min(_centroid_distances(centroids))), "x", "y"
    ).first()
    return farthest.x, farthest.y
