"""K-means segmentation of shops by order volume, fulfilment and channel mix."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherbook.functions.columns import folded, is_flag_set
from voucherbook.sources.scratch import materialize

FEATURES = (
    "log_orders",
    "writeoff_share",
    "refund_share",
    "search_share",
    "live_share",
)

_SHOPS_PER_TASK = 50_000


def build_shop_features(orders: DataFrame) -> DataFrame:
    """Compute each shop's unscaled features over all its orders."""
    channel = folded("channel")
    conditions = (
        is_flag_set("writeoff_status"),
        is_flag_set("refund_status"),
        channel == "search",
        channel == "live",
    )
    exprs = [
        F.log(F.count("*")),
        *[F.count_if(condition) / F.count("*") for condition in conditions],
    ]
    return orders.groupBy("shop_id").agg(
        *[expr.alias(name) for name, expr in zip(FEATURES, exprs)]
    )


def _standardize(name: str, mean: float, stddev: float) -> Column:
    # Round off floating-point noise caused by non-deterministic summation order.
    mean, stddev = round(mean, 10), round(stddev, 10)
    return (F.col(name) - mean) / stddev if stddev else F.lit(0.0)


def shop_segments(
    orders: DataFrame, num_segments: int = 4, num_restarts: int = 3
) -> DataFrame:
    """Return each shop's features and ``segment``, numbered from 0 in ascending order of centroid order volume.

    K-means can converge to a poor local optimum, so the lowest-cost model of ``num_restarts`` runs is kept.
    Initialisation depends on partitioning and row order, so both are derived from the data alone to make
    reruns deterministic.
    """
    shops = materialize(build_shop_features(orders))
    shop_count, *moments = shops.agg(
        F.count("*"), *[F.array(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    if shop_count == 0:
        return shops.withColumn("segment", F.lit(0))
    scaled_df = shops.withColumn(
        "point",
        F.array(
            *[_standardize(name, *stats) for name, stats in zip(FEATURES, moments)]
        ),
    )

    training_df = (
        scaled_df.repartition(shop_count // _SHOPS_PER_TASK + 1, "shop_id")
        .sortWithinPartitions("shop_id")
        .select(array_to_vector("point").alias("features"))
        .persist()
    )
    try:
        # Unlike the default solver, the row solver handles fewer distinct points than clusters.
        kmeans = KMeans(k=num_segments, maxIter=50, tol=0.01, solver="row")
        models = [kmeans.setSeed(seed).fit(training_df) for seed in range(num_restarts)]
    finally:
        training_df.unpersist()

    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / shop_count, 9)
    )
    centroids = sorted(centroid.tolist() for centroid in best_model.clusterCenters())
    squared_distances = F.array(
        *[
            sum((F.col("point")[i] - coord) ** 2 for i, coord in enumerate(centroid))
            for centroid in centroids
        ]
    )
    nearest_index = (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    )
    return scaled_df.select(*shops.columns, nearest_index.cast("int").alias("segment"))
