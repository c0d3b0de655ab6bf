"""Fit and cluster observed brand uptake curves from launch-aligned sales."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from therapyflow.concurrency import run_concurrently
from therapyflow.operators.skew import broadcast_if_small

SHAPE_QUARTERS = 12
FIT_QUARTERS = 16
MIN_FIT_POINTS = 4
# RMSE values within this tolerance are treated as ties.
ERROR_TOLERANCE = 1e-9
# K-means has converged once an iteration reduces the cost by less than this fraction.
CONVERGENCE_TOLERANCE = 0.001
MAX_ITERATIONS = 100


def fit_uptake_curves(aligned_sales: DataFrame, scaled_curves: DataFrame) -> DataFrame:
    """Fit a curve and time to peak to each brand's early sales, breaking ties by earliest peak."""
    predictions = scaled_curves.selectExpr(
        "*", f"explode(sequence(0, {FIT_QUARTERS - 1})) AS quarter_no"
    ).filter("month_offset = least(3 * (quarter_no + 1), 12 * time_to_peak)")
    errors = (
        aligned_sales.join(broadcast_if_small(predictions), "quarter_no")
        .groupBy("analog", "uptake_curve", "time_to_peak")
        .agg(
            F.expr("int(count(*)) AS points"),
            F.expr("sqrt(avg(pow(progress - peak_fraction, 2))) AS rmse"),
        )
        .filter(f"points >= {MIN_FIT_POINTS}")
    )
    brand_window = Window.partitionBy("analog")
    return (
        errors.withColumn("least", F.min("rmse").over(brand_window))
        .filter(f"rmse <= least + {ERROR_TOLERANCE}")
        .withColumn(
            "choice",
            F.row_number().over(brand_window.orderBy("time_to_peak", "uptake_curve")),
        )
        .filter("choice = 1")
        .select("analog", "points", "uptake_curve", "time_to_peak", "rmse")
    )


def build_sales_shapes(aligned_sales: DataFrame) -> DataFrame:
    """Return each brand's first three years of sales, if complete, as a peak-normalized `shape`."""
    return (
        aligned_sales.filter(f"quarter_no < {SHAPE_QUARTERS}")
        .groupBy("analog")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(quarter_no, sales))).sales AS series"
            ),
            F.expr("max(sales) AS peak"),
        )
        .filter(f"size(series) = {SHAPE_QUARTERS} AND peak > 0")
        .selectExpr(
            "analog", "transform(series, sales -> try_divide(sales, peak)) AS shape"
        )
    )


def _squared_distance(centroid: Column | str) -> Column:
    squared_diffs = F.zip_with("shape", centroid, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _mean_shape() -> Column:
    return F.array(
        *[F.avg(F.col("shape")[quarter]) for quarter in range(SHAPE_QUARTERS)]
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the nearest centroid's `cluster_no` and the squared distance to it as `cost`."""

    def build_candidate(centroid: Column, index: Column) -> Column:
        return F.struct(
            _squared_distance(centroid).alias("cost"), (index + 1).alias("cluster_no")
        )

    return F.array_min(F.transform(F.lit(centroids), build_candidate))


def _refine_centroids(
    shapes: DataFrame, centroids: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Run more k-means iterations, splitting the highest-cost cluster while there are too few.

    Outliers can dominate Spark's centroid initialization, leaving fewer clusters than requested.
    """
    member = F.struct("nearest.cost", "shape")
    previous_cost = math.inf
    for _ in range(MAX_ITERATIONS):
        groups = shapes.withColumn("nearest", _nearest_centroid(centroids)).groupBy(
            "nearest.cluster_no"
        )
        cluster_stats = groups.agg(
            F.sum("nearest.cost").alias("cost"),
            _mean_shape().alias("mean"),
            F.array_distinct(F.array(F.min(member).shape, F.max(member).shape)).alias(
                "ends"
            ),
        )
        cluster_stats = sorted(cluster_stats.collect())
        cost = sum(cluster.cost for cluster in cluster_stats)
        splittable = [cluster for cluster in cluster_stats if len(cluster.ends) > 1]
        if splittable and len(cluster_stats) < num_clusters:
            to_split = max(splittable, key=lambda cluster: cluster.cost)
            centroids = [
                cluster.mean for cluster in cluster_stats if cluster is not to_split
            ] + to_split.ends
            previous_cost = math.inf
        elif cost < (1 - CONVERGENCE_TOLERANCE) * previous_cost:
            centroids = [cluster.mean for cluster in cluster_stats]
            previous_cost = cost
        else:
            break
    return centroids


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 10, num_runs: int = 5
) -> DataFrame:
    """Add `cluster_no` from the best of several k-means runs. `shapes` should be materialized.

    Produces `num_clusters` clusters given enough distinct shapes. Identical shapes share a cluster.
    """
    if shapes.isEmpty():
        return shapes.withColumn("cluster_no", F.lit(None).cast("int"))
    points = shapes.withColumn("features", array_to_vector("shape"))
    # Keep duplicates as separate rows, since centroid initialization ignores weights. Avoid the
    # block solver because it fails with fewer distinct points than clusters.
    estimators = [
        KMeans(k=num_clusters, initSteps=5, solver="row", seed=seed)
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        shapes.sparkSession,
        [partial(estimator.fit, points) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = _refine_centroids(
        shapes,
        [centroid.tolist() for centroid in best_model.clusterCenters()],
        num_clusters,
    )
    return shapes.withColumn("cluster_no", _nearest_centroid(centroids)["cluster_no"])


def compute_cluster_means(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and `mean_shape`, which serves as an empirical uptake curve."""
    return clustered.groupBy("cluster_no").agg(
        F.count("*").alias("cluster_size"), _mean_shape().alias("mean_shape")
    )


def with_centroid_distance(clustered: DataFrame, cluster_means: DataFrame) -> DataFrame:
    """Return each brand's cluster and its Euclidean distance from the cluster's mean shape."""
    distance = F.sqrt(_squared_distance("mean_shape")).alias("distance")
    joined = clustered.join(broadcast_if_small(cluster_means), "cluster_no")
    return joined.select("analog", "cluster_no", "cluster_size", distance)
