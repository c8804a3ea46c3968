"""Unsupervised clustering of companies by the mean and standard deviation of their margins."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    collect_set,
    lit,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from quarterbook.functions.ratios import clamped_mean
from quarterbook.session import run_concurrently
from quarterbook.sources.scratch import materialize, spill

NUM_CLUSTERS = 4
MIN_QUARTERS = 8
NUM_RESTARTS = 4
MAX_MISASSIGNED_SHARE = 0.05

_FEATURES = [
    (margin, statistic)
    for margin in ("gross_margin", "operating_margin")
    for statistic in ("mean_margin", "stddev_margin")
]


def cluster_margin_profiles(
    margin_stats: DataFrame,
    num_clusters: int = NUM_CLUSTERS,
    num_restarts: int = NUM_RESTARTS,
) -> DataFrame:
    """Run k-means on standardised features and return each company's cluster and distance to its centroid.

    A few outliers can trap k-means in a poor local optimum, so the lowest-cost model of several restarts is used.
    """
    profiles = _standardise_profiles(margin_stats)
    assignments = profiles.withColumn("cluster_no", lit(0))
    if len(profiles.select("profile").distinct().take(num_clusters + 1)) > num_clusters:
        vectors = profiles.withColumn("features", array_to_vector(col("profile")))
        make_kmeans = partial(
            KMeans, k=num_clusters, maxIter=50, tol=1e-2, predictionCol="cluster_no"
        )
        fit_tasks = [
            partial(make_kmeans(seed=seed).fit, vectors) for seed in range(num_restarts)
        ]
        best_model = min(
            run_concurrently(profiles.sparkSession, fit_tasks),
            key=lambda model: model.summary.trainingCost,
        )
        assignments = best_model.transform(vectors).drop("features")
    return refine_assignments(assignments, num_clusters).select(
        "company_id", "strategy", "cluster_no", "distance"
    )


def refine_assignments(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Reassign companies to their nearest centroid until the misassigned share is within tolerance, and add distances.

    A k-means fit can stop before it converges. Every reassignment lowers the sum of squared distances, so the
    loop terminates.
    """
    while True:
        with_distance = _fill_empty_clusters(assignments, num_clusters)
        candidates = [
            struct(col("distance") * (1 - 1e-12), col("cluster_no").alias("col2"))
        ]
        candidates += [
            struct(_euclidean_distance(lit(centroid)), lit(cluster_no))
            for cluster_no, centroid in _compute_centroids(with_distance).collect()
        ]
        nearest_cluster = array_min(array(*candidates))["col2"]
        misassigned_share = with_distance.agg(
            avg((nearest_cluster != col("cluster_no")).cast("int"))
        ).first()[0]
        if (misassigned_share or 0) <= MAX_MISASSIGNED_SHARE:
            return with_distance
        assignments = spill(with_distance.withColumn("cluster_no", nearest_cluster))


def _standardise_profiles(margin_stats: DataFrame) -> DataFrame:
    features = {
        f"{margin}_{statistic}": F.max(
            when(col("margin_name") == margin, col(statistic))
        )
        for margin, statistic in _FEATURES
    }
    companies = materialize(
        margin_stats.filter(col("quarters") >= MIN_QUARTERS)
        .groupBy("company_id", "strategy")
        .agg(*[expr.alias(name) for name, expr in features.items()])
        .dropna(subset=list(features))
    )
    means, stddevs = companies.agg(
        array(*map(avg, features)), array(*map(stddev_pop, features))
    ).first()
    z_scores = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in zip(features, means, stddevs, strict=True)
    ]
    return companies.select("company_id", "strategy", array(*z_scores).alias("profile"))


def _compute_centroids(assignments: DataFrame) -> DataFrame:
    means = [clamped_mean(f"profile[{dim}]") for dim in range(len(_FEATURES))]
    return assignments.groupBy("cluster_no").agg(array(*means).alias("centre"))


def _euclidean_distance(centroid: Column) -> Column:
    return sqrt(
        sum((col("profile")[dim] - centroid[dim]) ** 2 for dim in range(len(_FEATURES)))
    )


def _with_centroid_distance(assignments: DataFrame) -> DataFrame:
    with_centroid = assignments.join(
        broadcast(_compute_centroids(assignments)), "cluster_no"
    )
    return with_centroid.withColumn(
        "distance", _euclidean_distance(col("centre"))
    ).drop("centre")


def _fill_empty_clusters(assignments: DataFrame, num_clusters: int) -> DataFrame:
    """Reseed each empty cluster with the profile farthest from its centroid, and add centroid distances."""
    while True:
        with_distance = materialize(_with_centroid_distance(assignments))
        used_clusters, farthest = with_distance.agg(
            collect_set("cluster_no"), F.max(struct("distance", "profile"))
        ).first()
        if (
            len(used_clusters) == num_clusters
            or farthest is None
            or farthest.distance == 0
        ):
            return with_distance
        empty_cluster = min(set(range(num_clusters)) - set(used_clusters))
        new_cluster_no = when(
            col("profile") == lit(farthest.profile), empty_cluster
        ).otherwise(col("cluster_no"))
        assignments = with_distance.withColumn("cluster_no", new_cluster_no)
