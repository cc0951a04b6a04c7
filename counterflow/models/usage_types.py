"""Cluster counters by their working-day hourly profile, such as two commuting peaks or one afternoon peak."""

from itertools import islice

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from counterflow.functions.clock import is_weekend
from counterflow.traffic.totals import filter_bike_readings
from counterflow.workspace import checkpoint_to_shared_storage

HOURS = range(24)
# Number of k-means runs to select the best model from. Runs that leave a cluster empty do not count.
N_STARTS = 3
MAX_STARTS = 30
PROFILES_PER_PARTITION = 100_000


def build_working_day_profiles(readings: DataFrame) -> DataFrame:
    """Build a `profile` of hourly shares of Monday-to-Friday traffic for each counter with data in all 24 hours."""
    hourly_totals = sort_array(collect_list(struct("hour_of_day", "bikes"))).bikes
    return (
        filter_bike_readings(readings)
        .filter(~is_weekend("reading_date"))
        .groupBy("station_id", F.hour("ts").alias("hour_of_day"))
        .agg(F.sum("total").alias("bikes"))
        .groupBy("station_id")
        .agg(hourly_totals.alias("hours"), F.sum("bikes").alias("bikes"))
        .filter((size("hours") == len(HOURS)) & (col("bikes") > 0))
        .select(
            "station_id",
            (array_position("hours", array_max("hours")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("hours", lambda bikes: bikes / col("bikes")).alias("profile"),
        )
    )


def cluster_usage_profiles(
    readings: DataFrame, n_clusters: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Cluster the profiles with k-means. Each `cluster_id` is the lowest `station_id` in that cluster.

    Returns each counter's cluster and `squared_distance` from the centroid, and each cluster's `mean_profile`.
    """
    members = checkpoint_to_shared_storage(
        _with_cluster(
            checkpoint_to_shared_storage(build_working_day_profiles(readings)),
            n_clusters,
        )
    )
    clusters = checkpoint_to_shared_storage(
        members.groupBy("cluster").agg(
            F.min("station_id").alias("cluster_id"),
            count("*").alias("n_counters"),
            array(*(avg(col("profile")[hour]) for hour in HOURS)).alias("mean_profile"),
        )
    )
    squared_diffs = zip_with(
        "profile", "mean_profile", lambda value, mean: (value - mean) ** 2
    )
    squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
    # Safe to broadcast: there are at most n_clusters rows.
    assignments = members.join(broadcast(clusters), "cluster").select(
        "station_id",
        "peak_hour",
        "cluster_id",
        squared_distance.alias("squared_distance"),
    )
    return assignments, clusters.drop("cluster")


def _with_cluster(profiles: DataFrame, n_clusters: int) -> DataFrame:
    distinct_profiles = profiles.groupBy("profile").count()
    n_distinct = distinct_profiles.count()
    if n_distinct <= n_clusters:
        return profiles.withColumn("cluster", col("profile"))

    # MLlib samples initial centroids by row position, so partitioning and order must depend only on the data.
    n_partitions = n_distinct // PROFILES_PER_PARTITION + 2
    partitioned_df = distinct_profiles.repartition(
        n_partitions, xxhash64("profile")
    ).sortWithinPartitions("profile")
    features = array_to_vector("profile")
    training_df = checkpoint_to_shared_storage(
        partitioned_df.withColumn("features", features)
    )

    kmeans = KMeans(
        k=n_clusters, maxIter=100, tol=1e-6, weightCol="count", predictionCol="cluster"
    )
    models = (kmeans.setSeed(seed).fit(training_df) for seed in range(MAX_STARTS))
    valid_models = (model for model in models if all(model.summary.clusterSizes))
    best_model = min(
        islice(valid_models, N_STARTS), key=lambda model: model.summary.trainingCost
    )
    return best_model.transform(profiles.withColumn("features", features)).drop(
        "features"
    )
