"""Clustering of stations by hourly departure profile, such as morning, evening and leisure stations."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.measures import trip_count
from tripmart.operators.stations import is_known_station
from tripmart.sinks.table import Table
from tripmart.workspace import materialize, run_concurrently

_HOURS = range(24)
_RESTARTS = 4


def cluster_means(spark: SparkSession, folder: str) -> Table:
    """Return the table that stores each cluster's station count and mean share of departures per hour."""
    schema = "cluster_id bigint, station_count bigint, mean_profile array<double>"
    return Table(spark, f"{folder}/cluster_means", schema)


def station_profiles(trips: DataFrame, min_departures: int = 20) -> DataFrame:
    """Compute `profile`, the share of departures per hour of day, for stations with at least `min_departures`."""
    hourly_counts = F.map_from_entries(
        F.collect_list(F.struct("start_hour", "trip_count"))
    )
    shares = F.transform(
        F.lit(list(_HOURS)),
        lambda hour: F.coalesce(F.try_element_at("hours", hour), F.lit(0))
        / F.col("trip_count"),
    )
    return (
        trips.filter(is_known_station("start_station_id"))
        .groupBy("start_station_id", "start_hour")
        .agg(trip_count())
        .groupBy("start_station_id")
        .agg(hourly_counts.alias("hours"), F.sum("trip_count").alias("trip_count"))
        .filter(F.col("trip_count") >= min_departures)
        .select("start_station_id", "trip_count", shares.alias("profile"))
    )


def cluster_stations(trips: DataFrame, folder: str, num_clusters: int = 4) -> DataFrame:
    """Return each profiled station with its k-means cluster and its distance to the centroid.

    Each cluster is identified by its smallest station id. The centroids are saved under `folder`.
    """
    profiles = materialize(station_profiles(trips), "profiles")
    assignments = _assign_clusters(
        profiles.withColumn("features", array_to_vector("profile")), num_clusters
    )
    centroids = materialize(
        assignments.groupBy("prediction").agg(
            F.min("start_station_id").alias("cluster_id"),
            F.count("*").alias("station_count"),
            F.array(*(F.avg(F.col("profile")[hour]) for hour in _HOURS)).alias(
                "mean_profile"
            ),
        ),
        "means",
    )
    cluster_means(trips.sparkSession, folder).replace(centroids)
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assignments.join(centroids, "prediction").select(
        "start_station_id", "trip_count", "cluster_id", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add the cluster index as `prediction`, using the best of several k-means runs."""
    num_clusters = min(num_clusters, profiles.select("profile").distinct().count())
    if num_clusters < 2:
        return profiles.withColumn("prediction", F.lit(0))

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return num_clusters - num_nonempty, model.summary.trainingCost

    estimators = (
        KMeans(k=num_clusters, seed=seed, initSteps=num_clusters, tol=0.0, maxIter=100)
        for seed in range(_RESTARTS)
    )
    models = run_concurrently(
        profiles.sparkSession,
        [partial(estimator.fit, profiles) for estimator in estimators],
    )
    return min(models, key=selection_key).transform(profiles)
