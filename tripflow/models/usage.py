"""Cluster stations by hourly departure profile (k-means on each hour's share of trips)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.workspace import materialize

_HOURS = range(24)
_SEEDS = range(10)


def cluster_stations_by_usage(
    trips: DataFrame, num_clusters: int = 3, min_trips: int = 20
) -> DataFrame:
    """Return the ``cluster_no`` and distance to the centroid for each station with at least ``min_trips`` trips.

    Clusters are numbered in order of their smallest station id.
    """
    profiles = materialize(_build_usage_profiles(trips, min_trips), "profiles")
    assignments = _assign_clusters(profiles, num_clusters)
    centroids = assignments.groupBy("cluster").agg(
        F.min("station_id").alias("smallest"),
        F.array([F.expr(f"avg(profile[{hour}])") for hour in _HOURS]).alias("centre"),
    )
    numbered = centroids.withColumn(
        "cluster_no", F.row_number().over(Window.orderBy("smallest")).cast("long")
    )
    distance_sql = "sqrt(aggregate(zip_with(profile, centre, (a, b) -> pow(a - b, 2)), 0D, (sum, x) -> sum + x))"
    labelled = assignments.join(F.broadcast(numbered), "cluster")
    return labelled.selectExpr(
        "station_id", "trip_count", "cluster_no", f"{distance_sql} as centre_distance"
    )


def _build_usage_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    starts = trips.filter(F.col("start_station_id").isNotNull())
    hourly = starts.groupBy(
        F.col("start_station_id").alias("station_id"),
        F.hour("started_at").alias("hour"),
    ).count()
    shares_sql = ", ".join(
        f"sum(if(hour = {hour}, count, 0)) / sum(count)" for hour in _HOURS
    )
    profiles = hourly.groupBy("station_id").agg(
        F.sum("count").alias("trip_count"),
        F.expr(f"array({shares_sql})").alias("profile"),
    )
    return profiles.filter(F.col("trip_count") >= min_trips)


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add a ``cluster`` column, retrying with a new seed in the rare case that k-means leaves a cluster empty."""
    if profiles.select("profile").distinct().count() <= num_clusters:
        return profiles.withColumn("cluster", F.col("profile"))
    vectors = profiles.withColumn("features", array_to_vector("profile"))
    for seed in _SEEDS:
        model = KMeans(
            k=num_clusters, seed=seed, maxIter=200, tol=1e-6, predictionCol="cluster"
        ).fit(vectors)
        if all(model.summary.clusterSizes):
            return model.transform(vectors).drop("features")
    raise RuntimeError(f"k-means left a cluster empty in each of {len(_SEEDS)} starts")
