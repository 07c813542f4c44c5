"""Climate zones: k-means on each location's temperature mean and variability, and precipitation."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    least,
    lit,
    posexplode,
    sort_array,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    zeroifnull,
)

from gaugehouse.functions.statistics import MIN_STDDEV
from gaugehouse.operators.history import PRECIPITATION, TEMPERATURE
from gaugehouse.scratch import checkpoint_with_metrics

FEATURES = ("mean_temperature", "temperature_std", "mean_precipitation")

_MAX_ITERATIONS = 300


def cluster_climate_zones(
    days: DataFrame,
    n_zones: int = 5,
    min_days: int = 180,
    n_starts: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Return each location's features, ``zone_no`` (1 is coldest) and distance to its centroid."""
    location_features = days.groupBy("location_id").agg(
        least(count(TEMPERATURE), count(PRECIPITATION)).alias("n_days"),
        avg(TEMPERATURE).alias("mean_temperature"),
        stddev_samp(TEMPERATURE).alias("temperature_std"),
        avg(PRECIPITATION).alias("mean_precipitation"),
    )
    locations, feature_stats = checkpoint_with_metrics(
        location_features.filter(col("n_days") >= min_days),
        **{f"mean_{name}": zeroifnull(avg(name)) for name in FEATURES},
        **{f"deviation_{name}": zeroifnull(stddev_pop(name)) for name in FEATURES},
    )

    def standardise(name: str) -> Column:
        mean = feature_stats[f"mean_{name}"]
        stddev = feature_stats[f"deviation_{name}"]
        return (col(name) - mean) / stddev if stddev >= MIN_STDDEV else lit(0.0)

    points = locations.withColumn("point", array(*map(standardise, FEATURES)))
    centroid_distances = [
        struct(
            _distance_to_centroid(lit(centroid)).alias("distance"),
            lit(i).alias("cluster"),
        )
        for i, centroid in enumerate(_fit_centroids(points, n_zones, n_starts, seed))
    ]
    clustered = points.withColumn(
        "cluster", array_min(array(*centroid_distances))["cluster"]
    )
    means = array(*(avg(col("point")[i]) for i in range(len(FEATURES))))
    centroids = clustered.groupBy("cluster").agg(means.alias("centre"))
    # One row per zone. The first feature is the mean temperature, so centroids sort coldest first.
    sorted_centroids = centroids.agg(
        sort_array(collect_list(struct("centre", "cluster"))).alias("all")
    )
    zone_no = (col("pos") + 1).alias("zone_no")
    zones = sorted_centroids.select(posexplode("all")).select("col.*", zone_no)
    return clustered.join(broadcast(zones), "cluster").select(
        "location_id",
        *FEATURES,
        "zone_no",
        _distance_to_centroid(col("centre")).alias("centre_distance"),
    )


def _distance_to_centroid(centroid: Column) -> Column:
    return sqrt(sum((col("point")[i] - centroid[i]) ** 2 for i in range(len(FEATURES))))


def _fit_centroids(
    points: DataFrame, n_zones: int, n_starts: int, seed: int
) -> list[list[float]]:
    """Return the lowest-cost centroids from ``n_starts`` k-means runs, retrying on empty clusters."""
    distinct_sample = points.select("point").distinct().take(n_zones + 1)
    if len(distinct_sample) <= n_zones:
        return [row.point for row in distinct_sample] or [[0.0] * len(FEATURES)]
    train_df = points.select(array_to_vector("point").alias("features"))
    solutions = []
    for attempt in range(10 * n_starts):
        model = KMeans(k=n_zones, seed=seed + attempt, maxIter=_MAX_ITERATIONS).fit(
            train_df
        )
        n_empty = n_zones - sum(size > 0 for size in model.summary.clusterSizes)
        centroids = [centroid.tolist() for centroid in model.clusterCenters()]
        solutions.append((n_empty, model.summary.trainingCost, centroids))
        if len(solutions) >= n_starts and min(solutions)[0] == 0:
            break
    return min(solutions)[2]
