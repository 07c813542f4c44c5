"""Spatial clustering of nearby locations into physical sites and regional warm and cold events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    isnotnull,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from gaugehouse.functions.statistics import signed_abs_max
from gaugehouse.operators.anomalies import ZSCORE_COLUMN, find_anomalous_days
from gaugehouse.operators.components import connected_components
from gaugehouse.operators.history import PRECIPITATION, TEMPERATURE
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.proximity import find_edges_within_radius, locations_to_points
from gaugehouse.operators.spreading import repartition_by_keys
from gaugehouse.scratch import checkpoint


def cluster_sites(locations: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Cluster locations into sites: connected components over edges of at most ``radius_km``."""
    points = locations_to_points(locations).withColumnRenamed("location_id", "node")
    edges = checkpoint(find_edges_within_radius(points, radius_km))
    degrees = edges.groupBy("node").agg((F.sum("n_points") - 1).alias("n_links"))
    members = checkpoint(
        locations.select(col("location_id").alias("node"))
        .join(connected_components(edges), "node", "left")
        .join(degrees, "node", "left")
        .select(
            col("node").alias("location_id"),
            coalesce("component", "node").alias("site_id"),
            zeroifnull("n_links").alias("n_links"),
        )
    )
    site_sizes = members.groupBy("site_id").agg(count("*").alias("n_members"))
    members_with_size = lookup_join(
        members, site_sizes, ["site_id"], spread=["location_id"]
    )
    return members_with_size.select("location_id", "site_id", "n_members", "n_links")


def build_site_history(days: DataFrame, sites: DataFrame) -> DataFrame:
    """Merge the location histories of each site from `cluster_sites` into one daily series.

    Each measure comes from the lowest location id with a non-null value on that date.
    ``temperature_spread`` is the temperature range across the site's locations.
    """

    def get_source_location_id(measure: str) -> Column:
        return when(isnotnull(measure), col("location_id"))

    days_with_site = lookup_join(days, sites, ["location_id"], spread=["period_start"])
    return (
        repartition_by_keys(days_with_site, "site_id", "period_start")
        .groupBy("site_id", "period_start")
        .agg(
            count("*").alias("n_locations"),
            *(
                min_by(name, get_source_location_id(name)).alias(name)
                for name in (TEMPERATURE, PRECIPITATION)
            ),
            F.min(get_source_location_id(TEMPERATURE)).alias("temperature_location_id"),
            (F.max(TEMPERATURE) - F.min(TEMPERATURE)).alias("temperature_spread"),
        )
    )


def find_regional_events(
    days: DataFrame, locations: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Cluster anomalous days into warm and cold events across nearby locations and adjacent dates."""
    anomalies = find_anomalous_days(days).join(
        locations_to_points(locations), "location_id"
    )
    anomalies = checkpoint(anomalies.withColumn("node", monotonically_increasing_id()))
    # Use day boundaries as a join key: two dates share one exactly when at most a day apart.
    day_boundary = explode(array("period_start", date_add("period_start", 1))).alias(
        "midnight"
    )
    boundary_points = anomalies.select("node", "point", "kind", day_boundary)
    edges = find_edges_within_radius(boundary_points, radius_km, ["kind", "midnight"])
    event_locations = (
        anomalies.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("event"), "kind", "location_id")
        .agg(
            F.min("period_start").alias("first_day"),
            F.max("period_start").alias("last_day"),
            count("*").alias("n_days"),
            signed_abs_max(ZSCORE_COLUMN).alias(ZSCORE_COLUMN),
        )
    )
    onset = struct("first_day", col("location_id").alias("first_location_id"), "kind")
    events = event_locations.groupBy("event").agg(
        F.min(onset).alias("onset"),
        F.max("last_day").alias("last_day"),
        F.sum("n_days").alias("n_station_days"),
        count("*").alias("n_locations"),
        signed_abs_max(ZSCORE_COLUMN).alias("peak_zscore"),
    )
    return events.select(
        "onset.*", "last_day", "n_station_days", "n_locations", "peak_zscore"
    )
