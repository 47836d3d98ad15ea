"""Delivery zones: k-means clusters of drop-off locations within each one-degree area."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.geo import cell_index

AREA_KEY = ["area_y", "area_x"]
MAX_ZONES = 8
GRID_SIZE = 256
MAX_ITERATIONS = 100


def delivery_points(routes: DataFrame) -> DataFrame:
    """Return the drop-off location and area of each delivery."""
    lat, lon = F.col("end_lat"), F.col("end_lon")
    return routes.where(F.col("fixes") > 0).select(
        "order_id",
        lat.alias("lat"),
        lon.alias("lon"),
        cell_index(lat, 1).alias("area_y"),
        cell_index(lon, 1).alias("area_x"),
    )


def fit_centroids(points: DataFrame) -> DataFrame:
    """Fit up to eight zone centroids per area.

    Each area's points are pre-aggregated into a 256 by 256 grid over their extent, so the size of a
    clustering task is bounded regardless of delivery volume.
    """

    def grid_index(axis: str) -> Column:
        low = F.col(f"min({axis})")
        high = F.col(f"max({axis})")
        return F.floor(F.try_divide(F.col(axis) - low, high - low) * (GRID_SIZE - 1))

    extents = points.groupBy(*AREA_KEY).agg(
        F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon")
    )
    # There are at most 65,341 areas, so both the extents and the centroids are safe to broadcast.
    return (
        points.join(F.broadcast(extents), AREA_KEY)
        .groupBy(
            *AREA_KEY, grid_index("lat").alias("row"), grid_index("lon").alias("column")
        )
        .agg(
            F.avg("lat").alias("lat"),
            F.avg("lon").alias("lon"),
            F.count("*").alias("weight"),
        )
        .groupBy(*AREA_KEY)
        .applyInPandas(
            _weighted_kmeans,
            "area_y int, area_x int, zone_no int, centre_lat double, centre_lon double",
        )
    )


def assign_zones(points: DataFrame, centroids: DataFrame) -> DataFrame:
    """Assign each point to the nearest centroid in its area, or null if the area has none."""
    zone_columns = ["zone_no", "centre_lat", "centre_lon"]
    zones_by_area = centroids.groupBy(*AREA_KEY).agg(
        F.collect_list(F.struct(*zone_columns)).alias("zones")
    )

    def with_distance(centroid: Column) -> Column:
        distance = F.hypot(
            centroid["centre_lat"] - F.col("lat"), centroid["centre_lon"] - F.col("lon")
        )
        return F.struct(distance.alias("distance"), centroid.alias("zone"))

    return (
        points.join(F.broadcast(zones_by_area), AREA_KEY, "left")
        .withColumn("zone", F.array_min(F.transform("zones", with_distance))["zone"])
        .select(*points.columns, "zone.*")
    )


def _weighted_kmeans(area: tuple, cells: pd.DataFrame) -> pd.DataFrame:
    """Run weighted k-means with deterministic, weighted farthest-point initialization."""
    cells = cells.sort_values(["row", "column"])
    points = cells[["lat", "lon"]].to_numpy()
    weights = cells["weight"].to_numpy()

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)

    centroids = points[[weights.argmax()]]
    while len(centroids) < min(MAX_ZONES, len(points)):
        seed_idx = (weights * squared_distances(centroids).min(axis=1)).argmax()
        centroids = np.vstack([centroids, points[seed_idx]])
    labels = None
    for _ in range(MAX_ITERATIONS):
        labels, prev_labels = squared_distances(centroids).argmin(axis=1), labels
        if np.array_equal(labels, prev_labels):
            break
        for zone_no in np.unique(labels):
            centroids[zone_no] = np.average(
                points[labels == zone_no], 0, weights[labels == zone_no]
            )
    return pd.DataFrame(
        [(*area, zone_no, *centroid) for zone_no, centroid in enumerate(centroids)]
    )
